"""Operators on bags of values: map, counts, sums, averages, top-k and set
operations.  Values compare as exact text; null is a value of its own where
the operation groups or matches values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def map_values(df: DataFrame, fn: Callable[[Column], Column], col: str, out: str,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One output per input: ``out = fn(col)``, with ``keep`` passed through."""
    return df.select(*keep, fn(F.col(col)).alias(out))


def square(c: Column) -> Column:
    return c.cast("bigint") * c.cast("bigint")


def count_by_value(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Occurrences of each distinct value, null included."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def sum_values(df: DataFrame, col: str, out: str = "total") -> DataFrame:
    """64-bit sum of the non-null values; null when there are none."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias(out))


def average_values(df: DataFrame, col: str) -> DataFrame:
    """n, the legacy integer-division mean (truncated toward zero) and the
    true mean, all over non-null values."""
    v = F.col(col).cast("bigint")
    agg = df.agg(F.count(v).alias("n"), F.sum(v).alias("_s"), F.avg(v).alias("avg"))
    trunc = F.when(F.col("n") > 0, F.expr("_s div n"))
    return agg.select("n", trunc.cast("bigint").alias("avg_trunc"), "avg")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def top_k(df: DataFrame, col: str, k: int, out: str | None = None) -> DataFrame:
    """The k largest non-null values, duplicates kept, ranked 1..k."""
    out = out or col
    top = df.filter(F.col(col).isNotNull()).select(F.col(col).alias(out)).orderBy(F.col(out).desc()).limit(k)
    w = Window.orderBy(F.col(out).desc())
    return top.select(F.row_number().over(w).alias("rank"), out)


def least_k(df: DataFrame, order: list[str], k: int, keep: list[str]) -> DataFrame:
    """The first k rows by the explicit sort key ``order`` (which must end in
    a unique tiebreak), ranked 1..k."""
    cols = [F.col(c).asc() for c in order]
    top = df.orderBy(*cols).limit(k)
    w = Window.orderBy(*cols)
    return top.select(F.row_number().over(w).alias("rank"), *keep)


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of both bags; nothing is removed."""
    return left.unionByName(right)


def intersect_values(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Distinct values present in both bags; null only if both hold a null."""
    return left.select(col).intersect(right.select(col))


def subtract_values(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Left rows whose value occurs nowhere in the right bag; the kept values
    keep all their copies.  Nulls match nulls.

    The right side is reduced to its distinct values before the anti join,
    so a value repeated many times on the right is shipped once.
    """
    r = right.select(F.col(col).alias("_r")).distinct()
    return left.join(r, left[col].eqNullSafe(r["_r"]), "left_anti").select(col)


def tag_bags(user_tags: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left bag: every user tag (null included).  Right bag: every element of
    every catalogue tag list."""
    left = user_tags.select(F.col("tag"))
    right = titles.select(F.explode("tags").alias("tag"))
    return left, right


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row DataFrame (partial counts per partition)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def take_first(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in input order, given by ``order`` (for example
    a line position); a bare limit would not be deterministic."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
