"""Ordered per-key computations that stay balanced when one key is hot.

Heat deltas, decay anchors, lateness, counter regressions, gaps and sessions
all look at a key's rows in order.  A plain window partitioned by the key
sends every row of a hot key (possibly a third of the data) to one task.
Here a key with more than ``rows_per_split`` rows is cut into ranges of the
leading order column; each (key, range) is one window partition, and values
that cross a range boundary (previous row, first row, running max or sum)
are carried over through a small per-range table.  That table has at most
rows / rows_per_split entries, so it is broadcast on a proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_SPLIT = 1_000_000

SPLIT = "_split"
HOT = "_hot"


def hot_keys(df: DataFrame, key: str, order_col: str, rows_per_split: int) -> list:
    """Keys with more than ``rows_per_split`` rows, with their row count and
    order range.  Counted with map-side partial aggregation; the list has at
    most rows / rows_per_split entries, so it is safe to bring back."""
    order = F.col(order_col).cast("double")
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order).alias("_lo"),
        F.max(order).alias("_hi"),
    )
    return stats.filter(F.col("_n") > F.lit(rows_per_split)).collect()


def key_splits(df: DataFrame, key: str, order_col: str, rows_per_split: int,
               hot: list | None = None) -> DataFrame:
    """Add ``_split`` (0 for ordinary keys) and ``_hot`` to every row.

    ``order_col`` must be numeric; splits are equal-width ranges of it, so the
    split index never decreases along the key's order.
    """
    if hot is None:
        hot = hot_keys(df, key, order_col, rows_per_split)
    if not hot:
        return df.withColumn(SPLIT, F.lit(0)).withColumn(HOT, F.lit(False))
    key_type = df.schema[key].dataType
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(r[key], -(-int(r["_n"]) // rows_per_split), float(r["_lo"]), float(r["_hi"])) for r in hot],
        T.StructType([T.StructField(key, key_type), T.StructField("_parts", T.IntegerType()),
                      T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())]))
    order = F.col(order_col).cast("double")
    joined = df.join(F.broadcast(table), key, "left")
    width = F.col("_hi") - F.col("_lo") + F.lit(1.0)
    idx = F.floor((order - F.col("_lo")) / width * F.col("_parts")).cast("int")
    return (joined
            .withColumn(SPLIT, F.when(F.col("_parts").isNull(), F.lit(0))
                        .otherwise(F.least(F.greatest(idx, F.lit(0)), F.col("_parts") - 1)))
            .withColumn(HOT, F.col("_parts").isNotNull())
            .drop("_parts", "_lo", "_hi"))


def sequence_columns(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    *,
    previous: Sequence[str] = (),
    first: Sequence[str] = (),
    prior_max: Sequence[str] = (),
    running_sum: Sequence[str] = (),
    last_flag: bool = False,
    distinct_col: str | None = None,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Add per-key ordered columns, exact across split boundaries.

    previous:    ``prev_<c>``, the value on the previous row (null on the first)
    first:       ``first_<c>``, the value on the key's first row
    prior_max:   ``prior_max_<c>``, the largest value on strictly earlier rows
    running_sum: ``cum_<c>``, the sum up to and including this row
    last_flag:   ``is_last``, true on the key's last row
    distinct_col: rows equal in this column are copies; only one is kept

    The order must be total within a key (end it with a unique column).
    """
    order_cols = list(order_cols)
    hot = hot_keys(df, key, order_cols[0], rows_per_split)
    x = key_splits(df, key, order_cols[0], rows_per_split, hot)
    w = Window.partitionBy(key, SPLIT).orderBy(*[F.col(c) for c in order_cols])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    if distinct_col:
        is_copy = F.coalesce(F.lag(distinct_col).over(w) == F.col(distinct_col), F.lit(False))
        x = x.withColumn("_copy", is_copy).filter(~F.col("_copy")).drop("_copy")

    x = x.withColumn("_rn", F.row_number().over(w))
    for c in previous:
        x = x.withColumn(f"_w_prev_{c}", F.lag(c).over(w))
    for c in first:
        x = x.withColumn(f"_w_first_{c}", F.first(c).over(upto))
    for c in prior_max:
        x = x.withColumn(f"_w_pmax_{c}", F.max(c).over(before))
    for c in running_sum:
        x = x.withColumn(f"_w_cum_{c}", F.sum(c).over(upto))
    if last_flag:
        x = x.withColumn("_w_last", F.lead(F.lit(True)).over(w).isNull())

    if not hot:
        return _finish_plain(x, previous, first, prior_max, running_sum, last_flag)

    # One row per (hot key, split): what the later splits need to know.
    tail_aggs: list[Column] = [F.count(F.lit(1)).alias("_t_n")]
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    if previous:
        tail_aggs.append(F.max_by(F.struct(*[F.col(c) for c in previous]), order_struct).alias("_t_last"))
    if first:
        tail_aggs.append(F.min_by(F.struct(*[F.col(c) for c in first]), order_struct).alias("_t_first"))
    for c in prior_max:
        tail_aggs.append(F.max(c).alias(f"_t_max_{c}"))
    for c in running_sum:
        tail_aggs.append(F.sum(c).alias(f"_t_sum_{c}"))
    tails = x.filter(F.col(HOT)).groupBy(key, SPLIT).agg(*tail_aggs)

    wt = Window.partitionBy(key).orderBy(SPLIT)
    adj_cols: list[Column] = [F.col(key), F.col(SPLIT)]
    if previous:
        adj_cols.append(F.lag("_t_last").over(wt).alias("_a_prev"))
    if first:
        adj_cols.append(F.first("_t_first").over(wt.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_a_first"))
    for c in prior_max:
        adj_cols.append(F.max(f"_t_max_{c}").over(wt.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_a_max_{c}"))
    for c in running_sum:
        adj_cols.append(F.sum(f"_t_sum_{c}").over(wt.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_a_sum_{c}"))
    if last_flag:
        adj_cols.append(F.lead(SPLIT).over(wt).isNull().alias("_a_last_split"))
    adjust = tails.select(*adj_cols)

    x = x.join(F.broadcast(adjust), [key, SPLIT], "left")
    out = x
    for c in previous:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_a_prev").getField(c))
                             .otherwise(F.col(f"_w_prev_{c}")))
    for c in first:
        out = out.withColumn(f"first_{c}", F.when(F.col(HOT), F.col("_a_first").getField(c))
                             .otherwise(F.col(f"_w_first_{c}")))
    for c in prior_max:
        out = out.withColumn(f"prior_max_{c}", F.greatest(F.col(f"_w_pmax_{c}"), F.col(f"_a_max_{c}")))
    for c in running_sum:
        out = out.withColumn(f"cum_{c}", F.col(f"_w_cum_{c}") + F.coalesce(F.col(f"_a_sum_{c}"), F.lit(0)))
    if last_flag:
        out = out.withColumn("is_last", F.col("_w_last") & F.coalesce(F.col("_a_last_split"), F.lit(True)))
    helper = [c for c in out.columns if c.startswith(("_w_", "_a_", "_t_"))] + ["_rn", SPLIT, HOT]
    return out.drop(*helper)


def _finish_plain(x: DataFrame, previous, first, prior_max, running_sum, last_flag) -> DataFrame:
    """Without hot keys every key is one window partition; nothing crosses."""
    out = x
    for c in previous:
        out = out.withColumnRenamed(f"_w_prev_{c}", f"prev_{c}")
    for c in first:
        out = out.withColumnRenamed(f"_w_first_{c}", f"first_{c}")
    for c in prior_max:
        out = out.withColumnRenamed(f"_w_pmax_{c}", f"prior_max_{c}")
    for c in running_sum:
        out = out.withColumnRenamed(f"_w_cum_{c}", f"cum_{c}")
    if last_flag:
        out = out.withColumnRenamed("_w_last", "is_last")
    return out.drop("_rn", SPLIT, HOT)
