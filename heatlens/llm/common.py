"""Words, row keys and joins on them, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for null or blank texts."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def settled(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` computed once a row, whatever is filtered or computed from them later.

    They pass through a generator, which the optimizer doesn't look behind. Else it
    would copy long expressions into each filter and each lambda that uses them.
    """
    row = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select(*[c for c in df.columns if c not in columns], row.alias("_settled")).select("*", "_settled.*").drop("_settled")


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that Spark can hash, so copies of a text or URL differ by their ids."""
    return F.xxhash64(*[f.name for f in df.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))])


def text_key(text: Column) -> Column:
    """With a document's id, a key that every scan of the table gives alike.

    Rows that agree in id and text share it, and so any decision on them.
    """
    return F.xxhash64(F.coalesce(text, F.lit("")), F.length(text))


def among_rows(docs: DataFrame, listed: DataFrame, how: str, text_col: str, id_col: str) -> DataFrame:
    """``docs``, as a struct ``row`` whose names clash with none, joined with the rows ``_id`` and ``text_key`` of a list.

    The list grows with the documents, so it is sorted and merged with the texts at
    every size. Neither side has to fit in memory, and a small run costs what a large
    one does for each document.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"))
    joined = rows.join(listed.hint("merge"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("text_key")), how)
    return joined.drop("id", "key", "_id", "text_key")


def without_rows(docs: DataFrame, listed: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``docs`` without the listed rows."""
    return among_rows(docs, listed, "left_anti", text_col, id_col).select("row.*")
