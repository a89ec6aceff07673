"""Plain text and binary file sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a ``line`` column; only ``\\n`` ends a line."""
    return spark.read.option("lineSep", LINE_SEP).text(path).withColumnRenamed("value", "line")


def write_pairs_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` lines as text files; fails if ``path`` exists."""
    line = F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode("errorifexists").option("lineSep", LINE_SEP).text(path)


def read_pairs_text(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read ``(key,value)`` lines back; the key may itself hold commas."""
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)$"
    lines = spark.read.option("lineSep", LINE_SEP).text(path)
    return lines.select(F.regexp_extract("value", pattern, 1).alias(key),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias(value))


def write_binary(df: DataFrame, path: str) -> DataFrame:
    """Save rows in a reloadable binary format (Parquet) and reload them."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
