"""Sorted files that don't overlap, for bulk load into a key-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_sorted_files(cells: DataFrame, path: str, files: int = 8) -> DataFrame:
    """Write ``cells`` (row_key, version, json) by row key, newest version first, as one file in each folder ``file_no=<n>``.

    Spark samples both columns to cut the order into ranges of about equal size, so a
    busy row key's versions may span files. Few cells may give fewer files. ``cells``
    is read twice and should be a written table. Fails if ``path`` exists.
    """
    order = [F.col("row_key"), F.desc("version")]
    ranges = cells.repartitionByRange(files, *order).withColumn("file_no", F.spark_partition_id() + 1)
    ranges.sortWithinPartitions("file_no", *order).write.mode("errorifexists").partitionBy("file_no").parquet(path)
    return cells.sparkSession.read.parquet(path).select("file_no", "row_key", "version", "json")
