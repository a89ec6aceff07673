"""Streaming snapshot scoring to an exactly-once Parquet sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.timecols import utc_hour_start, utc_text
from heatlens.operators import snapshots as S
from heatlens.streaming.heat_job import record_columns
from heatlens.streaming.state import score_stream

SCORED_STREAM_COLUMNS = ("seq", "id", "time", "raw_heat", "heat_delta", "decay", "total_heat", "comment_total")


def scored_stream(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One scored row per valid distinct record of a message stream, with the
    message's ``columns`` (default: all)."""
    src = record_columns(messages)
    valid = S.classified_messages(src).filter(F.col("reason").isNull())
    return score_stream(valid, columns)


def run_scored_stream(spark: SparkSession, messages: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append scored rows to Parquet files with the file sink's commit log,
    process what is available, and read the committed result back."""
    q = (scored_stream(messages, SCORED_STREAM_COLUMNS).select(*SCORED_STREAM_COLUMNS, "arrival_ts")
         .writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_path)


def write_hour_folders(batch: DataFrame, batch_id: int, root: str, prefix: str = "batch=") -> None:
    """Write a micro-batch of scored rows into one folder per UTC arrival
    hour, ``<root>/<prefix><yyyy-MM-ddTHH>``; inside it the micro-batch has
    its own sub-folder, so writing a batch again replaces only its files.
    ``prefix`` is a partition column's name and ``=``."""
    if len(prefix) < 2 or prefix.find("=") != len(prefix) - 1:
        raise ValueError("prefix must be a name followed by '='")
    rows = (batch.withColumn("batch_start", utc_hour_start(F.col("arrival_ts")))
            .withColumn("_hour", F.translate(F.substring(utc_text(F.col("batch_start")), 1, 13), " ", "T"))
            .withColumn("_part", F.lit(int(batch_id))))
    col = prefix[:-1]
    # Finding the ranges reads the rows once more, so they are kept: scoring them twice would cost as much again.
    rows = (rows.withColumnRenamed("_hour", col)
            .select("batch_start", "seq", "id", "raw_heat", "total_heat", col, "_part").persist())
    # Range-partitioned on (hour, seq): each task holds a contiguous run of
    # hours, so a replay spanning many hours writes about one file per hour,
    # while one busy hour is still cut into balanced slices.
    try:
        (rows.repartitionByRange("batch_start", "seq")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(col, "_part").parquet(root))
    finally:
        rows.unpersist()


def run_hour_folder_sink(spark: SparkSession, messages: DataFrame, root: str, checkpoint: str,
                         prefix: str = "batch=") -> DataFrame:
    """Score a message stream and write each arrival hour to its own folder;
    returns all folders read back together."""
    q = (scored_stream(messages, SCORED_STREAM_COLUMNS).writeStream
         .foreachBatch(lambda df, bid: write_hour_folders(df, bid, root, prefix))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(root).select("batch_start", "seq", "id", "raw_heat", "total_heat")
