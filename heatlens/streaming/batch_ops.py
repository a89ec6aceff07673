"""Applying table operators to each micro-batch of a stream.

Operators written for DataFrames (per-batch latest rows, joins, windows
over one batch) run unchanged on every micro-batch through
``foreachBatch``; the output of batch ``n`` is written to its own partition
so a replayed batch replaces only its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch_partition(df: DataFrame, batch_id: int, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/micro_batch=<n>`` in ``fmt`` (parquet,
    json, csv, or text for a single string column); only that batch's
    folder is replaced."""
    (df.withColumn("micro_batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("micro_batch").format(fmt).save(path))


def transform_each_batch(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str,
                         checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Run ``transform`` on every micro-batch and write its result under
    ``path/micro_batch=<n>``."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: write_batch_partition(transform(df), bid, path, fmt))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "60 minutes")
    return writer.start()
