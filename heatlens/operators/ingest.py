"""Checks on the ingest layer itself: offsets lost between consumed records
and how long snapshots take to arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.operators.sequence import DEFAULT_ROWS_PER_SPLIT, sequence_columns


def offset_gaps(records: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Per topic partition, each run of offsets missing between two consumed
    records: first and last missing offset and how many.

    One topic partition may carry a large share of all records, so the
    ordered scan per partition goes through the hot-key split.
    """
    keyed = (records.select(F.concat_ws("/", "topic", F.col("kafka_partition").cast("string")).alias("_tp"),
                            "topic", "kafka_partition", "kafka_offset")
             .distinct())
    s = sequence_columns(keyed, "_tp", ["kafka_offset"], previous=["kafka_offset"],
                         rows_per_split=rows_per_split)
    missing = F.col("kafka_offset") - F.col("prev_kafka_offset") - 1
    return (s.filter(missing > 0)
            .select("topic", "kafka_partition",
                    (F.col("prev_kafka_offset") + 1).alias("first_missing"),
                    (F.col("kafka_offset") - 1).alias("last_missing"),
                    missing.alias("missing")))


def arrival_delay_by_title(valid_distinct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per title: how long its snapshots took to arrive (arrival_ts minus
    snapshot time, in seconds): count, mean, approximate median and p99,
    maximum, and how many arrived more than an hour late."""
    delay = (F.unix_seconds("arrival_ts") - F.col("time")).alias("delay")
    d = valid_distinct.select("id", delay)
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (d.groupBy("id")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("delay").alias("mean_delay_seconds"),
                 q.alias("_q"), F.max("delay").alias("max_delay_seconds"),
                 F.sum((F.col("delay") > 3600).cast("bigint")).alias("over_one_hour"))
            .select("id", "messages", "mean_delay_seconds",
                    F.col("_q")[0].alias("median_delay_seconds"), F.col("_q")[1].alias("p99_delay_seconds"),
                    "max_delay_seconds", "over_one_hour"))
