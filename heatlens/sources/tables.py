"""Parquet tables in a folder, read as batch DataFrames or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the raw message table, as a consumer delivers records.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A glob that matches ``path`` itself, so a file source accepts a single
    Parquet file as well as a folder of them."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet files as a stream with the fixed message schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def read_kafka_messages(spark: SparkSession, servers: str, topics: str, **options: str) -> DataFrame:
    """Messages from Kafka topics as a stream with the message columns.

    ``topics`` is a comma-separated list, ignored if ``assign`` or
    ``subscribePattern`` is given; other options (startingOffsets,
    maxOffsetsPerTrigger, ...) pass through.  ``seq`` is the offset, which
    repeats across partitions, so ``origin`` names the topic partition and a
    record is known by both.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if not {"assign", "subscribePattern"} & options.keys():
        reader = reader.option("subscribe", ",".join(sorted(set(t.strip() for t in topics.split(",") if t.strip()))))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
        F.concat_ws("/", "topic", "partition").alias("origin"),
    )
