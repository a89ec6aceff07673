"""Streaming jobs run over the stored tables replayed as streams.

Each run uses a new folder under the session's checkpoint directory for its
checkpoint and output. The tables are replayed in steps of bounded size; after the
last one the job returns its output read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.plans.common import MESSAGES
from heatlens.session import new_work_dir
from heatlens.sources.kv_store import KeyValueStore
from heatlens.sources.tables import read_table
from heatlens.streaming import heat_job as J
from heatlens.streaming import two_streams as W
from heatlens.streaming.dedup import drop_resent
from heatlens.streaming.replay import replay
from heatlens.streaming.scored_stream import run_hour_folder_sink, run_scored_stream


def _replay_messages(spark: SparkSession, data_dir: str, work: str, process: Callable[[DataFrame], None],
                     steps: int | None) -> None:
    """Messages in order of their arrival number, so each title's records come in turn."""
    replay([(read_table(spark, data_dir, MESSAGES), F.col("seq"))], f"{work}/landed", process, steps)


def heat_stream_job(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """The streaming upsert job over the message table, starting from the
    stored heat table; returns the resulting key-value table."""
    work = new_work_dir(spark, "heat-stream")
    paths = J.HeatJobPaths(store=f"{work}/store", quarantine=f"{work}/quarantine", checkpoint=f"{work}/checkpoint")
    store = KeyValueStore(spark, paths.store)
    store.initialize(read_table(spark, data_dir, "heat_store").select("row_key", "json"))
    _replay_messages(spark, data_dir, work, lambda stream: J.run_heat_job(spark, stream, paths), steps)
    return store.current()


def heat_stream_resume(spark: SparkSession, data_dir: str, stops: int = 3) -> DataFrame:
    """The streaming upsert job stopped ``stops`` times and restarted from its checkpoint.

    A large table makes it stop more often, since the steps between are of bounded size."""
    return heat_stream_job(spark, data_dir, steps=stops + 1)


def stream_scored_snapshots(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """Stateful streaming scores, one row per valid distinct record."""
    work = new_work_dir(spark, "scored-stream")
    _replay_messages(spark, data_dir, work, lambda stream: run_scored_stream(spark, stream, f"{work}/out", f"{work}/checkpoint"), steps)
    return spark.read.parquet(f"{work}/out").drop("arrival_ts")


def ingest_notices(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """A timestamped notice per distinct record, ten printed per batch.

    The stream's state remembers every seq, so a copy in a later batch gives no second notice."""
    work = new_work_dir(spark, "notices")

    def write(batch, batch_id):
        rows = J.notices(batch)
        rows.select("notice").show(10, truncate=False)
        rows.write.mode("overwrite").parquet(f"{work}/out/batch_id={batch_id}")

    def process(stream):
        (stream.select("seq", "arrival_ts").dropDuplicates(["seq"]).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    _replay_messages(spark, data_dir, work, process, steps)
    return spark.read.parquet(f"{work}/out").select("seq", "notice")


def stream_dedup_messages(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """Records kept after dropping those re-sent within one hour."""
    work = new_work_dir(spark, "dedup")

    def process(stream):
        (drop_resent(stream).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").outputMode("append").trigger(availableNow=True)
         .start().awaitTermination())

    _replay_messages(spark, data_dir, work, process, steps)
    return spark.read.parquet(f"{work}/out").select("seq", "arrival_ts")


def per_batch_file_sink(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """Scored valid records written to one folder per arrival hour, read back."""
    work, out = new_work_dir(spark, "hour-folders"), []
    _replay_messages(spark, data_dir, work, lambda stream: out.append(
        run_hour_folder_sink(spark, stream, f"{work}/out", f"{work}/checkpoint")), steps)
    return out[-1]


def _replay_with_tags(spark: SparkSession, data_dir: str, work: str, process: Callable[[DataFrame, DataFrame], None],
                      steps: int | None) -> None:
    """Messages and tags side by side in time, then the end of both streams."""
    messages, tags = read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, "user_tags")
    replay([(messages, F.unix_micros("arrival_ts")), (tags, F.unix_micros("tagged_at"))], f"{work}/landed", process, steps,
           last=[W.end_of_stream(messages, "arrival_ts"), W.end_of_stream(tags, "tagged_at")])


def closed_hour_feed(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """Each title's snapshots and tags of an hour, published once when the hour closes.

    Late messages go to the table ``late`` beside the one returned."""
    work = new_work_dir(spark, "closed-hours")

    def process(messages, tags):
        (W.closed_hours(messages, tags).writeStream.foreachBatch(lambda df, n: W.write_closed_hours(df, n, f"{work}/out"))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    _replay_with_tags(spark, data_dir, work, process, steps)
    return spark.read.parquet(f"{work}/out/hours").drop("batch")


def tags_with_heat_stream(spark: SparkSession, data_dir: str, steps: int | None = None) -> DataFrame:
    """Each user tag with its title's raw heat as known when the tag was made."""
    work = new_work_dir(spark, "tags-with-heat")

    def process(messages, tags):
        (W.tags_with_heat(tags, messages).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    _replay_with_tags(spark, data_dir, work, process, steps)
    return spark.read.parquet(f"{work}/out")
