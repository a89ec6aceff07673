"""The product job: consume snapshot messages as a stream, validate, score
each title with state that survives restarts, quarantine rejects and upsert
one current record per title into the key-value table.

One streaming query reads the source once.  Each micro-batch goes to a
``foreachBatch`` writer that, keyed by the batch id, overwrites its own
quarantine partition and its own store partition, so re-running a batch
after a failure changes nothing.  Progress and per-title state live in the
checkpoint folder; starting again with the same folder resumes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatlens.functions.timecols import utc_text
from heatlens.operators import snapshots as S
from heatlens.sources.kv_store import KeyValueStore
from heatlens.streaming.state import score_stream

NOTICE_TEXT = "record added"


def notices(records: DataFrame, text: str = NOTICE_TEXT) -> DataFrame:
    """One notice per record: its arrival time in UTC, a space, ``text``."""
    return records.select("seq", F.concat(utc_text(F.col("arrival_ts")), F.lit(" " + text)).alias("notice"))


@dataclass
class HeatJobPaths:
    store: str
    quarantine: str
    checkpoint: str


def write_heat_batch(batch: DataFrame, batch_id: int, paths: HeatJobPaths, spark: SparkSession,
                     notice_rows: int = 10, notice_text: str = NOTICE_TEXT) -> None:
    """Quarantine, upsert and notices for one scored micro-batch."""
    batch.persist()
    try:
        rejects = batch.filter(F.col("kind") == "r").select("origin", "seq", "value", "reason").dropDuplicates(["origin", "seq"])
        rejects.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
        scored = batch.filter(F.col("kind") == "v")
        last = F.max_by(F.struct(*S.LATEST_COLUMNS[1:]), F.col("turn"))
        latest = scored.groupBy("id").agg(last.alias("_l")).select("id", "_l.*")
        KeyValueStore(spark, paths.store).upsert(S.encode_records(latest), batch_id)
        if notice_rows:
            notices(batch.dropDuplicates(["origin", "seq"]), notice_text).select("notice").show(notice_rows, truncate=False)
    finally:
        batch.unpersist()


def record_columns(messages: DataFrame) -> DataFrame:
    """What scoring needs of a record: its text, arrival and identity."""
    return messages.select(*[c for c in ("origin", "seq", "value", "arrival_ts") if c in messages.columns])


def start_heat_job(spark: SparkSession, messages: DataFrame, paths: HeatJobPaths,
                   available_now: bool = True, processing_time: str | None = None,
                   notice_rows: int = 10) -> StreamingQuery:
    """Start the job over a streaming DataFrame of messages (seq, value,
    arrival_ts), e.g. from Kafka or a folder of Parquet files."""
    src = record_columns(messages)
    classified = S.classified_messages(src)
    scored = score_stream(classified)
    writer = (scored.writeStream
              .foreachBatch(lambda df, bid: write_heat_batch(df, bid, paths, spark, notice_rows))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "60 minutes")
    return writer.start()


def run_heat_job(spark: SparkSession, messages: DataFrame, paths: HeatJobPaths, notice_rows: int = 10) -> None:
    """Process everything available now, then stop."""
    q = start_heat_job(spark, messages, paths, available_now=True, notice_rows=notice_rows)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected records written by the job, each once."""
    return spark.read.parquet(path).dropDuplicates(["origin", "seq"]).select("seq", "value", "reason")
