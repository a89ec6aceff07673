"""Records of several topic partitions, whose offsets overlap."""

import datetime as dt

from pyspark.sql import functions as F

from heatlens.functions.timecols import utc_text
from heatlens.sources.kv_store import KeyValueStore
from heatlens.streaming.heat_job import HeatJobPaths, quarantine, run_heat_job
from heatlens.streaming.scored_stream import scored_stream
from tests.helpers import snapshot

SCHEMA = "origin string, seq long, value string, arrival_ts timestamp"


def records(batch, start):
    """Made-up records of one title: partitions p/0 and p/1 both number from ``start``."""
    at = dt.datetime(2024, 1, 1, batch, tzinfo=dt.timezone.utc)
    out = []
    for i in range(4):
        for p in range(2):
            value = snapshot("A", i, [10 * batch + 2 * i + p] * 9) if i else f"broken {batch} {p}"
            out.append((f"p/{p}", start + i - 3 * p, value, at + dt.timedelta(minutes=2 * i + p)))
    return out


def test_no_record_is_lost_or_repeated(spark, tmp_path):
    folder = str(tmp_path / "in")
    first, second = records(1, 10), records(2, 14)
    for rows in (first, second + first[:2] + first[-2:]):  # the second file also replays some records
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    paths = HeatJobPaths(*(str(tmp_path / n) for n in ("store", "rejects", "job")))
    query = scored_stream(stream).writeStream.format("memory").queryName("scored").option(
        "checkpointLocation", str(tmp_path / "scores")).trigger(availableNow=True).start()
    query.awaitTermination()
    scored = {(r.origin, r.seq) for r in spark.table("scored").collect()}
    assert spark.table("scored").count() == len(scored) == 12
    run_heat_job(spark, stream, paths, notice_rows=0)
    assert sorted(r.value for r in quarantine(spark, paths.quarantine).collect()) == [f"broken {b} {p}" for b in (1, 2) for p in (0, 1)]
    assert '"awaiting":"27"' in KeyValueStore(spark, paths.store).current().first()["json"].replace(" ", "")


def test_utc_text_when_clocks_go_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark.range(2).select(utc_text(F.timestamp_seconds(F.col("id") * 3600 + 1730622600)).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.t for r in rows] == ["2024-11-03 08:30:00", "2024-11-03 09:30:00"]
