"""Streams equal tables: scoring across batches and restarts, idempotent
batch writes, re-sent message removal and notices."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from heatlens.operators import snapshots as S
from heatlens.session import new_work_dir
from heatlens.sources.kv_store import KeyValueStore
from heatlens.sources.tables import MESSAGE_SCHEMA, read_table
from heatlens.streaming import heat_job as J
from heatlens.streaming.dedup import CoveredTime, drop_resent
from heatlens.streaming.scored_stream import run_scored_stream
from tests.helpers import SCENARIO, messages_df, snapshot


def land(spark, df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    for f in sorted(os.listdir(f"{folder}/{name}")):
        if f.endswith(".parquet"):
            os.rename(f"{folder}/{name}/{f}", f"{folder}/{name}.parquet")


def batches_of_scenario(spark):
    by_batch = {}
    for batch, seq, i, t, c in SCENARIO:
        by_batch.setdefault(batch, []).append((seq, snapshot(i, t, c), batch))
    return [messages_df(spark, rows) for _, rows in sorted(by_batch.items())]


def test_stream_scores_equal_table_scores(spark):
    work = new_work_dir(spark, "t-stream")
    os.makedirs(f"{work}/in")
    parts = batches_of_scenario(spark)
    for i, part in enumerate(parts):
        land(spark, part, f"{work}/stage", f"b{i}")
        os.replace(f"{work}/stage/b{i}.parquet", f"{work}/in/b{i}.parquet")
        os.utime(f"{work}/in/b{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{work}/in")
    got = {r.seq: r for r in run_scored_stream(spark, stream, f"{work}/out", f"{work}/ck").collect()}
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    want = {r.seq: r for r in S.scored_snapshots(table).collect()}
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        assert (g.raw_heat, g.heat_delta, g.comment_total) == (w.raw_heat, w.heat_delta, w.comment_total)
        assert g.total_heat == pytest.approx(w.total_heat, rel=1e-12)


def test_replayed_batch_changes_nothing(spark, tiny):
    work = new_work_dir(spark, "t-replay")
    paths = J.HeatJobPaths(store=f"{work}/store", quarantine=f"{work}/q", checkpoint=f"{work}/ck")
    store = KeyValueStore(spark, paths.store)
    store.initialize(read_table(spark, tiny, "heat_store").select("row_key", "json"))
    msgs = read_table(spark, tiny, "snapshot_messages")
    scored = S.classified_messages(msgs.select("seq", "value", "arrival_ts"))
    from heatlens.streaming.state import finish_scores, keyed_for_state
    from pyspark.sql import Window
    k = keyed_for_state(scored)
    w = Window.partitionBy("kind", "key").orderBy("seq")
    batch = finish_scores(k.withColumn("prev_raw_heat", F.lag("raw_heat").over(w))
                          .withColumn("first_time", F.first("time").over(w)).withColumn("turn", F.col("seq")))
    J.write_heat_batch(batch, 0, paths, spark, notice_rows=0)
    first = sorted(map(tuple, store.current().collect()))
    q1 = sorted(map(tuple, J.quarantine(spark, paths.quarantine).collect()))
    J.write_heat_batch(batch, 0, paths, spark, notice_rows=0)
    assert sorted(map(tuple, store.current().collect())) == first
    assert sorted(map(tuple, J.quarantine(spark, paths.quarantine).collect())) == q1
    assert len({r[0] for r in q1}) == len(q1)


def test_store_last_write_wins(spark):
    work = new_work_dir(spark, "t-kv")
    store = KeyValueStore(spark, f"{work}/kv")
    # Made-up records for the test; the test row key holds plain text.
    store.initialize(spark.createDataFrame([("row-a", "plain words"), ("k", "{}")], "row_key string, json string"))
    store.upsert(spark.createDataFrame([("row-a", '{"a":"1"}')], "row_key string, json string"), 0)
    store.upsert(spark.createDataFrame([("row-a", '{"a":"2"}')], "row_key string, json string"), 1)
    store.upsert(spark.createDataFrame([("row-a", '{"a":"2"}')], "row_key string, json string"), 1)
    assert dict(map(tuple, store.current().collect())) == {"row-a": '{"a":"2"}', "k": "{}"}


def brute_force_kept(rows, horizon_us):
    kept = []
    by_seq = {}
    for r in rows:
        by_seq[r[0]] = r
    ordered = sorted(by_seq.values())
    for i, (seq, key, value, ts) in enumerate(ordered):
        drop = any(k == key and v == value and 0 <= (ts - t).total_seconds() * 1e6 <= horizon_us
                   for s, k, v, t in ordered[:i])
        if not drop:
            kept.append(seq)
    return sorted(kept)


def test_resent_messages_dropped_within_horizon(spark):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", "x", base), (2, "a", "x", base + dt.timedelta(minutes=50)),
        (3, "a", "x", base + dt.timedelta(minutes=100)), (4, "a", "x", base + dt.timedelta(minutes=300)),
        (5, None, "y", base), (6, None, "y", base + dt.timedelta(minutes=10)), (6, None, "y", base + dt.timedelta(minutes=10)),
        (7, "b", None, base), (8, "b", None, base + dt.timedelta(minutes=5)), (9, "c", "x", base),
    ]
    work = new_work_dir(spark, "t-dedup")
    df = spark.createDataFrame([(s, "t", 0, s, k, v, ts) for s, k, v, ts in rows], MESSAGE_SCHEMA)
    df.write.parquet(f"{work}/in")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/in")
    q = (drop_resent(stream).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r.seq for r in spark.read.parquet(f"{work}/out").collect())
    assert got == brute_force_kept(rows, 3600 * 1_000_000) == [1, 4, 5, 7, 9]


def test_late_and_later_copies_in_a_stream(spark):
    base = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    hours = lambda n: base + dt.timedelta(hours=n)
    work = new_work_dir(spark, "t-dedup-late")
    steps = [
        [(1, "a", "x", hours(0)), (2, "late", "z", hours(9)), (3, "", None, hours(0))],
        [(4, "a", "x", hours(-6)), (5, "a", "y", hours(-6)), (2, "late", "z", hours(9)), (6, None, "", hours(9))],
        [(7, "late", "z", hours(9.5)), (8, "late", "z", hours(11)), (9, None, "", hours(10))],
    ]
    for step in steps:
        df = spark.createDataFrame([(s, "t", 0, s, k, v, ts) for s, k, v, ts in step], MESSAGE_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = drop_resent(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/in"), buckets=1)
        stream.writeStream.format("parquet").option("path", f"{work}/out").option(
            "checkpointLocation", f"{work}/ck").trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{work}/out").collect()) == [1, 2, 3, 4, 5, 6, 8]


def test_covered_time_merges_spans_in_any_order():
    rng = random.Random(5)
    for _ in range(200):
        time, seen = CoveredTime(), []
        for us in (rng.randrange(60) for _ in range(25)):
            assert time.add(us, us + 7) == any(0 <= us - r <= 7 for r in seen)
            seen.append(us)
        assert all(a < b for a, b in zip(time.ends, time.starts[1:]))


def test_notices_are_utc_text(spark):
    df = messages_df(spark, [(1, "{}", 3)])
    row = J.notices(df).first()
    assert row.notice == "2024-01-01 03:01:00 record added"
