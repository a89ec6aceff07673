"""Ingest checks, per-batch transforms and store compaction."""

import datetime as dt


from heatlens.operators import batches as B
from heatlens.operators.ingest import arrival_delay_by_title, offset_gaps
from heatlens.session import new_work_dir
from heatlens.sources.kv_store import KeyValueStore
from heatlens.sources.tables import MESSAGE_SCHEMA
from heatlens.streaming.batch_ops import transform_each_batch


def test_offset_gaps_against_brute_force(spark):
    offsets = {("t", 0): [0, 1, 2, 5, 6, 10], ("t", 1): [3, 4], ("u", 0): [7, 9, 9]}
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, t, p, o, None, "{}", base) for i, ((t, p), offs) in enumerate(offsets.items()) for o in offs]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    for split in (1, 1_000_000):
        got = sorted(tuple(r) for r in offset_gaps(df, rows_per_split=split).collect())
        want = []
        for (t, p), offs in offsets.items():
            u = sorted(set(offs))
            want += [(t, p, a + 1, b - 1, b - a - 1) for a, b in zip(u, u[1:]) if b - a > 1]
        assert got == sorted(want)


def test_arrival_delay(spark):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    t0 = int(base.timestamp())
    rows = [("a", 1, t0, base + dt.timedelta(seconds=60)), ("a", 2, t0, base + dt.timedelta(hours=2)),
            ("b", 3, t0, base)]
    df = spark.createDataFrame(rows, "id string, seq long, time long, arrival_ts timestamp")
    got = {r.id: r for r in arrival_delay_by_title(df).collect()}
    assert got["a"].messages == 2 and got["a"].max_delay_seconds == 7200 and got["a"].over_one_hour == 1
    assert got["b"].mean_delay_seconds == 0


def test_transform_each_batch_per_batch_latest(spark):
    work = new_work_dir(spark, "t-batch-op")
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("a", 1, 10, 5, base), ("a", 2, 11, 7, base), ("b", 3, 12, 1, base + dt.timedelta(hours=1))]
    spark.createDataFrame(rows, "id string, seq long, time long, raw_heat long, arrival_ts timestamp") \
        .write.parquet(f"{work}/in")
    stream = spark.readStream.schema("id string, seq long, time long, raw_heat long, arrival_ts timestamp") \
        .parquet(f"{work}/in")
    q = transform_each_batch(stream, B.per_batch_latest, f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    got = {(r.id, r.seq, r.messages) for r in spark.read.parquet(f"{work}/out").collect()}
    assert got == {("a", 2, 2), ("b", 3, 1)}


def test_store_compaction_keeps_current_rows(spark):
    work = new_work_dir(spark, "t-compact")
    s = KeyValueStore(spark, f"{work}/a")
    s.initialize(spark.createDataFrame([("k1", "x"), ("k2", "y")], "row_key string, json string"))
    s.upsert(spark.createDataFrame([("k1", "z")], "row_key string, json string"), 0)
    s.compact()
    assert dict(map(tuple, s.current().collect())) == {"k1": "z", "k2": "y"}
    assert {r.batch for r in s.history().select("batch").distinct().collect()} == {-1}


def test_unfinished_compaction_is_not_read(spark):
    path = new_work_dir(spark, "t-compact-stopped") + "/a"
    s = KeyValueStore(spark, path)
    s.initialize(spark.createDataFrame([("k1", "x")], "row_key string, json string"))
    spark.range(0).write.parquet(f"{path}/version=1")  # what a job leaves that stopped before its rows were in place
    assert s.version() == 0
    assert dict(map(tuple, s.current().collect())) == {"k1": "x"}
    s.compact()
    assert s.version() == 1
    assert dict(map(tuple, s.current().collect())) == {"k1": "x"}


def test_writing_goes_on_after_compaction(spark):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "row_key string, json string")

    work = new_work_dir(spark, "t-compact-again")
    s = KeyValueStore(spark, f"{work}/a")
    s.initialize(rows(("k0", "start"), ("k1", "start")))
    s.upsert(rows(("k1", "b4"), ("k2", "b4")), 4)
    s.upsert(rows(("k1", None)), 5)
    s.compact()
    c = KeyValueStore(spark, f"{work}/a")  # as a restarted job opens it
    want = {("k0", "start", None), ("k1", None, 5), ("k2", "b4", 4)}
    assert set(map(tuple, c.last_writes().collect())) == want
    c.upsert(rows(("k1", "b4"), ("k2", "b4")), 4)  # an old batch runs again
    assert set(map(tuple, c.last_writes().collect())) == want
    c.compact()
    assert set(map(tuple, c.last_writes().collect())) == want
    c.upsert(rows(("k1", "b6")), 6)
    assert dict(map(tuple, c.current().collect())) == {"k0": "start", "k1": "b6", "k2": "b4"}


def test_rank_moves_against_brute_force(spark):
    import random
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for hour in range(6):
        for title in rnd.sample(["a", "b", "c", "d", "e", "f", "g", "h"], 6):
            for _ in range(rnd.randint(1, 2)):
                seq += 1
                rows.append((seq, title, float(rnd.randint(0, 50)), base + dt.timedelta(hours=hour, minutes=seq % 60)))
    df = spark.createDataFrame(rows, "seq long, id string, total_heat double, arrival_ts timestamp")
    got = {(r.batch_start.hour, r.direction, r.place): (r.id, r.rank, r.previous_rank) for r in
           B.hourly_rank_moves(df, 2).collect()}
    last = {}
    for s, i, h, ts in rows:
        key = (ts.hour, i)
        if key not in last or s > last[key][0]:
            last[key] = (s, h)
    ranks = {}
    for hour in range(6):
        ids = sorted([i for (hh, i) in last if hh == hour], key=lambda i: (-last[(hour, i)][1], i))
        for r, i in enumerate(ids, 1):
            ranks[(hour, i)] = r
    want = {}
    for hour in range(6):
        moves = []
        for (hh, i), r in ranks.items():
            if hh != hour:
                continue
            prev = [p for p in range(hour) if (p, i) in ranks]
            if prev:
                pr = ranks[(max(prev), i)]
                moves.append((pr - r, i, r, pr))
        ups = sorted([m for m in moves if m[0] > 0], key=lambda m: (-m[0], m[1]))[:2]
        downs = sorted([m for m in moves if m[0] < 0], key=lambda m: (m[0], m[1]))[:2]
        for n, m in enumerate(ups, 1):
            want[(hour, "up", n)] = (m[1], m[2], m[3])
        for n, m in enumerate(downs, 1):
            want[(hour, "down", n)] = (m[1], m[2], m[3])
    assert got == want
