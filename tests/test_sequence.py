"""The hot-key split path gives exactly what one window per key gives."""

import random

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from heatlens.operators.sequence import sequence_columns


def brute_force(rows):
    out = {}
    by_key = {}
    for k, o, v in sorted(set(rows), key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        first = seq[0][1]
        cum = 0
        pmax = None
        for i, (o, v) in enumerate(seq):
            cum += v
            out[(k, o)] = (seq[i - 1][1] if i else None, first, pmax, cum, i == len(seq) - 1)
            pmax = v if pmax is None else max(pmax, v)
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 400), st.integers(-50, 50)),
    min_size=1, max_size=120)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, split=st.sampled_from([1, 3, 7, 1_000_000]))
def test_split_equals_brute_force(spark, rows, split):
    # Copies of a row (same key and order value) must count once.
    dedup = {}
    for k, o, v in rows:
        dedup.setdefault((k, o), v)
    data = [(k, o, v) for (k, o), v in dedup.items()]
    data += [data[0]] if data else []
    df = spark.createDataFrame(data, "k string, o long, v long")
    got = sequence_columns(df, "k", ["o"], previous=["v"], first=["v"], prior_max=["v"], running_sum=["v"],
                           last_flag=True, distinct_col="o", rows_per_split=split).collect()
    want = brute_force(data)
    assert len(got) == len(want)
    for r in got:
        assert (r.prev_v, r.first_v, r.prior_max_v, r.cum_v, r.is_last) == want[(r.k, r.o)]


def test_hot_key_is_split(spark):
    rnd = random.Random(1)
    data = [("hot", o, rnd.randrange(100)) for o in range(1000)] + [("cold", o, 1) for o in range(5)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    from heatlens.operators.sequence import key_splits
    split = key_splits(df, "k", "o", 100)
    parts = {r.k: r.n for r in split.groupBy("k").agg(F.count_distinct("_split").alias("n")).collect()}
    assert parts["hot"] == 10 and parts["cold"] == 1


def test_sessions_with_hot_split_equal_plain(spark):
    import datetime as dt
    from heatlens.operators.windows import activity_sessions
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows, t = [], 0
    for seq in range(400):
        t += rnd.choice([60, 600, 1700, 1799, 1800, 1801, 5000])
        rows.append(("hot" if seq % 4 else "cold", seq, base + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "id string, seq long, arrival_ts timestamp")
    plain = sorted(map(tuple, activity_sessions(df, 1800).collect()))
    split = sorted(map(tuple, activity_sessions(df, 1800, rows_per_split=20).collect()))
    assert plain == split
    brute = {}
    for i, _, ts in sorted(rows, key=lambda r: (r[0], r[2])):
        sess = brute.setdefault(i, [])
        if sess and (ts - sess[-1][1]).total_seconds() < 1800:
            sess[-1][1] = ts
            sess[-1][2] += 1
        else:
            sess.append([ts, ts, 1])
    want = sorted((i, a.replace(tzinfo=None), (b + dt.timedelta(seconds=1800)).replace(tzinfo=None), n)
                  for i, ss in brute.items() for a, b, n in ss)
    assert [(r[0], r[1], r[2], r[3]) for r in plain] == want
