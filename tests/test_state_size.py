"""Streams keep one state per bucket of titles, so a micro-batch costs the same few calls however many titles it has."""

import datetime as dt
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from heatlens.operators.snapshots import scored_snapshots
from heatlens.session import new_work_dir
from heatlens.sources.tables import MESSAGE_SCHEMA
from heatlens.streaming import state, two_streams
from heatlens.streaming.replay import replay
from heatlens.streaming.scored_stream import run_scored_stream, scored_stream, write_hour_folders
from tests.helpers import BASE, messages_df, snapshot

TITLES = 600


def streams_of_many_titles(spark):
    """Made-up messages and tags, one of each for every title."""
    work = new_work_dir(spark, "t-many-titles")
    messages_df(spark, [(n, snapshot(f"title {n}", n, [n] * 9), 1) for n in range(TITLES)]).write.parquet(f"{work}/messages")
    at = dt.datetime.fromtimestamp(BASE + 7000, dt.timezone.utc)
    tags = spark.createDataFrame([(n, f"title {n}", n, "x", at) for n in range(TITLES)],
                                 "tag_id long, title_id string, user_id long, tag string, tagged_at timestamp")
    tags.write.parquet(f"{work}/tags")
    return (work, spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/messages"),
            spark.readStream.schema(tags.schema).parquet(f"{work}/tags"))


def most_states(stream, checkpoint):
    query = stream.writeStream.format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)


def test_states_of_scoring(spark):
    work, messages, _ = streams_of_many_titles(spark)
    assert 0 < most_states(scored_stream(messages), f"{work}/ck") <= state.TITLE_BUCKETS < TITLES


def test_states_of_closed_hours(spark):
    work, messages, tags = streams_of_many_titles(spark)
    assert 0 < most_states(two_streams.closed_hours(messages, tags), f"{work}/ck") <= two_streams.BUCKETS < TITLES


def test_states_of_tags_with_heat(spark):
    work, messages, tags = streams_of_many_titles(spark)
    assert 0 < most_states(two_streams.tags_with_heat(tags, messages), f"{work}/ck") <= two_streams.BUCKETS < TITLES


def test_hour_folders_take_each_row_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(seq):
        seen.add(1)
        return seq

    at = F.timestamp_seconds(F.lit(BASE) + F.col("id") * 60)
    batch = spark.range(500).select(F.udf(count, "long")("id").alias("seq"), F.lit("A").alias("id"), at.alias("arrival_ts"),
                                    F.col("id").alias("raw_heat"), F.lit(1.0).alias("total_heat"))
    root = new_work_dir(spark, "t-hours")
    write_hour_folders(batch, 0, root)
    assert spark.read.parquet(root).count() == seen.value == 500


def test_titles_of_one_bucket_go_on_after_a_restart(spark):
    """Made-up messages, two for each of many titles; the second ones arrive after the query has stopped."""
    work = new_work_dir(spark, "t-restart")
    table = messages_df(spark, [(n, snapshot(f"title {n % TITLES}", n, [n] * 9), 1) for n in range(2 * TITLES)])
    replay([(table, F.col("seq"))], f"{work}/in", lambda stream: run_scored_stream(spark, stream, f"{work}/out", f"{work}/ck"), steps=2)
    columns = ["seq", "id", "raw_heat", "heat_delta", F.round("decay", 9)]
    got, want = spark.read.parquet(f"{work}/out").select(columns), scored_snapshots(table).select(columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.where("heat_delta > 0").count() == TITLES


def test_busy_title_is_scored_part_by_part():
    """Made-up rows of one title, in parts that interleave; no output frame is larger than a part."""
    parts = [pd.DataFrame({"kind": "v", "bucket": 1, "origin": "", "seq": range(n, 1000, 10), "arrival_ts": pd.Timestamp(BASE, unit="s"),
                           "id": "A", "time": range(n, 1000, 10), "title": [f"name {i}" for i in range(n, 1000, 10)],
                           "raw_heat": range(n, 1000, 10)}) for n in (3, 0, 9, 1, 2, 8, 5, 4, 7, 6, 3)]
    held = []
    got = list(state._advance(("v", 1), iter(parts), SimpleNamespace(getOption=None, update=held.append)))
    assert [len(part) for part in got] == [100] * 10
    rows = pd.concat(got).sort_values("seq")
    assert rows["title"].tolist() == [f"name {i}" for i in range(1000)]
    assert rows["prev_raw_heat"].tolist()[1:] == rows["turn"].tolist()[:-1] == list(range(999))
    assert set(rows["first_time"]) == {0} and held == [(["A"], [""], [999], [0], [999])]


def test_python_gets_only_the_wanted_columns(spark):
    _, messages, _ = streams_of_many_titles(spark)
    assert "title" in scored_stream(messages).columns
    assert not {"title", "value", "watching"} & set(scored_stream(messages, ["comment_total"]).columns)
