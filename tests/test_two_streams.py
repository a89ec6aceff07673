"""Streams replayed in steps, and two streams that meet per title."""

import random

import pytest
from pyspark.sql import functions as F

from heatlens.plans import streams
from heatlens.session import new_work_dir
from heatlens.streaming.replay import replay
from heatlens.streaming.two_streams import newest_before


def rows_of(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def test_steps_bound_what_a_stream_reads_at_once(spark):
    table = spark.range(1000).withColumn("text", F.lit("x")).repartition(3)
    work, sizes = new_work_dir(spark, "t-steps"), []
    replay([(table, F.col("id"))], f"{work}/in", lambda stream: stream.writeStream.foreachBatch(
        lambda df, n: sizes.append((df.agg(F.min("id")).first()[0], df.count()))).option(
        "checkpointLocation", f"{work}/ck").trigger(availableNow=True).start().awaitTermination(), steps=10)
    assert sum(n for _, n in sizes) == 1000 and len(sizes) == 10
    assert max(n for _, n in sizes) <= 150 and sizes == sorted(sizes)


def test_few_stops_do_not_make_large_steps_and_the_table_is_read_once(spark):
    seen, sizes = spark.sparkContext.accumulator(0), []

    def count(n):
        seen.add(1)
        return n

    table = spark.range(1000).withColumn("text", F.udf(count, "long").asNondeterministic()("id"))
    work = new_work_dir(spark, "t-stops")
    replay([(table, F.col("id"))], f"{work}/in", lambda stream: stream.writeStream.foreachBatch(
        lambda df, n: sizes.append(df.count())).option("checkpointLocation", f"{work}/ck").trigger(
        availableNow=True).start().awaitTermination(), steps=2, rows_per_step=200)
    assert len(sizes) == 5 and sum(sizes) == seen.value == 1000 and max(sizes) <= 250


def test_the_store_is_the_same_after_one_and_many_steps(spark, tiny):
    assert rows_of(streams.heat_stream_job(spark, tiny, steps=20)) == rows_of(streams.heat_stream_job(spark, tiny, steps=1))


@pytest.mark.parametrize("job", [streams.closed_hour_feed, streams.tags_with_heat_stream])
def test_two_streams_give_the_same_in_one_and_many_steps(spark, tiny, job):
    assert rows_of(job(spark, tiny, steps=6)) == rows_of(job(spark, tiny, steps=1))


def test_newest_message_in_reach():
    rng = random.Random(3)
    for _ in range(300):
        messages = sorted((rng.randrange(40), rng.randrange(30), n) for n in range(rng.randrange(12)))
        moments = sorted(rng.randrange(50) for _ in range(8))
        for moment, found in zip(moments, newest_before(messages, moments, 9)):
            fit = [m[1] for m in messages if moment - 9 < m[0] <= moment]
            assert found[0] == max(fit, default=None)
