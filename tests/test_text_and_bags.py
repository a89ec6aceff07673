"""Tokens, word counts, line filters and bag operators on small made-up inputs."""

from pyspark.sql import functions as F

from heatlens.operators import bags as G


def test_map_sum_average(spark):
    ints = spark.createDataFrame([(i,) for i in range(1, 11)] + [(None,)], "v int")
    assert [r.sq for r in G.map_values(ints.filter("v <= 6"), G.square, "v", "sq").orderBy("sq").collect()] == [1, 4, 9, 16, 25, 36]
    assert G.sum_values(ints, "v").first().total == 55
    avg = G.average_values(ints, "v").first()
    assert (avg.n, avg.avg_trunc, avg.avg) == (10, 5, 5.5)
    neg = G.average_values(spark.createDataFrame([(-7,), (2,)], "v int"), "v").first()
    assert neg.avg_trunc == -2


def test_bag_set_operations(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",), (None,)], "tag string")
    right = spark.createDataFrame([("b",), ("d",), (None,)], "tag string")
    key = lambda rows: sorted(rows, key=lambda x: (x is None, x))
    assert key([r.tag for r in G.distinct_values(left, "tag").collect()]) == ["a", "b", "c", None]
    assert G.union_all(left, right).count() == 9
    assert key([r.tag for r in G.intersect_values(left, right, "tag").collect()]) == ["b", None]
    assert key([r.tag for r in G.subtract_values(left, right, "tag").collect()]) == ["a", "a", "c"]


def test_top_and_least_k(spark):
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate([5, 3, 9, 9, 1, None])], "title_id string, episodes int")
    assert [r.episodes for r in G.top_k(df, "episodes", 3).collect()] == [9, 9, 5]
    least = G.least_k(df.filter(F.col("episodes").isNotNull()), ["episodes", "title_id"], 2, ["title_id", "episodes"])
    assert [(r.rank, r.title_id) for r in least.collect()] == [(1, "t4"), (2, "t1")]


def test_row_count_and_take_first(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "position long, line string")
    assert G.row_count(df).first().n == 3
    assert [r.line for r in G.take_first(df, 2, ["position"]).collect()] == ["a", "b"]


def test_tumbling_periods(spark):
    import datetime as dt
    from heatlens.operators.windows import tumbling
    ts = dt.datetime(2024, 3, 1, 10, 0, 25, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = tumbling(df, "ts", "10 seconds").first()
    assert row.period_start.second == 20
