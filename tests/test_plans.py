"""Physical plans: one parse per message, no Python in table queries,
pruned scans, and window operators that also run on streams."""

import datetime as dt

import pytest

from heatlens.operators import windows as W
from heatlens.plans import batches, heat, quality, windows
from heatlens.session import new_work_dir, remove_work_dirs
from heatlens.streaming.scored_stream import write_hour_folders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [heat.valid_snapshots, heat.snapshot_rejects, heat.latest_heat,
                                batches.hourly_batches, quality.late_snapshots, windows.snapshot_gaps])
def test_table_queries_run_without_python(spark, tiny, fn):
    plan = physical(fn(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_message_scan_reads_only_needed_columns(spark, tiny):
    plan = physical(heat.snapshot_rejects(spark, tiny))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_hour_folders_replace_only_their_batch(spark):
    root = new_work_dir(spark, "t-hours") + "/out"
    base = dt.datetime(2024, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    schema = "seq long, id string, raw_heat long, total_heat double, arrival_ts timestamp"
    b0 = spark.createDataFrame([(1, "a", 1, 1.0, base), (2, "a", 2, 2.0, base + dt.timedelta(hours=1))], schema)
    b1 = spark.createDataFrame([(3, "b", 3, 3.0, base + dt.timedelta(hours=1))], schema)
    write_hour_folders(b0, 0, root)
    write_hour_folders(b1, 1, root)
    write_hour_folders(b1, 1, root)
    back = spark.read.parquet(root)
    assert sorted(r.seq for r in back.collect()) == [1, 2, 3]
    assert sorted(r.batch for r in back.select("batch").distinct().collect()) == ["2024-03-01T10", "2024-03-01T11"]


def test_sliding_counts_on_a_stream_equal_the_table(spark):
    work = new_work_dir(spark, "t-win")
    base = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(i, "x" if i % 3 else None, base + dt.timedelta(minutes=37 * i)) for i in range(20)]
    df = spark.createDataFrame(rows, "tag_id long, tag string, tagged_at timestamp")
    df.write.parquet(f"{work}/in")
    last = max(r[2] for r in rows).replace(tzinfo=None)
    key = lambda r: tuple(str(x) for x in r)
    # Append mode emits a window once the watermark (the newest time) passes its end.
    table = sorted((tuple(r) for r in W.window_value_counts(df, "tagged_at", "tag").collect()
                    if r.window_end <= last), key=key)
    stream = (spark.readStream.schema("tag_id long, tag string, tagged_at timestamp").parquet(f"{work}/in")
              .withWatermark("tagged_at", "0 seconds"))
    q = (W.window_value_counts(stream, "tagged_at", "tag").writeStream.outputMode("append")
         .format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted((tuple(r) for r in spark.read.parquet(f"{work}/out").collect()), key=key)
    assert streamed == table and len(table) > 10


def test_work_dirs_are_removed(spark):
    import os
    path = new_work_dir(spark, "t-clean")
    assert os.path.isdir(path.replace("file:", ""))
    assert remove_work_dirs(spark) >= 1
    assert not os.path.exists(path.replace("file:", ""))


def test_cluster_settings_scale_with_cores():
    from heatlens.session import cluster_conf
    conf = cluster_conf(4000)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.sql.files.maxPartitionBytes"] == "256m"
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]


def test_panes_equal_spark_windows(spark):
    import random

    from pyspark.sql import functions as F
    rnd = random.Random(4)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(-5, 50), base + dt.timedelta(seconds=rnd.randint(0, 40000)))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v long, ts timestamp")
    specs = [("n", "count", None), ("total", "sum", "v"), ("top", "max", "v")]
    for length, slide in (("3 hours", "1 hour"), ("2 hours", "30 minutes")):
        got = sorted(map(tuple, W.windowed_agg(df, "ts", ["k"], specs, length, slide).collect()),
                     key=lambda r: tuple(str(x) for x in r))
        w = F.window("ts", length, slide)
        want = sorted(map(tuple, df.groupBy(w.alias("w"), "k").agg(F.count(F.lit(1)), F.sum("v"), F.max("v"))
                          .select("w.start", "w.end", "k", "count(1)", "sum(v)", "max(v)").collect()),
                      key=lambda r: tuple(str(x) for x in r))
        assert got == want
