"""Message intake, bulk-load files, the restated history, error signatures and the decay-rate backtest."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from heatlens.plans import jobs
from heatlens.sources.bulk_files import write_sorted_files
from heatlens.sources.intake import MessageIntake
from heatlens.sources.tables import MESSAGE_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def records(rng, offsets):
    """Made-up records of several topic partitions; many share an arrival time."""
    rows = [(rng.randrange(10 ** 6), topic, part, o, None, f"{topic}{part}{o}", START + dt.timedelta(seconds=o // 3))
            for topic, part in (("a", 0), ("a", 1), ("b", 0), ("c", 0)) for o in offsets]
    rows += [(r[0] + 1, *r[1:5], "a later copy", r[6]) for r in rng.sample(rows, 20)]
    rng.shuffle(rows)
    return rows


def numbered(intake):
    return {(r.topic, r.kafka_partition, r.kafka_offset): (r.arrival_no, r.value) for r in intake.records().collect()}


def test_intake_goes_on_where_it_stopped(spark, tmp_path):
    rng = random.Random(4)
    first, second = records(rng, range(5, 100)), records(rng, range(5, 160))
    intake = MessageIntake(spark, str(tmp_path))
    intake.consume(spark.createDataFrame(first, MESSAGE_SCHEMA).repartition(7), topics="a, b,a,")
    got = numbered(intake)
    order = sorted({(r[6], *r[1:4]) for r in first if r[1] != "c"})
    assert {k: n for k, (n, _) in got.items()} == {key[1:]: i + 1 for i, key in enumerate(order)}
    assert all(value == f"{k[0]}{k[1]}{k[2]}" for k, (_, value) in got.items())
    assert json.loads(intake.starting_offsets()) == {"a": {"0": 100, "1": 100}, "b": {"0": 100}}

    table = spark.createDataFrame(second, MESSAGE_SCHEMA)
    table.write.parquet(f"{tmp_path}/records/run=2")  # what a run that stopped half-way left
    assert numbered(intake) == got
    intake.consume(table)
    again = numbered(intake)
    assert {k: again[k] for k in got} == got
    new = sorted({(r[6], *r[1:4]) for r in second if r[1:4] not in got})
    assert {k: n for k, (n, _) in again.items() if k not in got} == {key[1:]: len(got) + i + 1 for i, key in enumerate(new)}
    intake.consume(table)
    assert numbered(intake) == again and intake.count() == len(again)


def test_intake_of_assigned_partitions(spark, tmp_path):
    table = spark.createDataFrame(records(random.Random(5), range(50)), MESSAGE_SCHEMA)
    intake = MessageIntake(spark, str(tmp_path))
    intake.consume(table, assigned={("a", 1): 20, ("b", 0): 45, ("z", 3): 7})
    assert sorted(numbered(intake)) == [("a", 1, o) for o in range(20, 50)] + [("b", 0, o) for o in range(45, 50)]
    assert intake.next_offsets() == {("a", 1): 50, ("b", 0): 50, ("z", 3): 7}
    empty = MessageIntake(spark, f"{tmp_path}/empty")
    empty.consume(table.limit(0))
    assert (empty.records().count(), empty.next_offsets()) == (0, {})


def test_bulk_files_are_sorted_and_balanced(spark, tmp_path):
    rng = random.Random(6)
    rows = [("hot" if rng.random() < 0.4 else f"é{rng.randrange(500)}", v, "{}") for v in range(20000)]
    out = write_sorted_files(spark.createDataFrame(rows, "row_key string, version long, json string").repartition(6), f"{tmp_path}/f", 8)
    folders = sorted(d for d in os.listdir(f"{tmp_path}/f") if d.startswith("file_no="))
    assert folders == [f"file_no={n}" for n in range(1, 9)]
    cells = []
    for folder in folders:
        files = [f for f in os.listdir(f"{tmp_path}/f/{folder}") if f.endswith(".parquet")]
        assert len(files) == 1
        part = [(r.row_key, r.version) for r in spark.read.parquet(f"{tmp_path}/f/{folder}/{files[0]}").collect()]
        assert len(part) <= 2 * len(rows) / 8
        cells += part
    assert cells == sorted(((k, v) for k, v, _ in rows), key=lambda c: (c[0].encode(), -c[1]))
    assert out.count() == len(rows)


def test_bulk_load_holds_the_current_records(spark, tiny):
    from heatlens.plans import heat
    cells = jobs.history_bulk_load_job(spark, tiny, files=3)
    newest = cells.groupBy("row_key").agg(F.max_by("json", "version").alias("json"))
    current = heat.encode_heat_records(spark, tiny)
    assert newest.count() == current.count()
    assert newest.exceptAll(current).count() == 0
    assert cells.count() == heat.valid_snapshots(spark, tiny).count()


def plain_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]
