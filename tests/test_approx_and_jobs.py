"""Approximate queries within their error budgets, and the writing jobs."""

import math

import pytest
from pyspark.sql import functions as F
from heatlens.plans import batches, heat, jobs
from heatlens.session import new_work_dir
from heatlens.sources import files
from heatlens.sources.tables import read_table


def test_distinct_titles_estimate_within_five_percent(spark, odd):
    est = {r.batch_start: r.titles_estimate for r in batches.approx_distinct_titles_hourly(spark, odd).collect()}
    exact = {r.batch_start: r.titles for r in batches.hourly_active_titles(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_text_source_reads_lines(spark):
    folder = new_work_dir(spark, "t-text")
    with open(f"{folder}/part.txt", "w", encoding="utf-8") as f:
        f.write("hello world\nhi\n")
    assert [r.line for r in files.read_text_lines(spark, folder).collect()] == ["hello world", "hi"]


def test_error_log_job_saves_reloadable_rows(spark, tiny):
    out = new_work_dir(spark, "t-err")
    log = read_table(spark, tiny, "job_log")
    report = jobs.error_log(spark, log, out)
    want = sorted(map(tuple, log.filter(F.col("line").contains("error")).select("position", "file", "line").collect()))
    assert sorted(map(tuple, report.saved.collect())) == want
    assert report.matches == len(want)
    assert [r["position"] for r in report.first_ten] == [w[0] for w in want[:10]]
    assert all("Error" in r.line for r in report.second_needle.collect())


def test_backfill_is_repeatable_and_keeps_other_rows(spark, tiny):
    a = sorted(map(tuple, jobs.heat_backfill_job(spark, tiny).collect()))
    b = sorted(map(tuple, jobs.heat_backfill_job(spark, tiny).collect()))
    assert a == b
    store = {r.row_key: r.json for r in read_table(spark, tiny, "heat_store").collect()}
    fresh = {r.row_key: r.json for r in heat.encode_heat_records(spark, tiny).collect()}
    merged = dict(a)
    assert set(merged) == set(store) | set(fresh)
    for k, v in merged.items():
        assert v == (fresh[k] if k in fresh else store[k])


def test_backfill_quarantine_holds_every_reject_once(spark, odd):
    out = new_work_dir(spark, "t-backfill-q")
    msgs = read_table(spark, odd, "snapshot_messages")
    jobs.heat_backfill(spark, msgs, read_table(spark, odd, "heat_store"), out)
    q = sorted(map(tuple, spark.read.parquet(f"{out}/quarantine").collect()), key=lambda r: r[0])
    want = sorted(map(tuple, heat.snapshot_rejects(spark, odd).collect()), key=lambda r: r[0])
    assert q == want
    assert len({r[0] for r in q}) == len(q)
