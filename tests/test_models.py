"""Model queries: held-out accuracy, convergence and injected anomalies."""

import datetime as dt
import json


from heatlens.operators import models as M
from heatlens.operators import snapshots as S
from heatlens.plans.common import valid_table
from heatlens.sources.tables import MESSAGE_SCHEMA, read_table


def test_forecast_beats_no_change_on_held_out_hours(spark, data_root):
    sf = f"{data_root}/sf0.01"
    preds, metrics = M.heat_forecast(valid_table(spark, sf), read_table(spark, sf, "titles"))
    assert metrics["test_rows"] > 0
    assert metrics["rmse"] < metrics["naive_rmse"]
    assert preds.count() == valid_table(spark, sf).select("id").distinct().count()


def test_clusters_settle_and_cover_every_title(spark, tiny):
    out, summary = M.engagement_profiles(valid_table(spark, tiny), k=3)
    assert summary["iterations"] < 50
    assert out.count() == valid_table(spark, tiny).select("id").distinct().count()
    assert {r.cluster for r in out.collect()} <= {0, 1, 2}


def test_injected_spike_is_flagged(spark):
    # Made-up hourly snapshots: steady growth, then one hour with a huge jump.
    base = 1709251200
    rows = []
    for h in range(40):
        raw = 1000 + 10 * h + (50000 if h == 30 else 0)
        d = {"id": "X", "time": base + h * 3600, "awaiting": raw, "watching": 0, "seen": 0,
             "short_comment_count": 0, "comment_count": 0, "comment_reply_count": 0,
             "comment_usefulness_count": 0, "comment_share_count": 0, "comment_collect_count": 0}
        ts = dt.datetime.fromtimestamp(base + h * 3600, dt.timezone.utc)
        rows.append((h + 1, "t", 0, h + 1, "X", json.dumps(d), ts))
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    flagged = M.trending_anomalies(S.valid_rows(msgs, extra=("arrival_ts",))).collect()
    hours = {int(r.hour_start.timestamp() - base) // 3600 for r in flagged}
    assert hours == {30}


def test_no_snapshots_give_no_forecasts_and_no_profiles(spark):
    valid = S.valid_rows(spark.createDataFrame([], MESSAGE_SCHEMA), extra=("arrival_ts",))
    preds, metrics = M.heat_forecast(valid, spark.createDataFrame([("X",)], "title_id string"))
    assert preds.collect() == [] and metrics["test_rows"] == 0
    profiles, summary = M.engagement_profiles(valid)
    assert profiles.collect() == [] and summary["cluster_sizes"] == []


def test_short_history_gives_titles_without_a_forecast(spark):
    # Made-up snapshots: two hours are too few to learn from.
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(2):
        d = {"id": "X", "time": int(base.timestamp()) + h * 3600, "awaiting": 5 + h, "watching": 0, "seen": 0,
             "short_comment_count": 0, "comment_count": 0, "comment_reply_count": 0,
             "comment_usefulness_count": 0, "comment_share_count": 0, "comment_collect_count": 0}
        rows.append((h + 1, "t", 0, h + 1, "X", json.dumps(d), base + dt.timedelta(hours=h)))
    valid = S.valid_rows(spark.createDataFrame(rows, MESSAGE_SCHEMA), extra=("arrival_ts",))
    preds, _ = M.heat_forecast(valid, spark.createDataFrame([("X",)], "title_id string"))
    assert [(r.id, r.in_catalogue, r.predicted_raw_heat_24h) for r in preds.collect()] == [("X", True, None)]
