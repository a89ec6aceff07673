"""Learning from heat histories: a 24-hour raw heat forecast, engagement
profiles by k-means, and trending anomalies against a title's own recent
history.  Models are fitted with Spark MLlib; features are built with
DataFrame operations, grouped per title and hour so a hot title becomes a
bounded number of hourly rows before any per-title window."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.functions.json_fields import COUNTERS

HORIZON_SECONDS = 24 * 3600


def hourly_snapshots(valid: DataFrame) -> DataFrame:
    """One row per title and snapshot hour (UTC hour of ``time``): the
    counters and raw heat of its latest snapshot in that hour, by time then
    seq.  A hot title is reduced map-side to at most one row per hour."""
    hour = F.floor(F.col("time") / 3600).cast("bigint")
    last = F.max_by(F.struct("time", "raw_heat", *COUNTERS), F.struct("time", "seq"))
    return valid.groupBy("id", hour.alias("hour")).agg(last.alias("_s")).select("id", "hour", "_s.*")


def forecast_features(hourly: DataFrame) -> DataFrame:
    """Current counters, the change in raw heat over the last 1, 6 and 24
    hours, and the label: raw heat 24 hours later (null when unknown)."""
    feats = hourly
    for lag_h in (1, 6, 24):
        back = Window.partitionBy("id").orderBy("hour").rangeBetween(-lag_h, -lag_h)
        feats = feats.withColumn(f"delta_{lag_h}h", F.col("raw_heat") - F.max("raw_heat").over(back))
    ahead = Window.partitionBy("id").orderBy("hour").rangeBetween(24, 24)
    return feats.withColumn("label", F.max("raw_heat").over(ahead).cast("double"))


FEATURES = (*COUNTERS, "raw_heat", "delta_1h", "delta_6h", "delta_24h")


def _vectors(df: DataFrame) -> DataFrame:
    filled = df.fillna(0, subset=["delta_1h", "delta_6h", "delta_24h"])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        filled.select(*[F.col(c).cast("double") if c in FEATURES else F.col(c) for c in filled.columns]))


def heat_forecast(valid: DataFrame, titles: DataFrame, holdout_hours: int = 72) -> tuple[DataFrame, dict]:
    """Fit a linear model of raw heat 24 hours ahead on all but the last
    ``holdout_hours`` of labelled history, measure it on those hours against
    the naive forecast (no change), and score every title's latest hour.

    Returns (predictions, metrics).  Predictions: id, in_catalogue, hour
    start, current raw heat and predicted raw heat 24 hours ahead, which is
    null while the history is too short to learn from.
    """
    feats = forecast_features(hourly_snapshots(valid))
    labelled = feats.filter(F.col("label").isNotNull())
    first, last = labelled.agg(F.min("hour"), F.max("hour")).first()
    cutoff = (last or 0) - holdout_hours
    model = None
    # A label lies up to 24 hours after its row, and none may come from the held-out hours.
    if first is not None and first <= cutoff - 24:
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                                 solver="normal").fit(_vectors(labelled.filter(F.col("hour") <= cutoff - 24)))

    def forecast(rows: DataFrame) -> DataFrame:
        if model is None:
            return rows.withColumn("prediction", F.lit(None).cast("double"))
        return model.transform(_vectors(rows))

    err = forecast(labelled.filter(F.col("hour") > cutoff)).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("raw_heat") - F.col("label")) ** 2)).alias("naive_rmse"),
        F.count(F.lit(1)).alias("test_rows")).first().asDict()
    latest_hour = Window.partitionBy("id").orderBy(F.col("hour").desc())
    latest = feats.withColumn("_r", F.row_number().over(latest_hour)).filter(F.col("_r") == 1).drop("_r")
    preds = forecast(latest)
    known = titles.select(F.col("title_id").alias("id"), F.lit(True).alias("in_catalogue"))
    out = (preds.join(known, "id", "left")
           .select("id", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
                   F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                   F.col("raw_heat").cast("bigint").alias("raw_heat"),
                   F.col("prediction").alias("predicted_raw_heat_24h")))
    return out, err


def engagement_profiles(valid: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50,
                        tol: float = 1e-6) -> tuple[DataFrame, dict]:
    """Cluster titles by the mix of their counters in their latest snapshot
    (each counter's share of the total), iterating k-means until the centers
    move less than ``tol``.  Returns (assignments, summary); without snapshots
    there are no assignments."""
    last = F.max_by(F.struct(*COUNTERS), F.struct("time", "seq"))
    latest = valid.groupBy("id").agg(last.alias("_s")).select("id", "_s.*")
    total = sum((F.greatest(F.col(c), F.lit(0)) for c in COUNTERS[1:]), F.greatest(F.col(COUNTERS[0]), F.lit(0)))
    shares = latest.select("id", *[(F.greatest(F.col(c), F.lit(0)) / F.greatest(total, F.lit(1))).alias(c)
                                   for c in COUNTERS])
    if valid.isEmpty():
        return (shares.select("id", F.lit(None).cast("int").alias("cluster"), *COUNTERS),
                {"iterations": 0, "cluster_sizes": [], "training_cost": 0.0})
    vec = VectorAssembler(inputCols=list(COUNTERS), outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(vec)
    out = model.transform(vec).select("id", F.col("prediction").alias("cluster"), *COUNTERS)
    summary = {"iterations": model.summary.numIter, "cluster_sizes": model.summary.clusterSizes,
               "training_cost": model.summary.trainingCost}
    return out, summary


def trending_anomalies(valid: DataFrame, history_hours: int = 24, min_history: int = 6,
                       threshold: float = 4.0) -> DataFrame:
    """Hours in which a title's raw heat rose far faster than its own recent
    history predicts.

    Per title and snapshot hour, the rise is the change in raw heat since
    the previous snapshot hour.  Against the title's previous
    ``history_hours`` hours (at least ``min_history`` of them) the expected
    rise is their mean and the spread their standard deviation; an hour is
    flagged when its rise exceeds the mean by ``threshold`` spreads.
    """
    hourly = hourly_snapshots(valid)
    w = Window.partitionBy("id").orderBy("hour")
    rises = hourly.withColumn("rise", (F.col("raw_heat") - F.lag("raw_heat").over(w)).cast("double"))
    hist = Window.partitionBy("id").orderBy("hour").rangeBetween(-history_hours, -1)
    stats = (rises.withColumn("expected_rise", F.avg("rise").over(hist))
             .withColumn("spread", F.stddev_samp("rise").over(hist))
             .withColumn("history", F.count("rise").over(hist)))
    z = (F.col("rise") - F.col("expected_rise")) / F.greatest(F.col("spread"), F.lit(1.0))
    return (stats.filter((F.col("history") >= min_history) & F.col("rise").isNotNull())
            .withColumn("score", z).filter(F.col("score") > threshold)
            .select("id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "raw_heat",
                    "rise", "expected_rise", "spread", "score"))
