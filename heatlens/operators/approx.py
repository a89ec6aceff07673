"""Approximate summaries with bounded per-task memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.functions.timecols import utc_day

QUANTILES = (0.5, 0.9, 0.99)


def daily_raw_heat_quantiles(valid_distinct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival day: exact n and approximate p50, p90, p99 of raw heat.

    ``percentile_approx`` merges Greenwald-Khanna summaries built on each
    partition; with accuracy 10000 the rank error is at most n / 10000 and
    every answer is an actual raw heat value.
    """
    q = F.percentile_approx("raw_heat", list(QUANTILES), accuracy)
    g = (valid_distinct.groupBy(utc_day(F.col("arrival_ts")).alias("day"))
         .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return g.select("day", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))])
