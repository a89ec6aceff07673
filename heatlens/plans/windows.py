"""Sliding windows, sessions and gaps over arrivals and snapshot times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.operators import windows as W
from heatlens.plans.common import classified_table, scored_table, valid_records, valid_table
from heatlens.sources.tables import read_table


def sliding_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid snapshot in each 3-hour window (1-hour slide) holding it."""
    return W.window_rows(valid_records(spark, data_dir))


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: distinct messages and valid ones."""
    c = classified_table(spark, data_dir)
    per_seq = (c.groupBy("seq")
               .agg(F.first("arrival_ts").alias("arrival_ts"),
                    F.max(F.col("reason").isNull()).alias("is_valid")))
    return W.window_counts(per_seq)


def sliding_window_heat_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: sum and maximum of raw heat."""
    return W.window_heat_sum(valid_records(spark, data_dir))


def sliding_window_heat_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and title: heat gained (sum of deltas) and messages."""
    return W.window_heat_by_title(scored_table(spark, data_dir))


def sliding_window_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window of tagging time: count of each exact tag value."""
    return W.window_value_counts(read_table(spark, data_dir, "user_tags"), "tagged_at", "tag", "n")


def title_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: bursts of arrivals separated by quiet gaps of 30 minutes."""
    return W.activity_sessions(valid_table(spark, data_dir), 1800)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: stretches of more than six hours between snapshot times."""
    return W.snapshot_gaps(valid_table(spark, data_dir), 21600)
