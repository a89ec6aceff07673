"""Queries over hourly batches of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.operators import batches as B
from heatlens.operators import snapshots as S
from heatlens.plans.common import messages, scored_table, valid_records
from heatlens.sources.tables import read_table


def hourly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: records, distinct messages, valid and rejected, seq range.

    Messages are dealt by seq before parsing; copies of a record then share a
    partition, so they are counted right there on the raw rows and each
    distinct record is parsed once.
    """
    per_record = messages(spark, data_dir, "seq", "value", "arrival_ts").groupBy("seq", "value", "arrival_ts").agg(
        F.count(F.lit(1)).alias("copies"))
    classified = S.classified_messages(per_record).select("seq", "arrival_ts", "copies", "reason")
    return B.batch_accounting_per_record(classified)


def batch_comment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: short comments plus reviews over every valid message."""
    return B.batch_comment_total(valid_records(spark, data_dir))


def batch_heat_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the legacy 32-bit wrapping heat product and raw product."""
    return B.batch_heat_product(scored_table(spark, data_dir))


def batch_total_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the legacy wrapped heat product plus the sum of deltas."""
    return B.batch_total_heat(scored_table(spark, data_dir))


def per_batch_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and title: its last valid message in the hour."""
    return B.per_batch_latest(valid_records(spark, data_dir))


def hourly_heat_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the ten titles with the highest total heat updated in it."""
    return B.hourly_heat_leaderboard(scored_table(spark, data_dir), 10)


def hourly_active_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: distinct titles and valid messages."""
    return B.hourly_active_titles(valid_records(spark, data_dir))


def approx_distinct_titles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: HyperLogLog++ estimate of distinct titles."""
    return B.approx_active_titles(valid_records(spark, data_dir))


def batch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: titles with both snapshot and tagging activity."""
    return B.batch_join(valid_records(spark, data_dir), read_table(spark, data_dir, "user_tags"))


def batch_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and title: its valid seqs and tag ids side by side."""
    return B.batch_cogroup(valid_records(spark, data_dir), read_table(spark, data_dir, "user_tags"))


def hourly_heat_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the five titles whose heat rank rose most and the five whose
    rank fell most since their previous active hour."""
    return B.hourly_rank_moves(scored_table(spark, data_dir), 5)
