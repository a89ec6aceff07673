"""Queries about snapshot validity, heat scores and current heat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.timecols import utc_day
from heatlens.operators import snapshots as S
from heatlens.plans.common import messages, scored_table, valid_table
from heatlens.sources.tables import read_table


def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's top-level fields as text, with is_object."""
    return S.parsed_snapshots(messages(spark, data_dir, "seq", "value"))


def valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshots that pass strict validation, one per distinct seq."""
    return S.valid_snapshots(messages(spark, data_dir, "seq", "value"))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail validation, with the first reason."""
    return S.snapshot_rejects(messages(spark, data_dir, "seq", "value"))


def scored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid snapshot scored: raw heat, delta, decay, total heat."""
    return scored_table(spark, data_dir).select(*S.SCORED_COLUMNS)


def latest_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current heat per title: its last-arrived valid snapshot, scored from
    per-title aggregates."""
    return S.latest_scored(valid_table(spark, data_dir))


def encode_heat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current heat per title as the store's (row_key, json) record."""
    return S.encode_records(latest_heat(spark, data_dir))


def heat_with_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current heat joined to the catalogue, keeping titles it lacks."""
    return S.heat_with_catalogue(latest_heat(spark, data_dir), read_table(spark, data_dir, "titles"))


def top_heat_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles with the highest current total heat."""
    return S.top_heat_titles(latest_heat(spark, data_dir), 10)


def heat_by_kind_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current heat summed by normalized catalogue kind and release year."""
    titles = read_table(spark, data_dir, "titles").select(
        F.col("title_id").alias("id"), F.upper(F.regexp_replace("kind", r"(?U)^\s+|\s+$", "")).alias("kind"), "year")
    j = latest_heat(spark, data_dir).join(titles, "id", "left")
    return (j.groupBy("kind", "year")
            .agg(F.count(F.lit(1)).alias("titles"), F.sum("total_heat").alias("total_heat_sum"),
                 F.max("total_heat").alias("max_total_heat"), F.sum("raw_heat").alias("raw_heat_sum")))


def daily_title_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and UTC arrival day: the heat of its last snapshot that day."""
    s = scored_table(spark, data_dir).withColumn("day", utc_day(F.col("arrival_ts")))
    last = F.max_by(F.struct("raw_heat", "total_heat"), F.col("seq"))
    return (s.groupBy("id", "day").agg(last.alias("_l"), F.count(F.lit(1)).alias("messages"))
            .select("id", "day", "_l.raw_heat", "_l.total_heat", "messages"))
