"""Bag operators applied to catalogue episode counts and tag values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatlens.operators import bags as G
from heatlens.sources.tables import read_table


def _titles(spark, data_dir):
    return read_table(spark, data_dir, "titles")


def _tags(spark, data_dir):
    return read_table(spark, data_dir, "user_tags")


def square_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's episode count squared."""
    return G.map_values(_titles(spark, data_dir), G.square, "episodes", "episodes_squared", keep=("title_id",))


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact tag value."""
    return G.count_by_value(_tags(spark, data_dir), "tag", "n")


def sum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all episode counts."""
    return G.sum_values(_titles(spark, data_dir), "episodes", "total")


def average_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average episode count, truncated and true."""
    return G.average_values(_titles(spark, data_dir), "episodes")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact tag values."""
    return G.distinct_values(_tags(spark, data_dir), "tag")


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest episode counts, duplicates kept."""
    return G.top_k(_titles(spark, data_dir), "episodes", 10)


def least_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles with the fewest episodes, ties by title id."""
    t = _titles(spark, data_dir).filter("episodes is not null")
    return G.least_k(t, ["episodes", "title_id"], 10, ["title_id", "episodes"])


def union_all_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tags and catalogue tags together, every copy kept."""
    left, right = G.tag_bags(_tags(spark, data_dir), _titles(spark, data_dir))
    return G.union_all(left, right)


def intersect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag values used by both users and editors."""
    left, right = G.tag_bags(_tags(spark, data_dir), _titles(spark, data_dir))
    return G.intersect_values(left, right, "tag")


def subtract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tag rows whose value editors never used."""
    left, right = G.tag_bags(_tags(spark, data_dir), _titles(spark, data_dir))
    return G.subtract_values(left, right, "tag")
