"""Shared loading steps for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatlens.operators import snapshots as S
from heatlens.session import materialize
from heatlens.sources.tables import read_table

MESSAGES = "snapshot_messages"


def messages(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The raw message table (selected columns), dealt by seq.

    A table of a few large row groups would be parsed by as many tasks. Copies of a
    record meet here, so removing them needs no further shuffle. Adaptive execution
    sizes the partitions.
    """
    m = read_table(spark, data_dir, MESSAGES)
    return (m.select(*cols) if cols else m).repartition("seq")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct snapshots with raw_heat and arrival_ts, for plans that
    read them once."""
    return S.valid_rows(S.distinct_records(messages(spark, data_dir, "seq", "value", "arrival_ts")), extra=("arrival_ts",))


def valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``valid_records`` written under the checkpoint directory, so the plans
    that read them several times never parse a message twice."""
    return materialize(spark, valid_records(spark, data_dir), "valid")


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid distinct snapshot scored, with arrival_ts, title and
    ``is_last``.  Built over the written valid table, so reading it again
    re-runs the scoring window but never the parse."""
    return S.score(valid_table(spark, data_dir))


def classified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's seq, arrival_ts, value and rejection reason (null when
    valid), copies included."""
    m = messages(spark, data_dir, "seq", "value", "arrival_ts")
    return S.classified_messages(m).select("seq", "arrival_ts", "value", "reason")
