"""Data-quality queries over messages, the catalogue and the heat store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.timecols import utc_day
from heatlens.operators import ingest as I
from heatlens.operators import quality as Q
from heatlens.operators import snapshots as S
from heatlens.operators import store as K
from heatlens.plans.common import classified_table, messages, valid_records, valid_table
from heatlens.plans.heat import latest_heat
from heatlens.sources.tables import read_table


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent records: same key and text as an earlier record."""
    m = S.distinct_records(messages(spark, data_dir, "seq", "msg_key", "value"))
    return Q.duplicate_deliveries(m)


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots older than one of the same title that arrived earlier."""
    return Q.late_snapshots(valid_table(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-total counters that fall between consecutive snapshots."""
    return Q.counter_regressions(valid_table(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected distinct messages per UTC arrival day and reason."""
    c = classified_table(spark, data_dir).filter(F.col("reason").isNotNull())
    per_seq = c.select("seq", utc_day(F.col("arrival_ts")).alias("day"), "reason").distinct()
    return per_seq.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))


def title_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: raw heat at its earliest and latest snapshot and growth per day."""
    return Q.title_counter_growth(valid_records(spark, data_dir))


def title_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose snapshots carry more than one spelling of the title."""
    return Q.title_name_changes(valid_records(spark, data_dir))


def titles_never_snapshotted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles without any valid snapshot."""
    return Q.titles_never_snapshotted(read_table(spark, data_dir, "titles"), valid_records(spark, data_dir))


def unknown_snapshot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with valid snapshots that the catalogue lacks."""
    return Q.unknown_snapshot_titles(valid_records(spark, data_dir), read_table(spark, data_dir, "titles"))


def json_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level key appears in the messages, and is null."""
    m = S.distinct_records(messages(spark, data_dir, "seq", "value"))
    return Q.json_key_coverage(m)


def decode_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat store read back as typed columns."""
    return K.decode_records(read_table(spark, data_dir, "heat_store"))


def malformed_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat store rows that are not usable records, with the first problem."""
    return K.malformed_records(read_table(spark, data_dir, "heat_store"))


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat store against fresh current heat: new, replaced or stale keys."""
    return K.reconcile(read_table(spark, data_dir, "heat_store"), latest_heat(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of Kafka offsets missing between consumed records, per topic partition."""
    return I.offset_gaps(messages(spark, data_dir, "topic", "kafka_partition", "kafka_offset"))


def arrival_delay_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: how long its valid snapshots took to arrive."""
    return I.arrival_delay_by_title(valid_records(spark, data_dir))
