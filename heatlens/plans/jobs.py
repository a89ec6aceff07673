"""Batch jobs that write their results: message intake, the heat backfill and the
bulk load into the key-value table, the daily history, the word count to text
files and the error-log extract to a reloadable binary format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.heat import raw_heat
from heatlens.operators import history as D
from heatlens.operators import snapshots as S
from heatlens.operators import store as K
from heatlens.operators import text as X
from heatlens.plans.common import MESSAGES, messages, scored_table, valid_table
from heatlens.session import materialize, new_work_dir
from heatlens.sources import files
from heatlens.sources.bulk_files import write_sorted_files
from heatlens.sources.intake import MessageIntake
from heatlens.sources.kv_store import KeyValueStore
from heatlens.sources.tables import read_table


def heat_backfill(spark: SparkSession, message_df: DataFrame, store: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild current heat from the whole message history and merge it
    into the key-value table.

    Writes ``<out_dir>/quarantine`` (rejected records with reasons) and
    ``<out_dir>/table`` (the merged table, one row per row key), both
    overwritten, so running again on the same input gives the same table.
    """
    # Parsed once and written narrow: the message text is kept only for
    # rejected records, which the quarantine needs; valid records keep
    # their typed fields.
    parsed = S.classified_messages(message_df.select("seq", "value", "arrival_ts"))
    parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    classified = materialize(spark, parsed, "classified")
    (S.distinct_records(classified.filter(F.col("reason").isNotNull()).select("seq", "value", "reason"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    valid = materialize(spark, S.distinct_records(
        classified.filter(F.col("reason").isNull()).drop("value", "reason", "is_object", "_id_is_string")
        .withColumn("raw_heat", raw_heat())), "valid")
    latest = S.latest_scored(valid)
    merged = K.merge_records(store, S.encode_records(latest))
    merged.write.mode("overwrite").parquet(f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")


def heat_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored message and merge current heat into the store."""
    out = new_work_dir(spark, "heat-backfill")
    return heat_backfill(spark, messages(spark, data_dir, "seq", "value", "arrival_ts"),
                         read_table(spark, data_dir, "heat_store"), out)


def compact_heat_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the key-value table with all its batches into one partition of
    current rows; returns them with the batch that wrote each."""
    store = KeyValueStore(spark, new_work_dir(spark, "heat-store") + "/table")
    store.initialize(read_table(spark, data_dir, "heat_store").select("row_key", "json"))
    store.restore(read_table(spark, data_dir, "heat_store_batches"))
    store.compact()
    return store.last_writes()


def message_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every topic partition, once, numbered in one arrival order."""
    intake = MessageIntake(spark, new_work_dir(spark, "intake"))
    intake.consume(read_table(spark, data_dir, MESSAGES))
    return intake.records()


def history_bulk_load_job(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """The whole scored history as sorted files of key-value cells, one version for each snapshot."""
    cells = scored_table(spark, data_dir).select(
        F.col("id").alias("row_key"), F.col("seq").alias("version"), S.record_json().alias("json"))
    return write_sorted_files(materialize(spark, cells, "cells"), new_work_dir(spark, "bulk-load") + "/files", files)


def heat_history_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heat figures that late snapshots have changed, corrected in the published history."""
    history = new_work_dir(spark, "daily-history") + "/days"
    figures = materialize(spark, D.daily_figures(valid_table(spark, data_dir)), "daily-figures")
    D.write_days(figures, "published_raw_heat", history)
    D.correct_days(figures, history)
    return D.changed_figures(figures)


def word_count_to_text(lines: DataFrame, out_path: str) -> DataFrame:
    """Count space-separated tokens and write ``(word,count)`` text lines.

    Fails when ``out_path`` exists.  Returns the counts read back from the
    written text."""
    counts = X.word_count(lines)
    files.write_pairs_text(counts, "word", "count", out_path)
    return files.read_pairs_text(lines.sparkSession, out_path, "word", "count")


def word_count_job(spark: SparkSession, text_path: str) -> DataFrame:
    """Word count over plain text files, written as text files."""
    return word_count_to_text(files.read_text_lines(spark, text_path), new_work_dir(spark, "word-count") + "/counts")


@dataclass
class ErrorLogReport:
    matches: int
    first_ten: list
    saved: DataFrame
    second_needle: DataFrame


def error_log(spark: SparkSession, log: DataFrame, out_dir: str, needle: str = "error",
              second_needle: str = "Error") -> ErrorLogReport:
    """Lines mentioning ``needle``: counted, the first ten by position, and
    saved as Parquet that reloads to the same rows.  The lines with
    ``second_needle`` are saved beside them."""
    hits = X.lines_containing(log, needle).select("position", "file", "line")
    hits.write.mode("errorifexists").parquet(f"{out_dir}/matches")
    saved = spark.read.parquet(f"{out_dir}/matches")
    n = saved.count()
    first = [r.asDict() for r in X.first_lines(saved, 10).collect()]
    second = X.lines_containing(log, second_needle).select("position", "file", "line")
    second.write.mode("errorifexists").parquet(f"{out_dir}/second_matches")
    return ErrorLogReport(n, first, saved, spark.read.parquet(f"{out_dir}/second_matches"))


def error_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job log lines that mention 'error'; returns the saved rows."""
    out = new_work_dir(spark, "error-log")
    report = error_log(spark, read_table(spark, data_dir, "job_log"), out)
    print(f"lines containing 'error': {report.matches}")
    for row in report.first_ten:
        print(row["position"], row["file"], row["line"])
    return report.saved
