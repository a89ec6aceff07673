"""Data-quality checks on the message stream and the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.functions.json_fields import COUNTERS, parse_object
from heatlens.operators.sequence import DEFAULT_ROWS_PER_SPLIT, sequence_columns

# Counters that are running totals and should never fall; watching may.
MONOTONE_COUNTERS = tuple(c for c in COUNTERS if c != "watching")


def content_digest(value: Column | str) -> Column:
    """SHA-256 of the message text with its length: equal for equal texts,
    and 48 bytes to shuffle or keep in state instead of the whole text."""
    return F.concat_ws(":", F.length(value).cast("string"), F.sha2(value, 256))


def duplicate_deliveries(distinct: DataFrame) -> DataFrame:
    """Records repeating an earlier record's msg_key (nulls equal) and exact
    value under a larger seq, with the first seq of that content.

    Texts are grouped by their SHA-256 digest, so the shuffle moves a
    digest per record rather than the message text. First seqs are partial
    aggregates, and only repeated contents are joined back, so a message repeated
    very often is split like any skewed join key."""
    content = F.concat_ws("/", *map(content_digest, ("msg_key", "value")))
    x = distinct.filter(F.col("value").isNotNull()).select("seq", content.alias("_content"))
    first = x.groupBy("_content").agg(F.min("seq").alias("original_seq"), F.max("seq").alias("_last")).where("_last > original_seq")
    return x.join(first, "_content").where("seq > original_seq").select("seq", "original_seq")


def late_snapshots(valid: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Valid messages older in time than a message of the same id that
    arrived before them (smaller seq)."""
    s = sequence_columns(valid.select("seq", "id", "time"), "id", ["seq"], prior_max=["time"],
                         distinct_col="seq", rows_per_split=rows_per_split)
    return (s.filter(F.col("time") < F.col("prior_max_time"))
            .select("seq", "id", "time", F.col("prior_max_time"),
                    (F.col("prior_max_time") - F.col("time")).alias("lateness_seconds")))


def counter_regressions(valid: DataFrame, counters: tuple[str, ...] = MONOTONE_COUNTERS,
                        rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Running-total counters that fall from one snapshot to the next, with
    snapshots of an id ordered by time, then seq."""
    s = sequence_columns(valid.select("seq", "id", "time", *counters), "id", ["time", "seq"],
                         previous=list(counters), distinct_col="seq", rows_per_split=rows_per_split)
    pairs = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"prev_{c}").alias("previous"),
                               F.col(c).alias("current")) for c in counters])
    return (s.select("seq", "id", F.inline(pairs))
            .filter(F.col("current") < F.col("previous"))
            .select("seq", "counter", "id", "previous", "current"))


def title_counter_growth(valid_distinct: DataFrame) -> DataFrame:
    """Per id: raw heat at its earliest and latest snapshot in (time, seq)
    order and the average growth per day between them."""
    key = F.struct("time", "seq")
    val = F.struct("time", "raw_heat")
    g = (valid_distinct.groupBy("id")
         .agg(F.min_by(val, key).alias("_f"), F.max_by(val, key).alias("_l"), F.count(F.lit(1)).alias("messages")))
    span = F.col("_l.time") - F.col("_f.time")
    growth = F.when(span != 0, (F.col("_l.raw_heat") - F.col("_f.raw_heat")).cast("double") * 86400.0 / span)
    return g.select("id", F.col("_f.time").alias("first_time"), F.col("_l.time").alias("last_time"),
                    F.col("_f.raw_heat").alias("first_raw_heat"), F.col("_l.raw_heat").alias("last_raw_heat"),
                    "messages", growth.alias("growth_per_day"))


def title_name_changes(valid_distinct: DataFrame) -> DataFrame:
    """Ids whose snapshots carry two or more distinct titles: one row per
    spelling with its count and first seq."""
    per = (valid_distinct.filter(F.col("title").isNotNull()).groupBy("id", "title")
           .agg(F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return per.withColumn("_k", spellings).filter(F.col("_k") >= 2).drop("_k")


def titles_never_snapshotted(titles: DataFrame, valid_ids: DataFrame) -> DataFrame:
    ids = valid_ids.select(F.col("id").alias("title_id")).distinct()
    return titles.join(ids, "title_id", "left_anti").select("title_id", "name", "listed_at")


def unknown_snapshot_titles(valid_distinct: DataFrame, titles: DataFrame) -> DataFrame:
    per = (valid_distinct.groupBy("id")
           .agg(F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"), F.max_by("title", "seq").alias("last_title")))
    known = titles.select(F.col("title_id").alias("id"))
    return per.join(known, "id", "left_anti")


def json_key_coverage(objects: DataFrame) -> DataFrame:
    """Per top-level key of the JSON-object messages: how many messages have
    it and how many hold JSON null there.  ``objects`` has one row per
    distinct seq with its ``value``; values that are not one JSON object add
    nothing.  A key that a message repeats counts once for it; it counts as
    null if its last value is."""
    value = F.col("value")
    is_object = F.element_at(parse_object(value, "id string"), 1).isNotNull()
    parsed = objects.select(F.explode(F.array(F.struct(
        F.when(is_object, F.array_distinct(F.json_object_keys(value))).alias("keys"),
        F.map_entries(F.from_json(value, "map<string,string>")).alias("entries")))).alias("o"))
    last = F.element_at(F.filter("o.entries", lambda e: e["key"] == F.col("key_name")), -1)["value"]
    kv = parsed.select("o", F.explode("o.keys").alias("key_name"))
    return kv.groupBy("key_name").agg(F.count(F.lit(1)).alias("present"), F.sum(last.isNull().cast("bigint")).alias("nulls"))
