"""Snapshot messages: parse, validate, quarantine, score, keep the latest.

Every message is parsed once.  A message is valid when it is one JSON object
whose ``id`` is a non-empty JSON string (or a JSON integer, taken as its
digits), and whose ``time`` and nine weighted counters are JSON integers or
strings of an optional sign and ASCII digits, all within signed 32 bits.
Copies of one record (equal ``seq``) count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.functions import heat as H
from heatlens.functions.json_fields import (
    COUNTERS,
    SNAPSHOT_FIELDS,
    number_text,
    parse_object,
    snapshot_schema,
    strict_int32,
    variant_type,
)
from heatlens.operators.sequence import DEFAULT_ROWS_PER_SPLIT, sequence_columns

# Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ("not_object", "bad_id", "bad_time", "bad_counter")

VALID_COLUMNS = ("seq", "id", "time", "title", "score", *COUNTERS, "short_comment_like_count")
SCORED_COLUMNS = ("seq", "id", "time", "raw_heat", "heat_delta", "decay", "total_heat", "comment_total")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows with equal seq are one record delivered twice, identical in every
    column, so a plain ``distinct`` removes the copies.  It plans as a hash
    aggregate on all columns with map-side combining, where keeping the
    first row per seq would need a sort-based aggregate over string buffers.
    """
    return messages.distinct()


def parse_fields(messages: DataFrame) -> DataFrame:
    """Add ``is_object``, every snapshot field as text, and ``_id_is_string``.

    The message is parsed exactly once: the parse sits inside a generator,
    which the optimizer neither inlines into later projections nor copies
    into pushed-down filters.  Fields are null when the message is not
    exactly one JSON object.  Other columns of ``messages`` pass through.
    """
    schema = snapshot_schema(("id",))
    exploded = messages.select(*messages.columns,
                               F.explode(parse_object(F.col("value"), schema)).alias("_o"))
    obj = F.col("_o").isNotNull()
    id_type = variant_type(F.col("_o.id"))
    # As a VARIANT, 5.0 is 5 and an integer of over 38 digits is a double, so their text is taken from the message.
    id_text = F.when((id_type == "DOUBLE") | id_type.startswith("DECIMAL"), number_text(F.col("value"), "id", F.col("_o.id"))
                     ).otherwise(F.col("_o.id").cast("string"))
    id_is_string = F.coalesce(id_type == F.lit("STRING"), F.lit(False))
    fields = [(id_text if f == "id" else F.col(f"_o.{f}")).alias(f) for f in SNAPSHOT_FIELDS]
    return exploded.select(*messages.columns, obj.alias("is_object"), *fields, id_is_string.alias("_id_is_string"))


def _id_ok() -> Column:
    text = F.col("id")
    as_string = F.col("_id_is_string") & (F.length(text) > 0)
    as_integer = ~F.col("_id_is_string") & text.rlike(r"^-?[0-9]+\z")
    return F.coalesce(text.isNotNull() & (as_string | as_integer), F.lit(False))


def barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so the optimizer keeps the columns
    computed above as they are, instead of copying their expressions into
    later filters."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def classify(parsed: DataFrame) -> DataFrame:
    """Typed fields plus ``reason``: null for a valid message, else the first
    failed check."""
    typed = {c: strict_int32(F.col(c)) for c in ("time", *COUNTERS, "short_comment_like_count")}
    keep = [c for c in parsed.columns if c not in typed]
    staged = barrier(parsed.select(*keep, *[v.alias(c) for c, v in typed.items()], _id_ok().alias("_id_ok")))
    any_bad_counter = F.lit(False)
    for c in COUNTERS:
        any_bad_counter = any_bad_counter | F.col(c).isNull()
    reason = (F.when(~F.col("is_object"), F.lit("not_object"))
              .when(~F.col("_id_ok"), F.lit("bad_id"))
              .when(F.col("time").isNull(), F.lit("bad_time"))
              .when(any_bad_counter, F.lit("bad_counter")))
    return staged.select(*[c for c in staged.columns if c != "_id_ok"], reason.alias("reason"))


def classified_messages(messages: DataFrame) -> DataFrame:
    """Parse and classify in one pass; not de-duplicated."""
    return classify(parse_fields(messages))


def valid_rows(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages with typed fields and ``raw_heat``; copies not removed."""
    c = classified_messages(messages).filter(F.col("reason").isNull())
    return c.select(*VALID_COLUMNS, *extra, H.raw_heat().alias("raw_heat"))


def valid_snapshots(messages: DataFrame) -> DataFrame:
    """One typed row per valid distinct seq."""
    return distinct_records(valid_rows(messages)).select(*VALID_COLUMNS)


def snapshot_rejects(messages: DataFrame) -> DataFrame:
    """One row per distinct seq whose message fails validation, with the raw
    value and the first reason."""
    c = classified_messages(messages.select("seq", "value"))
    return distinct_records(c.filter(F.col("reason").isNotNull()).select("seq", "value", "reason"))


def parsed_snapshots(messages: DataFrame) -> DataFrame:
    """One row per distinct seq with its top-level fields as text."""
    p = parse_fields(distinct_records(messages.select("seq", "value")))
    return p.select("seq", "is_object", *SNAPSHOT_FIELDS)


def score(valid: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
          rate: float = H.DECAY_RATE, period: float = H.DECAY_PERIOD_SECONDS) -> DataFrame:
    """Score valid rows (copies allowed) per id in seq order.

    Adds heat_delta, decay, total_heat, comment_total and ``is_last`` (the
    id's largest seq).  Copies of a seq are dropped on the way.
    """
    if "raw_heat" not in valid.columns:
        valid = valid.withColumn("raw_heat", H.raw_heat())
    seqd = sequence_columns(valid, "id", ["seq"], previous=["raw_heat"], first=["time"],
                            last_flag=True, distinct_col="seq", rows_per_split=rows_per_split)
    delta = H.heat_delta(F.col("raw_heat"), F.col("prev_raw_heat"))
    dec = H.decay(F.col("time"), F.col("first_time"), rate, period)
    return (seqd
            .withColumn("heat_delta", delta)
            .withColumn("decay", dec)
            .withColumn("total_heat", H.total_heat(F.col("raw_heat"), F.col("decay"), F.col("heat_delta")))
            .withColumn("comment_total", H.comment_total())
            .drop("prev_raw_heat"))


def scored_snapshots(messages: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One scored row per valid distinct seq."""
    return score(valid_rows(messages), rows_per_split).select(*SCORED_COLUMNS)


LATEST_COLUMNS = ("id", "seq", "time", "title", "score", "awaiting", "watching", "seen",
                  "comment_total", "raw_heat", "heat_delta", "decay", "total_heat")


def latest_heat(messages: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Current heat of every id: its valid message with the largest seq, scored."""
    s = score(valid_rows(messages), rows_per_split)
    return s.filter(F.col("is_last")).select(*LATEST_COLUMNS)


def latest_scored(valid: DataFrame, rate: float = H.DECAY_RATE,
                  period: float = H.DECAY_PERIOD_SECONDS) -> DataFrame:
    """Current heat of every id from its last two messages and its first time.

    The rank limit is applied in each input partition before the shuffle, and
    the first time is a partial aggregate.  So a hot id sends a few rows from
    each partition, however long its history.  ``valid`` holds valid distinct
    rows with raw_heat.
    """
    keep = [c for c in LATEST_COLUMNS if c in valid.columns and c != "id"]
    if "comment_total" not in valid.columns:
        valid = valid.withColumn("comment_total", H.comment_total())
        keep.append("comment_total")
    newest_first = Window.partitionBy("id").orderBy(F.desc("seq"))
    last_two = valid.select("id", *keep, F.row_number().over(newest_first).alias("_place")).filter("_place <= 2")
    last = last_two.groupBy("id").agg(
        F.max_by(F.struct(*keep), F.col("seq")).alias("_l"),
        F.max(F.when(F.col("_place") == 2, F.col("raw_heat"))).alias("prev_raw_heat"))
    first = valid.groupBy("id").agg(F.min_by("time", "seq").alias("first_time"))
    x = last.join(first, "id").select("id", "_l.*", "first_time", "prev_raw_heat")
    delta = H.heat_delta(F.col("raw_heat"), F.col("prev_raw_heat"))
    dec = H.decay(F.col("time"), F.col("first_time"), rate, period)
    return (x.withColumn("heat_delta", delta).withColumn("decay", dec)
            .withColumn("total_heat", H.total_heat(F.col("raw_heat"), F.col("decay"), F.col("heat_delta")))
            .select(*LATEST_COLUMNS))


def record_json() -> Column:
    """A scored snapshot as the store's JSON object of strings; a null title,
    score or total heat leaves its key out."""
    return F.to_json(F.struct(
        F.col("title").alias("title"),
        F.col("score").alias("score"),
        F.col("awaiting").cast("string").alias("awaiting"),
        F.col("watching").cast("string").alias("watching"),
        F.col("seen").cast("string").alias("seen"),
        F.col("comment_total").cast("string").alias("comment_count"),
        H.fixed6_text(F.col("total_heat")).alias("total_heat"),
    ))


def encode_records(latest: DataFrame) -> DataFrame:
    """(row_key, json) records of the latest scored snapshots."""
    return latest.select(F.col("id").alias("row_key"), record_json().alias("json"))


def heat_with_catalogue(latest: DataFrame, titles: DataFrame) -> DataFrame:
    """Each id's current heat with its catalogue row, kept when it has none."""
    cat = titles.select(F.col("title_id").alias("id"), "name", "kind", "year", "episodes",
                        F.lit(True).alias("in_catalogue"))
    j = latest.join(cat, "id", "left")
    return j.select("id", "total_heat", "raw_heat", "title",
                    F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
                    "name", "kind", "year", "episodes")


def top_heat_titles(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the largest current total heat, ties by id."""
    top = latest.orderBy(F.col("total_heat").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("total_heat").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "id", "total_heat", "title")
