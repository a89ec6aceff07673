"""The key-value heat store: decoding, validating, reconciling and merging
(row_key, json) records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.functions.json_fields import (
    DECIMAL_TEXT,
    DIGITS_TEXT,
    decimal_number,
    parse_object,
    strict_int64,
    variant_type,
)

# Keys of a stored heat record, in the order the job writes them.
RECORD_KEYS = ("title", "score", "awaiting", "watching", "seen", "comment_count", "total_heat")
REQUIRED_KEYS = ("awaiting", "watching", "seen", "comment_count", "total_heat")
COUNT_KEYS = ("awaiting", "watching", "seen", "comment_count")
PROBLEMS = ("not_object", "missing_key", "not_numeric")


def _record_fields(store: DataFrame) -> DataFrame:
    """One parse per row: each record key as a VARIANT, plus is_record."""
    schema = ", ".join(f"{k} variant" for k in RECORD_KEYS)
    x = store.select("*", F.explode(parse_object(F.col("json"), schema)).alias("_o"))
    return x.select(*store.columns, *[f"_o.{k}" for k in RECORD_KEYS], F.col("_o").isNotNull().alias("is_record"))


def _string_value(key: str):
    """The key's JSON string value, null for any other JSON type."""
    v = F.col(key)
    return F.when(variant_type(v) == F.lit("STRING"), v.cast("string"))


def decode_records(store: DataFrame) -> DataFrame:
    """Typed columns of each stored record; non-records give nulls."""
    x = _record_fields(store)
    rec = F.col("is_record")
    out = [F.col("row_key"), rec.alias("is_record")]
    for k in ("title", "score"):
        out.append(F.when(rec, F.col(k).cast("string")).alias(k))
    for k in COUNT_KEYS:
        out.append(F.when(rec, strict_int64(_string_value(k))).alias(k))
    out.append(F.when(rec, decimal_number(_string_value("total_heat"))).alias("total_heat"))
    out.append(F.col("cell_ts"))
    return x.select(*out)


def malformed_records(store: DataFrame) -> DataFrame:
    """Rows that are not usable heat records, with the first problem."""
    x = _record_fields(store)
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | F.col(k).isNull() | (variant_type(F.col(k)) == F.lit("VOID"))
    not_numeric = F.lit(False)
    for k in COUNT_KEYS:
        not_numeric = not_numeric | ~F.coalesce(_string_value(k).rlike(DIGITS_TEXT), F.lit(False))
    not_numeric = not_numeric | ~F.coalesce(_string_value("total_heat").rlike(DECIMAL_TEXT), F.lit(False))
    problem = (F.when(~F.col("is_record"), F.lit("not_object"))
               .when(missing, F.lit("missing_key"))
               .when(not_numeric, F.lit("not_numeric")))
    return x.select("row_key", problem.alias("problem")).filter(F.col("problem").isNotNull())


def reconcile(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Per key in the store or in the fresh heat: new, replaced or stale,
    with the stored and the fresh total heat."""
    old = decode_records(store).select("row_key", F.col("total_heat").alias("store_total_heat"),
                                       F.lit(True).alias("_in_store"))
    new = latest.select(F.col("id").alias("row_key"), F.col("total_heat").alias("new_total_heat"),
                        F.lit(True).alias("_in_new"))
    j = old.join(new, "row_key", "full")
    status = (F.when(F.col("_in_store").isNull(), F.lit("new"))
              .when(F.col("_in_new").isNull(), F.lit("stale"))
              .otherwise(F.lit("replaced")))
    return j.select("row_key", status.alias("status"), "store_total_heat", "new_total_heat")


def merge_records(store: DataFrame, records: DataFrame) -> DataFrame:
    """Store rows replaced by fresh records with the same row key; the other
    store rows stay as they are."""
    kept = store.select("row_key", "json").join(records.select("row_key"), "row_key", "left_anti")
    return kept.unionByName(records.select("row_key", "json"))
