"""Per-title scoring state carried across micro-batches.

A table can look back with window functions; a stream cannot, so the two
values scoring needs from earlier batches live in Spark's keyed state
store: the time of the title's first snapshot (the decay anchor) and the
raw heat of its last one.  With them goes the last seq seen from each
origin: records of several topic partitions number their seqs apart, and a
record is a replay only if its own partition has passed it.  The state never
expires, because resetting it would restart an old title's decay at 1.

Titles are dealt over a fixed number of hash buckets, and each bucket's state
holds its titles.  So a micro-batch costs one call per bucket, however many
titles it touches.  The Python function only orders a bucket's rows by title
and seq and attaches ``prev_raw_heat`` and ``first_time``; every formula is
then applied as the same Column expressions the table path uses.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatlens.functions import heat as H

# One entry per title and origin; a title's first time and last raw heat stand in each of its entries.
HELD = {"id": "object", "origin": "object", "seq": "Int64", "first_time": "Int64", "raw_heat": "Int64"}
STATE_SCHEMA = T.StructType([
    T.StructField(name, T.ArrayType(T.StringType() if kind == "object" else T.LongType())) for name, kind in HELD.items()])

# Columns carried through the state function; ``kind`` is 'v' for a valid
# snapshot and 'r' for a rejected record, spread over REJECT_BUCKETS keys by a
# hash of its origin and seq and never given state.
REJECT_BUCKETS = 32
TITLE_BUCKETS = 256
CARRIED = (
    ("kind", T.StringType()), ("origin", T.StringType()), ("seq", T.LongType()),
    ("arrival_ts", T.TimestampType()), ("value", T.StringType()), ("reason", T.StringType()),
    ("id", T.StringType()), ("time", T.LongType()), ("title", T.StringType()), ("score", T.StringType()),
    ("awaiting", T.LongType()), ("watching", T.LongType()), ("seen", T.LongType()),
    ("comment_total", T.LongType()), ("raw_heat", T.LongType()),
)
OUTPUT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CARRIED] + [
    T.StructField("prev_raw_heat", T.LongType()),
    T.StructField("first_time", T.LongType()),
    T.StructField("turn", T.LongType()),  # place in the title's order within the micro-batch
])
ADDED = ("prev_raw_heat", "first_time", "turn")
# What puts a bucket's rows in order and scores them; only these columns are gathered into one frame.
ORDERED_BY = ["id", "origin", "seq", "arrival_ts", "time", "raw_heat"]


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    parts = list(batches)
    rows = pd.concat([part[ORDERED_BY] for part in parts], ignore_index=True).drop_duplicates(["origin", "seq"])
    if key[0] != "v":
        none = pd.array([None] * len(rows), dtype="Int64")
        yield from _with_columns(parts, rows.assign(prev_raw_heat=none, first_time=none, turn=none))
        return
    held = pd.DataFrame(dict(zip(HELD, state.getOption or [[]] * len(HELD)))).astype(HELD)
    passed = rows[["id", "origin"]].merge(held, "left", ["id", "origin"])["seq"]
    rows = rows[(rows["seq"].array > passed.array).fillna(True)]
    if rows.empty:
        return
    several = (rows["origin"] != "").any()
    rows = rows.sort_values(["id", "arrival_ts", "origin", "seq"] if several else ["id", "seq"])
    known = held.drop_duplicates("id").set_index("id")
    titles = rows.astype({"time": "Int64", "raw_heat": "Int64"}).groupby("id", sort=False)
    rows = rows.assign(
        prev_raw_heat=titles["raw_heat"].shift().fillna(rows["id"].map(known["raw_heat"])),
        first_time=rows["id"].map(known["first_time"]).fillna(titles["time"].transform("first")),
        turn=titles.cumcount())
    entries = pd.concat([held, rows[list(HELD)].astype(HELD)])
    latest = entries.groupby(["id", "origin"], sort=False)["seq"].max().reset_index()
    ends = entries.drop_duplicates("id", keep="last").set_index("id")
    latest = latest.join(ends[["first_time", "raw_heat"]], on="id")
    state.update(tuple(latest[name].tolist() for name in HELD))
    yield from _with_columns(parts, rows)


def _with_columns(parts: list[pd.DataFrame], rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The scored ``rows``, numbered as they came in ``parts``, with all their columns, one part at a time."""
    added, start = rows[list(ADDED)].sort_index(), 0
    for part in parts:
        chosen = added.loc[start:start + len(part) - 1]
        if len(chosen):
            carried = part[[name for name, _ in CARRIED if name in part]].iloc[chosen.index - start]
            yield carried.assign(**{name: chosen[name].array for name in ADDED})
        start += len(part)


def keyed_for_state(classified: DataFrame) -> DataFrame:
    """Classified messages shaped for the state function: valid rows keyed by
    id, rejected rows by a hash bucket of their seq (no state kept for them)."""
    valid = F.col("reason").isNull()
    origin = F.col("origin") if "origin" in classified.columns else F.lit("")
    bucket = F.pmod(F.xxhash64(origin, "seq"), F.lit(REJECT_BUCKETS)).cast("string")
    return classified.select(
        F.when(valid, F.lit("v")).otherwise(F.lit("r")).alias("kind"),
        F.when(valid, F.col("id")).otherwise(bucket).alias("key"),
        origin.alias("origin"), "seq", "arrival_ts", F.when(~valid, F.col("value")).alias("value"), "reason",
        F.when(valid, F.col("id")).alias("id"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("time", "title", "score", "awaiting", "watching", "seen")],
        F.when(valid, H.comment_total()).alias("comment_total"),
        F.when(valid, H.raw_heat()).alias("raw_heat"),
    )


def score_stream(classified: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Score a stream of classified messages with per-title state.

    One output row per distinct record: valid rows carry raw_heat,
    heat_delta, decay, total_heat and comment_total; rejected rows pass
    through with their reason.  Rows of a title and origin must arrive in seq
    order across micro-batches; within a micro-batch any order is fine.
    ``columns`` names the message columns that are wanted besides those that
    scoring needs (default: all), so that Python workers hold no others.
    """
    keyed = keyed_for_state(classified)
    if columns is not None:
        keyed = keyed.select("key", *[name for name, _ in CARRIED if name == "kind" or name in ORDERED_BY or name in columns])
    schema = T.StructType([f for f in OUTPUT_SCHEMA if f.name in keyed.columns or f.name in ADDED])
    bucket = F.when(F.col("kind") == "v", F.pmod(F.xxhash64("key"), F.lit(TITLE_BUCKETS))).otherwise(F.col("key").cast("long"))
    out = keyed.withColumn("bucket", bucket).drop("key").groupBy("kind", "bucket").applyInPandasWithState(
        _advance, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return finish_scores(out)


def finish_scores(df: DataFrame) -> DataFrame:
    """The heat formulas over ``prev_raw_heat`` and ``first_time``."""
    delta = H.heat_delta(F.col("raw_heat"), F.col("prev_raw_heat"))
    dec = H.decay(F.col("time"), F.col("first_time"))
    return (df.withColumn("heat_delta", F.when(F.col("kind") == "v", delta))
            .withColumn("decay", dec)
            .withColumn("total_heat", H.total_heat(F.col("raw_heat"), F.col("decay"), F.col("heat_delta"))))


# The state functions run in Python workers; shipping them by value means
# executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
