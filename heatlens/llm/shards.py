"""Shards of nearly equal size, each made of whole key ranges.

Rows are ordered by a hash of their text and then of the whole row. A sample in which
a row's odds grow with its size gives the splitters that cut this order into ranges.
The exact size of each range is then summed, and ranges that hold too much are sampled
and cut again. So a text with very many copies, which starts as one range, ends up as
several. Ranges are dealt to shards whole, the largest first.

Only samples and range sizes reach the driver: about eight samples for each range.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.common import row_hash
from heatlens.session import materialize

SAMPLES = 8  # expected in a range of the wanted size
FIRST = -(1 << 63)


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _range_of(points: list[tuple[int, int]]) -> callable:
    """Number of ``points`` at or before each (text_hash, row_hash)."""
    texts = np.array([p[0] for p in points], np.int64)
    rows = np.array([p[1] for p in points], np.int64)

    @F.pandas_udf("int")
    def place(text_hash: pd.Series, row_hash: pd.Series) -> pd.Series:
        text_hash, row_hash = text_hash.to_numpy(), row_hash.to_numpy()
        found = np.searchsorted(texts, text_hash, "right")
        first = np.searchsorted(texts, text_hash, "left")
        for start in np.unique(first[found > first]).tolist():  # texts that a splitter names
            same = (first == start) & (found > first)
            stop = np.searchsorted(texts, texts[start], "right")
            found[same] = start + np.searchsorted(rows[start:stop], row_hash[same], "right")
        return pd.Series(found.astype(np.int32))

    return place


def split_points(keys: DataFrame, target: float) -> tuple[list[tuple[int, int]], list]:
    """Splitters that cut ``keys`` (text_hash, row_hash, size) into ranges of about ``target``, and each range's size.

    A splitter falls between two texts where it can, and inside a text's copies only
    once a range holds nothing else. Ranges above twice the target are cut until
    only rows that are equal in both hashes are left in them.
    """
    points: list[tuple[int, int]] = []
    for turn in range(1000):
        placed = keys.withColumn("range", _range_of(points)("text_hash", "row_hash"))
        ranges = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        overfull = [r["range"] for r in ranges if r["size"] > 2 * target and r["rows"] > 1]
        if not overfull:
            break
        weight = F.col("size") * (SAMPLES / target)
        luck = F.pmod(F.xxhash64(F.lit(turn), "row_hash"), F.lit(1 << 40)) / float(1 << 40)
        chosen = keys.sparkSession.createDataFrame([(r,) for r in overfull], "range int")
        sample = placed.where(luck < weight).join(F.broadcast(chosen), "range", "left_semi").select(
            "range", "text_hash", "row_hash", F.greatest(weight, F.lit(1.0)).alias("weight")).toPandas()
        sample = sample.sort_values(["range", "text_hash", "row_hash"])
        upto = sample.groupby("range")["weight"].cumsum()
        step = ((upto - sample["weight"]) // SAMPLES != upto // SAMPLES).to_numpy()
        known, new = set(points), set()
        for text_hash, row_hash in sample.loc[step, ["text_hash", "row_hash"]].itertuples(index=False):
            edge = (text_hash, FIRST)
            new.add((text_hash, row_hash) if edge in known else edge)
        if not new - known:
            break
        points = sorted(known | new)
    return points, ranges


def deal_ranges(ranges: list, shards: int) -> list[tuple[int, int, int]]:
    """``range``, ``shard`` and the shard's rows in earlier ranges; the largest range goes first, to the emptiest shard."""
    heap = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for r in sorted(ranges, key=lambda r: (-r["size"], r["range"])):
        size, shard = heap[0]
        shard_of[r["range"]] = shard
        heapq.heapreplace(heap, (size + r["size"], shard))
    filled, dealt = [0] * shards, []
    for r in sorted(ranges, key=lambda r: r["range"]):
        shard = shard_of[r["range"]]
        dealt.append((r["range"], shard, filled[shard]))
        filled[shard] += r["rows"]
    return dealt


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text", ranges_per_shard: int = 64,
                  range_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with ``size``, ``shard`` from 0 on and ``slot``, each row's gapless place in its shard.

    Sizes are UTF-8 bytes plus one, so null and empty texts count too. Equal texts share
    a shard, unless they fill more than a range. Repeated rows each get a slot. Input
    columns named ``size``, ``shard`` or ``slot`` are replaced. Equal input gives an equal
    result. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(text).alias("text_hash"),
                       row_hash(docs).alias("row_hash"), text_size(F.col(text_col)).alias("size"))
    keys = materialize(spark, rows.select("text_hash", "row_hash", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 1
    points, ranges = split_points(keys, min(total / (shards * ranges_per_shard), range_bytes))
    dealt = F.broadcast(spark.createDataFrame(deal_ranges(ranges, shards), "range int, shard int, before long"))
    order = Window.partitionBy("range").orderBy("text_hash", "row_hash")
    placed = rows.withColumn("range", _range_of(points)("text_hash", "row_hash")).join(dealt, "range")
    return placed.withColumn("slot", F.col("before") + F.row_number().over(order) - 1).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write each shard to its own folder ``shard=<n>``, its files in order of ``slot``; fails if ``path`` exists."""
    assign_shards(docs, shards, **options).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
