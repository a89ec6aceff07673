"""Near duplicates by SimHash: fingerprints, links at a few differing bits, groups.

Two fingerprints of 64 bits differ in at most ``d`` of them only if, on the ring of
their 16 segments, some start exists from which every chain of consecutive segments
stays within its share of ``d`` (l segments: l * d / 16 differing bits). So:

- From the right start, the first segments are equal and the next ones hold one
  difference at most, which leaves one half of those equal as well. The equal bits
  are the key that brings candidates together: 30 bits for ``d`` = 3.
- Within a key, the longer chains prune candidates before all bits are compared.

Equal fingerprints are merged first. A group of copies is one row from then on, and
within a key a group of k linked fingerprints gives k - 1 links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.llm.common import among_rows, text_key, without_rows
from heatlens.llm.components import smallest_reachable
from heatlens.session import materialize

SEGMENTS = 16
WIDTH = 64 // SEGMENTS


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes; 0 without a word."""
    tokens = text.lower().split()  # bytes: ASCII letters and white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(tokens)) - 1
    n, digest = len(tokens) - last, xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[last:].tolist())],
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 4096):
        ones += np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each whole text as a signed long; null and blank texts have 0.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer words
    than a shingle is one shingle.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t or b"", shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text.cast("binary"))


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fingerprint`` with at most ``max_distance`` differing bits.

    Not every linked pair is listed; every linked pair is connected through listed ones.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    share = [n * max_distance // SEGMENTS for n in range(SEGMENTS + 1)]
    same = WIDTH * max(n for n in range(SEGMENTS + 1) if share[n] == 0)
    half = (WIDTH * max(n for n in range(SEGMENTS + 1) if share[n] <= 1) - same) // 2
    if max_distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keys = []
    for start in range(SEGMENTS):
        turned = _turned(F.col("fingerprint"), start * WIDTH)
        for n in range(2):
            rest = F.shiftrightunsigned(F.shiftleft(turned, same + n * half), 64 - half) if half else F.lit(0)
            head = F.shiftrightunsigned(turned, 64 - same)
            keys.append(F.struct(F.lit(2 * start + n).alias("chain"), F.shiftleft(head, half).bitwiseOR(rest).alias("key")))
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("k.chain", "k.key", "fingerprint")
    dealt = rows.repartition("chain", "key").sortWithinPartitions("chain", "key", "fingerprint")
    longest = [n * WIDTH for n in range(1, SEGMENTS) if share[n] < share[n + 1]] + [64]
    chains = [(bits, share[bits // WIDTH]) for bits in longest]
    return dealt.mapInArrow(lambda batches: _linked(batches, chains), "a long, b long").distinct()


def _turned(x: Column, by: int) -> Column:
    return F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by)) if by else x


def _linked(batches: Iterator[pa.RecordBatch], chains: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (chain, key); a run may go on in the next batch."""
    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate((h, batch[n].to_numpy().astype(np.int64)))
                for h, n in zip(held, ("chain", "key", "fingerprint"))]
        new = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1])) + 1
        if len(new):
            yield _links_of_runs(held[0][:new[-1]], np.concatenate(([0], new)), held[2][:new[-1]], chains)
            held = [h[new[-1]:] for h in held]
    if len(held[0]):
        yield _links_of_runs(held[0], np.array([0, len(held[0])]), held[2], chains)


def _links_of_runs(chain: np.ndarray, edges: np.ndarray, prints: np.ndarray, chains: list[tuple[int, int]],
                   small: int = 32) -> pa.RecordBatch:
    """Short runs are compared for all rows at once, by distance in the run; long ones group by group."""
    sizes, prints = np.diff(edges), prints.view(np.uint64)
    turn = (chain // 2 * WIDTH).astype(np.uint64)
    left = np.repeat(edges[1:], sizes) - np.arange(len(prints)) - 1  # rows that follow in the same run
    left[np.repeat(sizes > small, sizes)] = 0
    found = []
    for step in range(1, small):
        i = np.flatnonzero(left >= step)
        if not len(i):
            break
        ok = _near(prints[i], prints[i + step], turn[i], chains)
        found.append((prints[i][ok], prints[i + step][ok]))
    for start, size in zip(edges[:-1][sizes > small].tolist(), sizes[sizes > small].tolist()):
        rest = prints[start:start + size]
        reached: list[np.uint64] = []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            one = reached.pop()
            ok = _near(np.full(len(rest), one), rest, np.full(len(rest), turn[start]), chains)
            found.append((np.full(ok.sum(), one), rest[ok]))
            reached.extend(rest[ok])
            rest = rest[~ok]
    a, b = (np.concatenate([f[n] for f in found] or [np.empty(0, np.uint64)]).view(np.int64) for n in range(2))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _near(a: np.ndarray, b: np.ndarray, turn: np.ndarray, chains: list[tuple[int, int]]) -> np.ndarray:
    """True where each chain of segments from ``turn`` on has no more differing bits than its share."""
    differ = a ^ b
    differ = (differ << turn) | (differ >> ((np.uint64(64) - turn) % np.uint64(64))) * (turn > 0)
    ok = np.ones(len(a), bool)
    for bits, most in chains:
        ok[ok] = np.bitwise_count(differ[ok] >> np.uint64(64 - bits)) <= most
    return ok


def near_duplicate_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Each distinct ``fingerprint`` of ``prints`` with ``first``, the least ``order`` that links lead to.

    ``order`` may be of any sortable type. Fingerprints link at ``max_distance`` or
    fewer differing bits, and groups are what chains of links connect.
    """
    spark = prints.sparkSession
    distinct = materialize(spark, prints.groupBy("fingerprint").agg(F.min("order").alias("order")), "fingerprints")
    roots = smallest_reachable(fingerprint_links(distinct, max_distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "order", F.coalesce("root", "fingerprint").alias("root"))
    first = grouped.groupBy("root").agg(F.min("order").alias("first"))
    return grouped.join(first, "root").select("fingerprint", "first")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, null last; of repeated rows, one stays.

    Groups are found on fingerprints, and a list of the rows to drop is merged with
    ``docs``. Null and blank texts are near duplicates of each other.
    """
    spark, key = docs.sparkSession, text_key(F.col(text_col))
    rows = materialize(spark, docs.select(F.col(id_col).alias("_id"), key.alias("_key"),
                                          fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    order = F.struct(F.col("_id").isNull().alias("none"), "_id", "_key")
    groups = near_duplicate_groups(rows.select("fingerprint", order.alias("order")), max_distance)
    judged = materialize(spark, rows.groupBy("fingerprint", "_id", "_key").agg(F.count("*").alias("n")).join(
        groups, "fingerprint").select("_id", F.col("_key").alias("text_key"), (order == F.col("first")).alias("first"), (F.col("n") > 1).alias("repeated"),
                                      ).where("repeated or not first"), "near-duplicates")

    repeated = among_rows(docs, judged.where("first and repeated"), "left_semi", text_col, id_col).select("row.*").dropDuplicates([id_col, text_col])
    return without_rows(docs, judged, text_col, id_col).unionByName(repeated)
