"""Allow and block rules on hosts and paths, applied to URLs by a range join.

Hosts are turned round, label by label (``a.example.org`` is ``org.example.a.``),
so a host and all its subdomains form one interval of keys. URLs and rules are
cut into the same key ranges; a rule goes to every range its interval meets.
Each range is then swept in key order with a stack of the rules that are open at
the current host. The stack is as deep as hosts have labels, whatever the number
of rules or URLs.

A key that many URLs share may fill several ranges; its rows are dealt over them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatlens.llm.common import row_hash

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from last to first, each closed by a dot, so that a subdomain's key starts with its parent's."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def match_rules(urls: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None,
                url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decides (host and path as text) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The rule with the
    longest text wins, then the one with the longer host; of equal rules ``block``
    wins. Without a fitting rule, ``rule`` is null and the verdict is ``default``.
    A null URL has an empty host and path. Rows of ``urls`` are kept as they are,
    repeated ones too; its columns named like new ones are replaced. Rules with a
    null host or path fit nothing.
    """
    spark = urls.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = urls.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    keyed = urls.withColumn("_key", host_key("host"))
    cuts = _range_cuts(keyed, ranges)
    rules = rules.where("host is not null and path is not null").select(
        host_key(F.lower("host")).alias("_key"), F.lower("host").alias("host"), "path", "verdict")

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, deal: pd.Series) -> pd.Series:
        first = [bisect_left(cuts, k) for k in keys]
        room = [bisect_right(cuts, k) - at + 1 for k, at in zip(keys, first)]
        return pd.Series(first) + deal.astype("int64") % pd.Series(room)

    @F.pandas_udf("array<int>")
    def ranges_met(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(cuts, k), bisect_right(cuts, k[:-1] + "/") + 1)) for k in keys])

    columns = urls.columns
    sides = keyed.select(
        range_of("_key", F.pmod(row_hash(urls), F.lit(1 << 30))).alias("_range"), "_key",
        F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_verdict"), *urls.columns,
    ).unionByName(rules.select(
        F.explode(ranges_met("_key")).alias("_range"), "_key", F.lit(0).alias("_kind"),
        F.col("verdict").alias("_verdict"), "host", "path"), allowMissingColumns=True)
    swept = sides.repartition(ranges, "_range").sortWithinPartitions("_range", "_key", "_kind")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in urls.schema]
                          + [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return swept.mapInArrow(lambda batches: _sweep(batches, columns, default), schema)


def _range_cuts(keyed: DataFrame, ranges: int, per_range: int = 20) -> list[str]:
    """Keys that cut the rows into ranges of about equal size, from a fixed number of rows a range.

    The rows with the smallest hashes are taken, so every run cuts alike.
    """
    few = keyed.select("_key", row_hash(keyed).alias("h")).orderBy("h", "_key").limit(ranges * per_range)
    keys = sorted(r[0] for r in few.select("_key").collect())
    return [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []


class _OpenRules:
    """The rules of one host, found by the length of their paths."""

    def __init__(self, key: str, host: str):
        self.key, self.host, self.by_path, self.lengths = key, host, {}, []

    def add(self, path: str, verdict: str) -> None:
        if path not in self.by_path:
            self.lengths = sorted({*self.lengths, len(path)}, reverse=True)
        if self.by_path.get(path) != "block":
            self.by_path[path] = verdict

    def best(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if n <= len(path) and path[:n] in self.by_path), None)


def _sweep(batches: Iterator[pa.RecordBatch], columns: list[str], default: str) -> Iterator[pa.RecordBatch]:
    stack: list[_OpenRules] = []
    current = None
    for batch in batches:
        found: list[tuple[int, str | None, str]] = []
        rows = zip(*(batch[c].to_pylist() for c in ("_range", "_key", "_kind", "host", "path", "_verdict")))
        for n, (at, key, kind, host, path, verdict) in enumerate(rows):
            if at != current:
                stack, current = [], at
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1].key != key:
                    stack.append(_OpenRules(key, host))
                stack[-1].add(path, verdict)
                continue
            fits = [(len(rules.host) + len(p), len(rules.host), rules.host + p, rules.by_path[p])
                    for rules in stack if (p := rules.best(path)) is not None]
            found.append((n, *max(fits)[2:]) if fits else (n, None, default))
        own = batch.take(pa.array([n for n, _, _ in found], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*(own[c] for c in columns), pa.array([r for _, r, _ in found], pa.string()),
             pa.array([v for _, _, v in found], pa.string())], names=[*columns, "rule", "verdict"])
