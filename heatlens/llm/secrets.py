"""Secrets in texts: plain patterns, and parts that only tell together.

An access key on its own is a finding. A user name, a long random string or a
server's address is not, unless the parts that complete a credential stand close by.
So weak candidates are collected along with the findings, and an interval join within
each text reports those whose complement is within ``scope`` characters. It keeps the
nearest part of each role on either side, never pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A pattern, its part in a credential, and what a match has to fulfil besides.

    ``role``: identifier, secret or endpoint. ``needs``: the roles that have to stand
    close by, apart from the match itself; without any, every match is a finding.
    """

    name: str
    pattern: str
    role: str
    needs: tuple[str, ...] = ()
    min_value: int = 0
    also: str | None = None


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", min_value=12),
    Kind("access", r"AKIA[A-Z0-9]{14,}", "identifier"),
    Kind("hex", r"[0-9a-f]{16,}", "secret"),
    Kind("identifier", r"""(?i)\b(?:access_?key_?id|client_?id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?[a-z0-9_.@-]{3,}""",
         "identifier", needs=("secret",)),
    Kind("value", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}", "secret", needs=("identifier",),
         also=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    Kind("endpoint", r"""\b(?:https?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?)://[^\s"'<>]+""",
         "endpoint", needs=("identifier", "secret")),
)


def _matches(kind: Kind, no: int, text: Column, found: Column) -> Column:
    """A struct for each match with the characters between it and the one before."""
    between = F.when(F.size(found) > 0, F.split(text, kind.pattern, -1))

    def part(pair: Column, i: Column) -> Column:
        match, ok = pair["found"], F.lit(True)
        if kind.min_value:
            ok = F.length(F.regexp_extract(match, kind.pattern, 2)) >= kind.min_value
        if kind.also:
            ok = match.rlike(kind.also)
        return F.struct(F.lit(no).alias("kind"), i.alias("i"), F.length(pair["between"]).alias("gap"),
                        F.length(match).alias("length"), ok.alias("ok"))

    pairs = F.slice(F.arrays_zip(found.alias("found"), between.alias("between")), 1, F.size(found))
    return F.when(F.size(found) > 0, F.transform(pairs, part))


def find_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", scope: int = 200,
                 kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Each row's id and ``spans``: ``start``, ``order``, ``kind``, ``end`` and ``linked`` of each finding.

    Offsets count code points, ends are exclusive. Spans are sorted by start, then in
    the order of ``kinds``, whose number is ``order``. ``linked`` marks weak candidates
    that are reported because of a part close by; those that overlap a plain finding
    are left out. Null and empty texts have no spans, and repeated rows stay apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumns({f"m{n}": F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)) for n, k in enumerate(kinds)})
    found = [F.coalesce(_matches(k, n, F.col("text"), F.col(f"m{n}")), F.array()) for n, k in enumerate(kinds)]
    parts = rows.select("row", "id", F.explode_outer(F.concat(*found)).alias("p")).select("row", "id", "p.*").repartition("row")

    up_to = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(up_to)
    parts = parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    parts = parts.withColumn("kind", F.when(F.col("ok"), F.col("kind")))  # a row of the text stays in any case

    def among(choose) -> Column:
        return F.col("kind").isin([n for n, k in enumerate(kinds) if choose(k)])

    # A weak candidate gives way to a plain finding that it overlaps.
    plain = among(lambda k: not k.needs)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (F.max(F.when(plain, F.col("end"))).over(before) > F.col("start")) | (
        F.min(F.when(plain, F.col("start"))).over(after) < F.col("end"))
    parts = parts.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))

    # The nearest parts of each role that end before a candidate starts, or start after it ends. Both
    # edges of every part are put in order, so a part that overlaps the candidate hides no other.
    edges = parts.select("row", "id", "kind", "start", "end", "overlaps", F.explode(F.array(
        F.struct(F.col("end").alias("at"), F.lit(0).alias("opens")), F.struct(F.col("start").alias("at"), F.lit(1).alias("opens")))).alias("edge"))
    opens, at = F.col("edge.opens") == 1, F.col("edge.at")
    up_to = Window.partitionBy("row").orderBy("edge.at", "edge.opens").rowsBetween(Window.unboundedPreceding, 0)
    down_to = Window.partitionBy("row").orderBy(F.desc("edge.at"), F.desc("edge.opens")).rowsBetween(Window.unboundedPreceding, 0)
    near = {}
    for role in sorted({role for k in kinds for role in k.needs}):
        of = among(lambda k, role=role: k.role == role)
        gap = F.when(opens, at - F.max(F.when(of & ~opens, at)).over(up_to)).otherwise(F.min(F.when(of & opens, at)).over(down_to) - at)
        near[role] = F.coalesce(gap <= scope, F.lit(False))
    parts = edges.select("row", "id", "kind", "start", "end", "overlaps", *[near[role].alias(f"near_{role}") for role in near]).groupBy(
        "row", "id", "kind", "start", "end", "overlaps").agg(*[F.max(f"near_{role}").alias(f"near_{role}") for role in near])

    linked = F.lit(False)
    for n, kind in enumerate(kinds):
        if kind.needs:
            linked = linked | ((F.col("kind") == n) & reduce(and_, [F.col(f"near_{role}") for role in kind.needs]))
    reported = plain | (linked & ~F.col("overlaps"))
    names = F.array(*[F.lit(k.name) for k in kinds])
    span = F.struct("start", F.col("kind").alias("order"), F.get(names, F.col("kind")).alias("kind"), "end",
                    (~plain).alias("linked"))
    return parts.groupBy("row").agg(F.first("id").alias(id_col), F.sort_array(F.collect_list(F.when(reported, span))).alias("spans")).drop("row")
