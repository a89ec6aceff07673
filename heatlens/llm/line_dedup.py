"""Removal of lines that stand on many sites, such as licence notes and navigation.

- A HyperLogLog sketch of the sites is kept for each line's hash. Sketches merge by
  aggregation, so a line of any number of copies costs each task one small sketch.
- Lines whose estimate is near the threshold get an exact count of distinct sites.
- The first document with such a line keeps it, so no text is lost from the corpus.
- A document that would lose practically all of its text isn't a page with boilerplate
  but a copy of another one; it stays whole, for near-duplicate removal to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.llm.common import SPACES, among_rows, settled, text_key
from heatlens.session import materialize

SKETCH_BITS = 12
# Three standard errors of a sketch with 2^12 registers.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def document_lines(docs: DataFrame, text_col: str, id_col: str, site_col: str, min_chars: int) -> DataFrame:
    """A narrow row for each line that isn't blank: two hashes, site, document, positions and length.

    ``at`` counts all lines of the text, ``place`` those that aren't blank. ``short``
    lines have fewer than ``min_chars`` characters.
    """
    line = F.lower(F.btrim("row.line", F.lit(SPACES)))
    rows = F.filter(F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
                    lambda row: F.btrim(row["line"], F.lit(SPACES)) != "")
    return docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.xxhash64(site_col).alias("site"),
        F.posexplode(rows).alias("place", "row"),
    ).select("id", "key", "site", "place", "row.at", F.length("row.line").alias("chars"), (F.length(line) < min_chars).alias("short"),
             F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that stand on ``min_sites`` sites or more, with the ``first`` document that has each."""
    spark = lines.sparkSession
    margin = max(1.0, SKETCH_ERROR * min_sites)
    place = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    spread = materialize(spark, lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min(place).alias("first"),
    ).where(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = lines.join(near, ["h1", "h2"], "left_semi").groupBy("h1", "h2").agg(
        F.count_distinct("site").alias("n")).where(F.col("n") >= min_sites)
    return spread.where(F.col("sites") > min_sites + margin).unionByName(
        near.join(exact, ["h1", "h2"], "left_semi")).select("h1", "h2", "first")


def remove_widespread_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", site_col: str = "source",
                            min_sites: int = 5, min_chars: int = 10, max_removed_share: float = 0.95,
                            count_col: str | None = "n_removed_lines") -> DataFrame:
    """``docs`` without lines that stand on at least ``min_sites`` distinct sites; adds their number as ``count_col``.

    Lines are compared without case and outer white space. Those of fewer than
    ``min_chars`` characters often agree by chance; they go only in a run of such lines
    with a longer one, blank lines aside. Blank lines stay. No document is dropped, and a null or empty text
    stays as it is, as does one of which more than ``max_removed_share`` would go, line
    ends included. A null site counts as one site. Rows with equal id and text are
    treated alike; a line repeated inside the first document with it stays. An input column
    named ``count_col`` is replaced, so the result can be cleaned again. Without that name no count is added.
    """
    spark = docs.sparkSession
    lines = materialize(spark, document_lines(docs, text_col, id_col, site_col, min_chars), "lines")
    extra = lines.join(widespread_lines(lines, min_sites), ["h1", "h2"]).where(
        ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))))
    # A set, since repeated rows give each of their lines once a copy.
    found = extra.groupBy("id", "key").agg(F.sort_array(F.collect_set(F.struct("place", "at", "chars", "short"))).alias("found"))
    # Neighbours share the difference of their place in the text and in the list.
    found = settled(found, found=F.transform("found", lambda line, i: F.struct(
        (line["place"] - i).alias("run"), line["at"].alias("at"), line["chars"].alias("chars"), line["short"].alias("short"))))
    found = settled(found, runs=F.array_distinct(F.filter("found", lambda line: ~line["short"])["run"])).where(F.size("runs") > 0)
    found = settled(found, found=F.filter("found", lambda line: F.array_contains("runs", line["run"])))
    hits = materialize(spark, found.select(F.col("id").alias("_id"), F.col("key").alias("text_key"), F.col("found.at").alias("drop"), F.aggregate(
        "found", F.lit(0), lambda total, line: total + line["chars"] + 1).alias("chars")), "widespread-lines")
    text = F.col("row")[text_col]
    cut = F.col("drop").isNotNull() & (F.col("chars") <= max_removed_share * (F.length(text) + 1))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("drop", i)), "\n")
    columns = [(F.when(cut, left).otherwise(text) if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.when(cut, F.size("drop")).otherwise(0).alias(count_col))
    return among_rows(docs, hits, "left", text_col, id_col).select(*columns)
