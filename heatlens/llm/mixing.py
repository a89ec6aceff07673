"""A training mix that gives each source its share of words, by repeating and sampling whole documents.

Each source gets a target, at most a set number of times its own size. If the target
is r times the size, every document is taken floor(r) times for certain. The rest of
the target is filled by Pareto order sampling (Rosén, 1997): documents are ranked by
the odds of a uniform random number divided by their odds of inclusion, and the first
ones are taken until the words are used up.

Ranking never needs a whole source in one task: ranks fall into bins whose sizes are
summed first, so only the order within a bin is left to sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.common import among_rows, text_key, words
from heatlens.session import materialize

BINS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> DataFrame:
    """``source``, its ``place`` in the order below, ``source_size`` and ``target`` from a table with a ``source`` and a ``size`` for each document.

    Sources in order of their names, null last, take ``weights`` in turn and share
    ``total_share`` times all words. A target stops at ``max_repeats`` times the
    source's words; the others share the excess by weight. With equal ratios of limit
    to weight in order, the sources that stop are the first ones, and one pass of
    running sums finds where they end.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(
        everything.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * max_repeats).alias("limit"))
    order = everything.orderBy(F.col("limit") / F.col("weight"), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("source_size").over(everything) * total_share
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The level of the first source that doesn't stop holds for all after it.
    stops = F.col("limit") <= F.col("level") * F.col("weight")
    shared = F.min(F.when(~F.col("stops"), F.struct("place", "level"))).over(everything)["level"]
    return sources.withColumns({"level": level, "place": F.row_number().over(order)}).withColumn("stops", stops).withColumn(
        "shared", shared).select("source", "place", "source_size", F.when(
            F.col("shared").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("shared") * F.col("weight"))).alias("target"))


def inclusion_odds(size: Column, typical: float = 200.0) -> Column:
    """Relative odds of one more copy: documents much shorter than ``typical`` words are repeated less often."""
    return (size + 1) / (size + typical)


def mix_sources(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_repeats: int = 2, seed: int = 7) -> DataFrame:
    """Id, ``text_key``, ``size`` in words, ``source_size``, ``target`` and ``copies`` of each document.

    The words of a source's copies differ from its target by at most half of the
    document at the cut. Documents with over a hundredth of their source's words are
    settled first, and the others make up for their rounding, so the document at the
    cut is a short one wherever there are any. Equal input gives an equal mix. Each
    repeated row counts as a document of its own. Null texts have size 0.
    """
    spark = docs.sparkSession
    u = (F.pmod(F.xxhash64(F.lit(seed), id_col, F.length(text_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sizes = materialize(spark, docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"), (u / (1 - u)).alias("odds")), "sizes")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    targets = source_targets(sizes, weights, total_share, max_repeats).withColumn(
        "certain", F.floor(ratio + 1e-12)).withColumn("budget", F.col("target") - F.col("certain") * F.col("source_size"))
    targets = materialize(spark, targets.withColumnRenamed("source", "_source"), "targets")

    # Large documents, a hundred of a source at most, form bin -1.
    rank = F.col("odds") / inclusion_odds(F.col("size"))
    in_bin = Window.partitionBy("place", "bin")
    ranked = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("rank", rank).withColumn(
        "bin", F.when(F.col("size") > 0.01 * F.col("source_size"), -1).otherwise(
            F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)).cast("int")).withColumns({
                "upto": F.sum("size").over(in_bin.orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)),
                "bin_size": F.sum("size").over(in_bin)}).drop("source", "_source", "odds", "rank")
    ranked = materialize(spark, ranked.withColumn("middle", F.col("upto") - F.col("size") / 2), "ranked")

    large_drawn = F.col("middle") <= F.col("budget") * F.col("bin_size") / F.col("source_size")
    spent = ranked.where((F.col("bin") < 0) & large_drawn).groupBy("place").agg(F.sum("size").alias("spent"))
    earlier = F.sum("words").over(Window.partitionBy("place").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    bins = ranked.where("bin >= 0").groupBy("place", "bin").agg(F.sum("size").alias("words")).withColumn(
        "earlier", F.coalesce(earlier, F.lit(0))).join(spent, "place", "left").select(
            "place", "bin", (F.col("earlier") + F.coalesce("spent", F.lit(0))).alias("start"))
    drawn = F.when(F.col("bin") < 0, large_drawn).otherwise(F.col("start") + F.col("middle") <= F.col("budget"))
    return ranked.join(bins, ["place", "bin"], "left").select(
        F.col("id").alias(id_col), "text_key", "size", "source_size", "target",
        (F.col("certain") + F.when(drawn & (F.col("size") > 0), 1).otherwise(0)).cast("long").alias("copies"))


def take_mix(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often each is to be repeated.

    An input column ``copies`` is replaced. Null and blank texts have no words and are not
    taken. Repeated rows all stay, with the most copies that any of them got.
    """
    mix = mix_sources(docs, text_col, id_col, **options).groupBy(F.col(id_col).alias("_id"), "text_key").agg(F.max("copies").alias("copies"))
    taken = among_rows(docs, mix.where("copies > 0"), "inner", text_col, id_col)
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copies"], "copies")
