"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each ``node`` that a link (``a``, ``b``) names, with ``root``, the smallest node that links lead to.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones ("Connected
    Components in MapReduce and Beyond", Kiveris et al., 2014). Links never grow in
    number, and the smallest neighbour comes from partial aggregates, so a node
    with very many links is no burden for one task. Each round is written, so a lost
    executor costs at most that round.
    """
    spark = links.sparkSession
    links = materialize(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = materialize(spark, larger.distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("to"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a <> b")
        links = materialize(spark, smaller.unionByName(least.select("a", F.col("to").alias("b"))).distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
