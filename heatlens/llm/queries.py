"""The training-data operators applied to a folder of tables.

Each query reads ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings``
from ``<data_dir>/<name>.parquet`` and judges every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatlens.llm import clusters, decontaminate, language, line_dedup, mixing, quality_rules, repeats, secrets, shards, simhash, token_counts, toxicity, url_rules
from heatlens.sources.tables import read_table

CONTEXT_TOKENS = 4096

# Host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def id_remainder(parts: int) -> Column:
    """Splits documents into ``parts`` by their ids; null ids count as 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a model's context."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that stand on many sites, and how many it lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_widespread_lines(docs).select("doc_id", "n_removed_lines", "text")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.match_rules(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(id_remainder(5) != 0)
    model = toxicity.train_toxicity(docs, labels)
    scored = docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document as ``kind:start:end``, their numbers, and a digest of the plain findings."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["linked"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item: both ids and the words that agree."""
    return decontaminate.benchmark_overlaps(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                            read_table(spark, data_dir, "benchmark")).drop("text_key")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    prints = simhash.materialize(spark, docs.select("doc_id", simhash.fingerprint(F.col("text"), 3).alias("fingerprint")), "simhash")
    groups = simhash.near_duplicate_groups(prints.withColumnRenamed("doc_id", "order"), 3)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document, with its source's size and target."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(4) == 2
    model = language.train_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of eight shards of nearly equal bytes holds each document, and its place there.

    ``law`` says what the shards have in common; ``grown_shard`` is for laws under which a
    document keeps its shard when there are more of them, and null here.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = shards.assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), 8)
    return placed.select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each vector after five rounds of k-means, its squared distance, and a digest of the centroid."""
    found, groups = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"), k=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    groups = groups.select("cluster", F.col("inertia").alias("cluster_inertia"),
                           F.sum("inertia").over(Window.partitionBy()).alias("inertia"), digest.alias("centroid_sha256"))
    return found.join(F.broadcast(groups), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each document, the longest one, and digests of all runs and of the text without repeats."""
    found = repeats.collapse_repeats(docs.select("doc_id", "text"))
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
