"""From raw documents to a training mix, in five written stages.

``run(spark, data_dir)`` reads ``<data_dir>/documents.parquet`` and applies ``STAGES`` in
turn. Each stage gets all documents that the one before it kept. Its result is written
under the shared checkpoint folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.llm import decontaminate, line_dedup, mixing, quality_rules, simhash
from heatlens.session import materialize
from heatlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, null and empty texts among them; all columns stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return quality_rules.judge_quality(rows, text_col="row.text").where("kept").select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that stand on many sites out of the texts; every document stays."""
    return line_dedup.remove_widespread_lines(docs, count_col=None)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix, with ``copies``, how often each is repeated."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
