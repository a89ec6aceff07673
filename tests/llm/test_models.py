"""Toxicity and language models on held-out documents, and the stages of the pipeline."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from heatlens.llm import language, queries, toxicity


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.score_toxicity(spark, folder).where("held_out")
    marks = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in marks}
    assert n[1, 1] >= 0.75 * (n[1, 1] + n.get((1, 0), 0))  # some 350 toxic examples to learn from
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]


def test_toxicity_of_odd_texts(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = [r.s for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    empty = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r.s for r in docs.select(toxicity.toxicity_score(F.col("text"), empty).alias("s")).collect()} == {0.5}


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = queries.identify_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_languages_of_odd_texts(spark, docs):
    model = language.train_languages(docs)
    found = {r.doc_id: r.l for r in docs.select("doc_id", language.language(F.col("text"), model).alias("l")).collect()}
    assert [found[i].lang for i in (100, 101, 102)] == ["und"] * 3
    assert all(0 <= x.score <= 1 for x in found.values())
    none = language.train_languages(docs.limit(0))
    assert {r.l.lang for r in docs.select(language.language(F.col("text"), none).alias("l")).collect()} == {"und"}


def test_pipeline_stages(spark, tiny, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.schema.names == docs.schema.names
        assert 0 < after.count() <= docs.count(), name
        docs = corpus_pipeline.materialize(spark, after, "test-stage")
    assert stage(spark, docs.limit(0), odd).count() == 0
    assert corpus_pipeline.run(spark, tiny).count() > 0
