"""Input columns named like those that the operators add or use on the way."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatlens.llm import line_dedup, url_rules

NAMES = ("_id", "_key", "_drop", "_settled", "row", "id", "key", "text_key", "copies", "n_removed_lines", "n_words", "kept", "size", "bin",
         "fingerprint", "n", "words", "codes", "at", "seed", "drop", "found")


@pytest.fixture(scope="module")
def marked(spark):
    """Documents of which most pass every stage; each carries its id in all extra columns."""
    own = ["the {0} of a river{0} and the stone{1} is near to that house{2} in a town{0}".format(i, i * 7, i * 3) for i in range(400)]
    rows = [(i, ". ".join(own[i * 8:i * 8 + 8]) + "\nAll rights reserved by us.\n" + own[i], "en", f"s{i % 7}", 1) for i in range(45)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return docs.withColumns({name: F.col("doc_id") + 1000 for name in NAMES})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_them(spark, tiny, marked, name, stage):
    after = stage(spark, marked, tiny)
    assert set(after.columns) == set(marked.columns)
    rows = corpus_pipeline.materialize(spark, after, "t-columns").collect()
    assert len(rows) >= 20
    assert all(r[c] == r.doc_id + 1000 for r in rows for c in NAMES if c != "copies" or name != "source mix")
    assert stage(spark, marked.limit(0), tiny).count() == 0


def test_lines_can_be_removed_twice(spark, marked):
    once = line_dedup.remove_widespread_lines(marked)
    twice = corpus_pipeline.materialize(spark, line_dedup.remove_widespread_lines(once), "t-twice")
    assert once.agg(F.sum("n_removed_lines")).first()[0] > 30
    assert sorted(r.text for r in twice.collect()) == sorted(r.text for r in once.collect())


def test_a_repeated_url_is_spread(spark):
    pages = spark.createDataFrame([(i, "http://hot.example.org/es/1") for i in range(4000)], "page_id long, url string").repartition(4)
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    found = url_rules.match_rules(pages, rules, ranges=8).groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(found) >= 4 and max(r["count"] for r in found) < 2500
    assert url_rules.match_rules(pages.limit(0), rules, ranges=8).count() == 0
