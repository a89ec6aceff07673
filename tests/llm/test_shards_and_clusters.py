"""Shards and clusters against brute force."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from heatlens.llm import clusters, shards


def test_shards_are_gapless_and_nearly_equal(docs, rows):
    found = shards.assign_shards(docs, 4).collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in found))) == sorted(map(repr, rows))
    slots, sizes = {}, {}
    for r in found:
        assert r.size == len((r.text or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert set(slots) == set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(r.size for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= longest
    assert sorted(map(repr, shards.assign_shards(docs.repartition(3), 4).collect())) == sorted(map(repr, found))


def test_a_text_with_most_of_the_rows_is_spread_and_others_stay_together(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i // 6}", i, i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string, shard long, text_hash long").repartition(6)
    found = shards.assign_shards(docs, 8).collect()
    sizes = {s: sum(r.size for r in found if r.shard == s) for s in range(8)}
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    where = {}
    for r in found:
        where.setdefault(r.text, set()).add(r.shard)
    assert len(where.pop("the same text")) == 8
    assert all(len(s) == 1 for s in where.values())
    assert all(r.text_hash == r.id for r in found)  # an input column of a name used on the way


def test_shards_of_equal_rows_and_of_no_rows(spark, docs):
    same = spark.createDataFrame([(1, "a")] * 50, "id long, text string")
    assert sorted((r.slot for r in shards.assign_shards(same, 3).collect())) == list(range(50))
    assert shards.assign_shards(docs.limit(0), 3).count() == 0


def test_written_shards_hold_the_rows_in_order(spark, docs, tmp_path):
    shards.write_shards(docs, f"{tmp_path}/out", 3)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == docs.count()
    for part in back.withColumn("file", F.input_file_name()).groupBy("file").agg(F.collect_list("slot").alias("s")).collect():
        assert part.s == sorted(part.s)


def plain_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [vectors[i] for i in vectors if found[i][1] == n]
            if own:
                centroids[n] = [math.floor(sum(x) / len(own)) for x in zip(*own)]
    return assign(), centroids


def test_clusters_equal_those_of_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=4), 1)], i) for i in range(300)]  # with many ties
    odd = [(900, None, 0), (901, [1.0], 0), (902, [1.0, None, 1.0, 1.0], 0), (903, [float("nan")] * 4, 0), (904, [float("inf")] * 4, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(4)
    found, groups = clusters.cluster_vectors(table, k=7, rounds=3, dimensions=4, scale=16)
    vectors = {i: [math.floor(16 * x) for x in np.array(v, np.float32).tolist()] for i, v, _ in rows}
    wanted, centroids = plain_clusters(vectors, 7, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == wanted
    for g in groups.collect():
        own = [d for d, n in wanted.values() if n == g.cluster]
        assert (g.centroid, g.size, g.inertia) == (centroids[g.cluster], len(own), sum(own))


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.1, 0.2])], "vec_id long, embedding array<double>")
    found, groups = clusters.cluster_vectors(table, k=5, rounds=2, dimensions=2)
    assert (found.count(), groups.count()) == (3, 3)
    found, groups = clusters.cluster_vectors(table.limit(0), k=5, rounds=2, dimensions=2)
    assert (found.count(), groups.count()) == (0, 0)
