"""k-means over integer vectors, with exact distances, ties and means.

The points that are as near to one centroid as to another form a plane. For each pair
of centroids its integer normal and threshold are computed once, and the sign of one
scalar product tells which of the two is nearer to a vector. So k - 1 such tests knock out
all centroids but the nearest, and only its distance is computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.session import materialize

ROWS_AT_ONCE = 2048


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``normals[b, a]`` and ``limits[b, a]``: a vector is nearer to b than to a if its product with the normal is above the limit."""
    square = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[:, None] - centroids[None, :]), square[:, None] - square[None, :]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of equals, and its squared distance."""
    normals, limits = bisectors(centroids)
    best = np.zeros(len(vectors), np.int64)
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        some, winner = vectors[start:start + ROWS_AT_ONCE], best[start:start + ROWS_AT_ONCE]
        for rival in range(1, len(centroids)):
            side = np.einsum("ij,ij->i", some, normals[rival][winner]) - limits[rival][winner]
            winner[side > 0] = rival
    return best, ((vectors - centroids[best]) ** 2).sum(axis=1)


def _assigned(vector: Column, centroids: np.ndarray) -> Column:
    @F.pandas_udf("cluster int, distance long")
    def assign(vectors: pd.Series) -> pd.DataFrame:
        best, distance = nearest(np.stack(vectors.to_numpy()).astype(np.int64), centroids) if len(vectors) else ([], [])
        return pd.DataFrame({"cluster": best, "distance": distance})

    return assign(vector)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) of each component. Vectors of another length, or with a null or non-finite component, are left out."""
    doubles = F.col(vector_col).cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) == dimensions) & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector"))


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, id_col: str = "vec_id", vector_col: str = "embedding",
                    dimensions: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """The vectors with ``cluster`` and squared ``distance``, and the clusters with ``centroid``, ``size`` and ``inertia``.

    Starts from the ``k`` vectors whose ids have the smallest SHA-256 with ``seed``; with
    fewer vectors there are fewer clusters. Each round assigns all vectors and moves
    every centroid that has any to the floor of their mean. Sums are 64-bit integers, and a larger
    one is an error. Repeated rows count each. Rows with a null id take part,
    but start no cluster while others can. An empty table gives two empty results.
    """
    spark = vectors.sparkSession
    rows = materialize(spark, integer_vectors(vectors, id_col, vector_col, dimensions, scale), "vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), dimensions)
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds if len(first) else 0):
        means = rows.select("vector", _assigned(F.col("vector"), centroids)["cluster"].alias("cluster")).groupBy(
            "cluster").agg(F.count("*").alias("n"), *sums).collect()  # one row a cluster
        for row in means:
            centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
    found = rows.select("id", _assigned(F.col("vector"), centroids).alias("to")).select(
        F.col("id").alias(id_col), "to.cluster", "to.distance")
    found = materialize(spark, found, "clusters")
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    totals = found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    return found, places.join(totals, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia"))
