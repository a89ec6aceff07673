"""Toxicity scores from a sparse linear model over hashed word pairs.

Features are words, neighbouring pairs and pairs with one or two words between them
(skip-grams), hashed to a fixed number of coordinates. FTRL-proximal descent (McMahan
et al., 2013) gives every coordinate its own learning rate, and its L1 term leaves
coordinates without evidence at exactly zero. What remains is small enough to send to
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24
GAPS = (1, 2, 3)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words without case and outer punctuation, kept for words seen before."""

    def __missing__(self, word: str) -> int:
        plain = word.lower().strip(".,;:!?\"'()[]{}<>*#$%&|«»¿¡…-")
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(plain)
        return found


HASHES = WordHashes()


def text_features(text: str | None) -> np.ndarray:
    """Coordinates of a whole text's features, repeats included."""
    tokens = (text or "").split()
    words = np.fromiter(map(HASHES.__getitem__, tokens), np.uint64, len(tokens))
    found = [words * MIX] + [(words[:-gap] * np.uint64(2 * gap + 1) ^ (words[gap:] >> np.uint64(7))) * MIX for gap in GAPS]
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by coordinate, and the score's offset."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


@lru_cache(maxsize=1)
def _dense(coordinates: bytes, weights: bytes) -> np.ndarray:
    out = np.zeros(1 << BITS, np.float32)
    out[np.frombuffer(coordinates, np.int64)] = np.frombuffer(weights, np.float32)
    return out


def ftrl(examples: list[np.ndarray], labels: list[int], passes: int = 6, rate: float = 1.0, beta: float = 1.0,
         l1: float = 4.0, min_examples: int = 3) -> ToxicityModel:
    """Weights after ``passes`` over the examples, each an array of distinct coordinates.

    Coordinates of fewer than ``min_examples`` examples tell one text apart, not its
    kind, and are left out.
    """
    seen = np.zeros(1 << BITS, np.int32)
    for features in examples:
        seen[features] += 1
    # The last place is the offset, which every example has and which isn't shrunk.
    z, n = np.zeros((1 << BITS) + 1, np.float32), np.zeros((1 << BITS) + 1, np.float32)
    common = [np.append(features[seen[features] >= min_examples], 1 << BITS) for features in examples]

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        shrunk[-1] = z[-1]
        return -shrunk * rate / (beta + np.sqrt(n[at]))

    for _ in range(passes):
        for features, label in zip(common, labels):
            w = weights(features)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[features])
            n[features] += g * g
            z[features] += g - (np.sqrt(n[features]) - root) / rate * w
    w = weights(slice(None))
    at = np.flatnonzero(w[:-1])
    return ToxicityModel(at, w[at].astype(np.float32), float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   label_col: str = "toxic", sample: int = 20_000) -> ToxicityModel:
    """A model of the labelled documents, from those ``sample`` rows of ``labels`` whose ids have the smallest hashes.

    The descent takes one example after the other, so it runs in one task; ``sample``
    bounds its work and memory. Null labels and ids are left out. Without any label
    the model scores every text 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"), F.xxhash64(id_col).alias("_order"))
    known = known.orderBy("_order", "_id", "_label").limit(sample)
    rows = docs.join(F.broadcast(known), docs[id_col] == known["_id"]).select(F.col(text_col).alias("text"), "_label", "_order")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples, marks = [], []
        for batch in batches:
            for text, label in zip(batch["text"], batch["_label"]):
                examples.append(np.unique(text_features(text)).astype(np.int32))
                marks.append(label)
        model = ftrl(examples, marks)
        yield pd.DataFrame({"at": [*model.coordinates, 1 << BITS], "weight": [*model.weights.astype(float), model.bias]})

    found = rows.repartition(1).sortWithinPartitions("_order", "text").mapInPandas(learn, "at long, weight double").toPandas()
    own = found["at"] < 1 << BITS
    return ToxicityModel(found["at"][own].to_numpy(np.int64), found["weight"][own].to_numpy(np.float32), float(found["weight"][~own].sum()))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; 1 is toxic. Null and empty texts get the model's offset alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights = _dense(model.coordinates.tobytes(), model.weights.tobytes())
        sums = []
        for text in texts:
            at = text_features(text)
            sums.append(weights[np.unique(at[weights[at] != 0])].sum(dtype=float))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -35, 35))))

    return score(text)
