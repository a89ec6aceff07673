"""Language of texts by Bloom filters that hold a bit for each language.

A filter position holds one bit per language, so the positions of an n-gram, taken
together, name all languages that have it. Each text's n-grams are counted by language
and corrected for the filter's false positives; the language with most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
PROBES = 2
BITS = 21
BUCKETS = 64
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower case if it is a letter, else a space."""
    out = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            out[c] = ord(low) if len(low := s.lower()) == 1 else c
    return out


def text_grams(text: str | None) -> np.ndarray:
    """Each run of four letters or spaces as one number; all else counts as a space. Empty without a letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points]
    if not (letters != 32).any():
        return np.empty(0, np.uint64)
    c = np.concatenate(([32], letters, [32] * (GRAM - 1))).astype(np.uint64)
    n = len(c) - GRAM + 1
    grams = c[:n]
    for i in range(1, GRAM):
        grams = grams * np.uint64(0x10FFFF + 2) + c[i:i + n] if i < 3 else grams * np.uint64(31) ^ c[i:i + n] * FACTORS[1]
    return grams


@dataclass(frozen=True)
class LanguageModel:
    """``slices``: for every eight languages a filter with one bit for each. ``false_rate``: by language."""

    languages: list[str]
    slices: list[np.ndarray]
    false_rate: np.ndarray

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """Share of the n-grams that each language has, without the expected false positives."""
        at = [((grams * f) >> np.uint64(64 - BITS)).astype(np.int64) for f in FACTORS[:PROBES]]
        hits = []
        for bits in self.slices:
            masks = bits[at[0]]
            for a in at[1:]:
                masks &= bits[a]
            hits.append(np.bincount(masks, minlength=256) @ _BITS_OF)
        share = np.concatenate(hits)[:len(self.languages)] / len(grams)
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1)


_BITS_OF = (np.arange(256)[:, None] >> np.arange(8)) & 1


def build_filters(found: dict[str, np.ndarray]) -> LanguageModel:
    languages = sorted(found)
    slices = [np.zeros(1 << BITS, np.uint8) for _ in range(0, len(languages), 8)]
    for n, language in enumerate(languages):
        for f in FACTORS[:PROBES]:
            slices[n // 8][((found[language] * f) >> np.uint64(64 - BITS)).astype(np.int64)] |= np.uint8(1 << n % 8)
    filled = [(slices[n // 8] >> np.uint8(n % 8) & 1).mean() for n in range(len(languages))]
    return LanguageModel(languages, slices, np.array(filled) ** PROBES)


def train_languages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", lang_col: str = "lang",
                    sample: int = 4000, min_share: float = 2e-5) -> LanguageModel:
    """Filters of the n-grams that make up at least ``min_share`` of a language's n-grams.

    They come from ``sample`` documents of each language, those whose ids have the
    smallest hashes. A language has at most 1 / ``min_share`` such n-grams, which bounds
    what the driver gets. Rows without a language or text are left out.
    """
    # Ranked in buckets first, so that no task sorts all documents of a language.
    in_bucket = Window.partitionBy("_lang", F.pmod(F.xxhash64("_order"), F.lit(BUCKETS))).orderBy("_order", "_id")
    first = Window.partitionBy("_lang").orderBy("_order", "_id")
    chosen = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.xxhash64(id_col).alias("_order")).distinct()
    for window in (in_bucket, first):
        chosen = chosen.withColumn("_place", F.row_number().over(window)).where(F.col("_place") <= sample)
    rows = docs.join(F.broadcast(chosen), (docs[id_col] == chosen["_id"]) & (docs[lang_col] == chosen["_lang"])).select(
        F.col("_lang").alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([text_grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    common = counts.withColumn("share", share).where(F.col("share") >= min_share).select("lang", "gram").toPandas()
    return build_filters({lang: g.to_numpy(np.int64).view(np.uint64) for lang, g in common.groupby("lang")["gram"]})


def language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` of each whole text; ``und`` and 0 for null texts and those without a letter.

    The score is the winner's part in the corrected counts of all languages. Of equal
    ones the first in the order of names wins.
    """

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            grams = text_grams(text)
            if not len(grams) or not model.languages:
                found.append(("und", 0.0))
                continue
            shares = model.shares(grams)
            best = int(shares.argmax())
            found.append((model.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0))
        return pd.DataFrame(found, columns=["lang", "score"])

    return of(text)
