"""Periodic stretches in texts: words that repeat at a fixed distance at least twice.

Texts are cut into blocks at each power of two. A stretch with period q holds a block
that comes back q words later, for the scale that fits q. So for each block the sum of
squared differences to all places of the window behind it is found at once, as a
convolution by a number-theoretic transform: it is zero where the block comes back.
Matches of neighbouring blocks at one distance are joined, and both ends are extended.

The sums are exact modulo a prime, for random numbers in place of words. A chance zero or a
chance agreement would leave a stretch whose words don't repeat, or periods that don't divide
each other. Both are checked on the words themselves, and the texts done again with new numbers.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64(15 * 2 ** 27 + 1)
GENERATOR = 31
WORDS_AT_ONCE = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), int(PRIME))) % PRIME))
    return out[:n]


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    return _powers(pow(root, -1, int(PRIME)) if inverse else root, size // 2)[:, None]


def _below(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for x below twice the prime."""
    return np.minimum(x, x - PRIME)


def _convolved(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cyclic convolution of the columns of ``x`` and ``y``, whose length is a power of two."""
    n = size = len(x)
    both = np.concatenate((x, y), axis=1)
    while size > 1:
        pairs = both.reshape(-1, 2, size // 2, both.shape[1])
        a, b = pairs[:, 0], pairs[:, 1]
        pairs[:, 0], pairs[:, 1] = _below(a + b), (a + PRIME - b) * _roots(size, False) % PRIME
        size //= 2
    out = both[:, :x.shape[1]] * both[:, x.shape[1]:] % PRIME
    while size < n:
        size *= 2
        pairs = out.reshape(-1, 2, size // 2, out.shape[1])
        a, b = pairs[:, 0], pairs[:, 1] * _roots(size, True) % PRIME
        pairs[:, 0], pairs[:, 1] = _below(a + b), _below(a + PRIME - b)
    return out * np.uint64(pow(n, -1, int(PRIME))) % PRIME


def _returns(x: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and the distances, from ``least`` to 4 * block - 2, at which they come back."""
    found, at_once = [], max(1, WORDS_AT_ONCE // (4 * block))
    n = 4 * block - 1 - least
    for part in range(0, len(starts), at_once):
        start = starts[part:part + at_once]
        window = start + least + np.arange(4 * block)[:, None]
        turned = np.zeros((4 * block, len(start)), np.uint64)
        turned[:block] = x[start + np.arange(block)[::-1, None]]
        product = _convolved(turned, x.take(window, mode="clip"))[block - 1:block - 1 + n]
        window = window[:n]
        sums = squares[start + block] - squares[start] + squares.take(window + block, mode="clip") - squares.take(window, mode="clip")
        shift, which = np.nonzero(sums % PRIME == 2 * product % PRIME)
        found.append((start[which], shift + least))
    return tuple(np.concatenate([f[n] for f in found] or [np.empty(0, np.int64)]) for n in range(2))


def _next_equal(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far away each number comes next (far beyond the end if never), and the numbers' ranks."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    distance, ranks = np.full(len(codes), 4 * len(codes)), np.empty(len(codes), np.int64)
    distance[order[:-1][same]] = np.diff(order)[same]
    ranks[order] = np.cumsum(np.append(True, ~same)) - 1
    return distance, ranks


def _stretches(ids: np.ndarray, longest: int, rng: np.random.Generator) -> np.ndarray:
    """Rows (start, end, period) of all stretches, also for multiples of their smallest period."""
    n = len(ids)
    x = np.append(rng.integers(1, int(PRIME), ids.max() + 1, dtype=np.uint64)[ids], np.uint64(0))
    squares = np.append(np.uint64(0), np.cumsum(x * x % PRIME))
    base = int(rng.integers(2, int(PRIME)))
    powers = _powers(base, n)
    prefix = np.append(np.uint64(0), np.cumsum(x[:n] * powers % PRIME))

    next_pair, pairs = _next_equal(ids * n + np.append(ids[1:], 0))
    next_four, _ = _next_equal(pairs * n + np.append(pairs[2:], [0, 0])[:n])

    def equal(at: np.ndarray, length: int, distance: np.ndarray) -> np.ndarray:
        def digest(start: np.ndarray) -> np.ndarray:
            return (prefix.take(start + length, mode="clip") - prefix.take(start, mode="clip")) % PRIME
        return digest(at) * powers[distance] % PRIME == digest(at + distance)

    out, block = [np.empty((0, 3), np.int64)], 2
    while block == 2 or 2 * block - 1 <= longest // 2:
        least = 1 if block == 2 else 2 * block - 1
        whole = n // block * block
        # A block can only come back if all pairs, or groups of four, of its words do.
        soon, group = (next_pair, 2) if block == 2 else (next_four, 4)
        soon = soon[:whole].reshape(-1, block)[:, :block - group + 1].max(axis=1) < 4 * block - 1
        starts = np.flatnonzero(soon) * block
        start, distance = _returns(x, squares, starts, block, least)
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(distance) != 0) | (np.diff(start) != block)
        last = np.append(first[1:], True)[:len(start)]
        left, right, distance = start[first], start[last] + block, distance[first]
        step = block // 2
        while step:  # the blocks on both sides differ, so each end moves by less than a block
            right = right + step * equal(right, step, distance)
            left = left - step * ((left >= step) & equal(left - step, step, distance))
            step //= 2
        found = np.stack((left, right + distance, distance), axis=1)
        out.append(found[right - left >= distance])
        block *= 2
    return np.concatenate(out)


def periodic_runs(ids: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """Rows (start, end, period) of all maximal runs in ``ids``, by start and period.

    A run has its smallest period q and at least max(min_length, 2 * q) words.
    ``longest`` bounds the length of a run.
    """
    for seed in range(100):
        runs = _stretches(ids, longest, np.random.default_rng(seed))
        runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        first = np.ones(len(runs), bool)
        first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
        smallest = runs[first]
        divides = (runs[:, 2] % smallest[np.cumsum(first) - 1, 2] == 0).all() if len(runs) else True
        if divides and all(np.array_equal(ids[a:b - q], ids[a + q:b]) for a, b, q in smallest.tolist()):
            return smallest[np.lexsort((smallest[:, 2], smallest[:, 0]))]
    raise RuntimeError("no random numbers told the words apart")


def _collapse(texts: list[list[bytes]], min_length: int) -> list[tuple]:
    """Starts, lengths and periods of each text's runs, and the text without their repeats."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    ids = np.empty(ends[-1], np.int64)
    separators = np.zeros(len(ids), bool)
    separators[ends - 1] = True
    ids[~separators] = pd.factorize(np.array([w for words in texts for w in words] + [None], object)[:-1])[0]
    ids[separators] = len(ids) + np.arange(len(texts))  # equal to nothing, so no run leaves its text
    ids = np.unique(ids, return_inverse=True)[1]
    runs = periodic_runs(ids, max(map(len, texts)), min_length)
    drop = np.zeros(len(ids) + 1, np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 1], -1)
    keep = np.cumsum(drop) == 0
    edges = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    out = []
    for i, words in enumerate(texts):
        begin, own = ends[i] - len(words) - 1, runs[edges[i]:edges[i + 1]]
        if len(own):
            words = [w for w, kept in zip(words, keep[begin:].tolist()) if kept]
        out.append((own[:, 0] - begin, own[:, 1] - own[:, 0], own[:, 2], b" ".join(words).decode()))
    return out


def collapse_repeats(docs: DataFrame, text_col: str = "text", min_length: int = 12) -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) by start and period, and the text ``collapsed``.

    Words are split at ASCII white space and numbered from 0. A run is a stretch of at
    least ``min_length`` words, and two periods, that can't be extended; the period is the smallest one.
    ``collapsed`` has the words outside of runs and each run's first period, one space
    apart. Null, empty and blank texts have no runs and an empty ``collapsed``. Input columns
    named ``runs`` or ``collapsed`` are replaced. Rows don't affect each other.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        out, some, n = [], [], 0
        for text in texts:
            some.append((text or b"").split())
            n += len(some[-1])
            if n >= WORDS_AT_ONCE:
                out += _collapse(some, min_length)
                some, n = [], 0
        out += _collapse(some, min_length) if some else []
        return pd.DataFrame(out, columns=["starts", "lengths", "periods", "collapsed"])

    found: Column = F.col("_found")
    runs = F.transform(found["starts"], lambda start, i: F.struct(
        start.alias("start"), F.get(found["lengths"], i).alias("length"), F.get(found["periods"], i).alias("period")))
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*others, collapse(F.col(text_col).cast("binary")).alias("_found")).select(
        *others, runs.alias("runs"), found["collapsed"].alias("collapsed"))
