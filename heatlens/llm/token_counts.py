"""Token counts of whole texts, huge ones included.

A byte-pair encoder needs memory and time that grow faster than the text, so a
text longer than one window is encoded in overlapping windows that are spliced
where their tokens agree:

1. Token offsets of two neighbouring windows are compared in their overlap.
2. A common boundary is *stable* if the characters around it stand side by side
   in no vocabulary piece. No merge can ever cross it, whatever stands further
   away, so the whole text has a boundary there too.
3. Tokens before the boundary are taken from the left window, those after it
   from the right one. Without a stable common boundary the overlap is doubled,
   and at last the left window grows until one is found or the text ends.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F


class SplicedCounter:
    """Counts the tokens of texts of any length, without added special tokens."""

    def __init__(self, model: bytes, window: int = 8192, overlap: int = 256):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.window, self.overlap = window, overlap
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        single = [self.pieces.is_byte(i) for i in range(len(names))]
        self.n_bytes = np.array([1 if one else len(name.replace("▁", " ").encode())
                                 for name, one in zip(names, single)])
        self.joined = {pair for name, one in zip(names, single) if not one for pair in zip(name, name[1:])}

    def count(self, text: str) -> int:
        if len(text.encode()) <= self.window:
            return len(self.pieces.encode(text))
        # Pieces spell a space as "▁", so the model can't tell the two apart; offsets need one length for both.
        data = text.replace("▁", " ").encode()
        left, size = 0, self.window
        starts = self._starts(data, left, size)
        total, cut, overlap = 0, 0, self.overlap
        while starts is not None and left + size < len(data):
            right = _char_start(data, left + size - overlap)
            others = self._starts(data, right, self.window)
            if others is None:
                starts = None
                break
            at = self._splice(data, starts, others, max(cut, right))
            if at is not None:
                total += int(np.searchsorted(starts, at) - np.searchsorted(starts, cut))
                left, size, starts, cut, overlap = right, self.window, others, at, self.overlap
            elif 2 * overlap < min(size, self.window):
                overlap *= 2
            else:
                size, overlap = 2 * size, self.overlap
                starts = self._starts(data, left, size)
        if starts is None:  # the model rewrites this text, so offsets can't be told from its pieces
            return len(self.pieces.encode(text))
        return total + len(starts) - int(np.searchsorted(starts, cut))

    def _starts(self, data: bytes, start: int, size: int) -> np.ndarray | None:
        """Offset in ``data`` of each token of a window; the first token also has the space put before a text."""
        end = _char_start(data, start + size)
        ends = np.cumsum(self.n_bytes[self.pieces.encode(data[start:end].decode())]) - 1
        if ends[-1] != end - start:
            return None
        return start + np.concatenate(([0], ends[:-1]))

    def _splice(self, data: bytes, starts: np.ndarray, others: np.ndarray, after: int) -> int | None:
        """The first stable boundary after ``after`` that both windows have."""
        both = np.intersect1d(starts, others, assume_unique=False)
        for at in both[both > after].tolist():
            if data[at] & 0xC0 == 0x80:  # inside a character that is spelled in bytes
                continue
            before = data[_char_start(data, at - 1):at].decode()
            behind = data[at:at + 4].decode(errors="ignore")[:1]
            if (before.replace(" ", "▁"), behind.replace(" ", "▁")) not in self.joined:
                return at
        return None


def _char_start(data: bytes, at: int) -> int:
    """The start of the character that covers offset ``at``."""
    at = min(at, len(data))
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


@lru_cache(maxsize=2)
def _counter(model: bytes, window: int, overlap: int) -> SplicedCounter:
    return SplicedCounter(model, window, overlap)


def token_count(text: Column, model_file: str, window: int = 8192, overlap: int = 256) -> Column:
    """Tokens of each text under a SentencePiece model, as its library counts whole texts.

    Null texts have none. The model is read here and sent along, so executors
    need no copy of the file. A task holds one window of tokens at a time.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(model, window, overlap)
        return pd.Series([0 if t is None else counter.count(t) for t in texts], dtype="int64")

    return count(text)
