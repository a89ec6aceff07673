"""Dropping re-sent messages from a stream within a time horizon.

A record is dropped when an earlier record (smaller seq) has the same
msg_key and the same value text (two nulls equal) and arrived at most
``horizon`` before it; the earlier record may itself have been dropped.

Each message therefore covers the horizon after its arrival, and a copy is
re-sent when it falls into covered time.  Covered spans that touch are merged,
so a message repeated without end keeps one span.  Messages are dealt over a
fixed number of hash buckets, and each bucket's state holds its spans.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = T.StructType([
    T.StructField("newest_us", T.LongType()),
    T.StructField("messages", T.ArrayType(T.StringType())),
    T.StructField("starts_us", T.ArrayType(T.LongType())),
    T.StructField("ends_us", T.ArrayType(T.LongType())),
])
OUTPUT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType())])


def message_digest(key: Column, value: Column) -> Column:
    """SHA-256 of key and text; the lengths tell null from empty and where the key ends."""
    parts = [F.concat_ws(":", F.coalesce(F.length(c).cast("string"), F.lit("null")), c) for c in (key, value)]
    return F.sha2(F.concat(*parts), 256)


class CoveredTime:
    """Disjoint spans of time, in order, each the union of horizons that touch."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Cover ``start`` to ``end``; true if ``start`` was covered before."""
        at = bisect_right(self.starts, start) - 1
        covered = at >= 0 and start <= self.ends[at]
        if covered:
            self.ends[at] = max(self.ends[at], end)
        else:
            at += 1
            self.starts.insert(at, start)
            self.ends.insert(at, end)
        while at + 1 < len(self.starts) and self.starts[at + 1] <= self.ends[at]:
            self.ends[at] = max(self.ends[at], self.ends.pop(at + 1))
            del self.starts[at + 1]
        return covered


def _dedup(horizon_us: int, tolerance_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq")
        newest, covered = int(rows["arrival_us"].max()), {}
        if state.exists:
            before, *spans = state.get
            newest = max(newest, before)
            for message, start, end in zip(*spans):
                covered.setdefault(message, CoveredTime()).add(start, end)
        keep = np.array([not covered.setdefault(message, CoveredTime()).add(us, us + horizon_us)
                         for message, us in zip(rows["digest"], rows["arrival_us"].tolist())])
        held = [(message, start, end) for message, time in covered.items()
                for start, end in zip(time.starts, time.ends) if end >= newest - tolerance_us]
        state.update((newest, *map(list, zip(*held))))
        yield rows.loc[keep, ["seq", "arrival_ts"]]
    return step


def drop_resent(messages: DataFrame, horizon_seconds: int = 3600, late_seconds: int = 3600, buckets: int = 1024) -> DataFrame:
    """Streaming messages with re-sent records removed.

    No record is lost for being late.  One that arrives more than
    ``late_seconds`` behind its bucket's newest arrival may find the time it
    repeats forgotten, and is then kept.  ``buckets`` bounds what one call
    holds, and has to stay the same over a checkpoint's life.
    """
    x = messages.select("seq", message_digest(F.col("msg_key"), F.col("value")).alias("digest"), "arrival_ts",
                        F.unix_micros("arrival_ts").alias("arrival_us"))
    x = x.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    return x.groupBy("bucket").applyInPandasWithState(
        _dedup(horizon_seconds * 1_000_000, late_seconds * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


# The state functions run in Python workers; shipping them by value means
# executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
