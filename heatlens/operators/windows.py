"""Time windows over arrivals: sliding windows, activity sessions and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.operators.sequence import DEFAULT_ROWS_PER_SPLIT, SPLIT, hot_keys, key_splits, sequence_columns

WINDOW_LENGTH = "3 hours"
WINDOW_SLIDE = "1 hour"


def sliding(df: DataFrame, ts_col: str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Each row once per sliding window holding it (window_start <= ts < window_end).

    Windows start on multiples of ``slide`` since the epoch, so hour slides
    fall on UTC hour boundaries.
    """
    w = F.window(F.col(ts_col), length, slide)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), "*")


def tumbling(df: DataFrame, ts_col: str, length: str = "60 minutes") -> DataFrame:
    """Each row with the start of its tumbling period (UTC-aligned), e.g.
    the hourly batch of the streaming job or a 10-second check interval."""
    return df.withColumn("period_start", F.window(F.col(ts_col), length).start)


def window_rows(valid_distinct: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    return sliding(valid_distinct, "arrival_ts", length, slide).select(
        "window_start", "window_end", "seq", "id", "time")


def _seconds(duration: str) -> int | None:
    """Seconds in a duration like '3 hours' or '90 minutes'; None otherwise."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    parts = duration.split()
    if len(parts) != 2 or not parts[0].isdigit():
        return None
    unit = parts[1].rstrip("s")
    return int(parts[0]) * units[unit] if unit in units else None


def windowed_agg(df: DataFrame, ts_col: str, keys: list[str], specs: list[tuple[str, str, str | None]],
                 length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Aggregate per sliding window (and ``keys``).

    ``specs`` lists (output, kind, column) with kind ``count`` (rows; column
    None), ``sum`` or ``max``.

    On a table whose window length is a whole number of slides, rows are
    first aggregated per pane (one slide of time), map-side, and each pane's
    partial result is then added to the windows that cover it.  Every row is
    aggregated once instead of once per window holding it.

    On a stream the grouping is on the window of the event-time column
    itself, so with a watermark on ``ts_col`` the aggregation runs in
    append mode and its state is dropped once the watermark passes a
    window's end.
    """
    length_s, slide_s = _seconds(length), _seconds(slide)
    if df.isStreaming or not length_s or not slide_s or length_s % slide_s:
        aggs = [(F.count(F.lit(1)) if kind == "count" else getattr(F, kind)(col)).alias(out)
                for out, kind, col in specs]
        g = df.groupBy(F.window(F.col(ts_col), length, slide).alias("_w"), *keys).agg(*aggs)
        rest = [c for c in g.columns if c != "_w"]
        return g.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)

    slide_us = slide_s * 1_000_000
    panes_per_window = length_s // slide_s
    pane = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(slide_us)).cast("bigint")
    pane_aggs = [(F.count(F.lit(1)) if kind == "count" else getattr(F, kind)(col)).alias(out)
                 for out, kind, col in specs]
    panes = df.groupBy(pane.alias("_pane"), *keys).agg(*pane_aggs)
    starts = F.sequence(F.col("_pane") - F.lit(panes_per_window - 1), F.col("_pane"))
    spread_out = panes.select("*", F.explode(starts).alias("_start"))
    combine = [(F.max(out) if kind == "max" else F.sum(out)).alias(out) for out, kind, _ in specs]
    g = spread_out.groupBy("_start", *keys).agg(*combine)
    start_us = F.col("_start") * F.lit(slide_us)
    return g.select(F.timestamp_micros(start_us).alias("window_start"),
                    F.timestamp_micros(start_us + F.lit(length_s * 1_000_000)).alias("window_end"),
                    *keys, *[out for out, _, _ in specs])


def window_counts(per_seq: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window: distinct messages and how many are valid.  ``per_seq`` has
    one row per distinct seq with arrival_ts and a boolean ``is_valid``."""
    x = per_seq.withColumn("_valid", F.col("is_valid").cast("bigint"))
    return windowed_agg(x, "arrival_ts", [], [("messages", "count", None), ("valid", "sum", "_valid")],
                        length, slide)


def window_heat_sum(valid_distinct: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    return windowed_agg(valid_distinct, "arrival_ts", [],
                        [("raw_heat_sum", "sum", "raw_heat"), ("max_raw_heat", "max", "raw_heat")], length, slide)


def window_heat_by_title(scored: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window and id: the sum of heat deltas (scored over the whole
    input, not per window) and the message count."""
    return windowed_agg(scored, "arrival_ts", ["id"],
                        [("heat_gain", "sum", "heat_delta"), ("messages", "count", None)], length, slide)


def window_value_counts(df: DataFrame, ts_col: str, value_col: str, out: str = "n",
                        length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window and exact value (null is a value): row count."""
    return windowed_agg(df, ts_col, [value_col], [(out, "count", None)], length, slide)


def activity_sessions(valid: DataFrame, gap_seconds: int = 1800,
                      rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Session windows of each id's arrivals: a session grows while the next
    arrival is less than ``gap_seconds`` after the previous one; it ends at
    its last arrival plus the gap.  ``valid`` holds distinct rows.

    Spark's ``session_window`` does the work.  A hot id is first cut into
    ranges of arrival time, sessionized per range, and its range sessions
    are then merged with a second ``session_window`` in which each session
    is one event at its start whose gap is its length, so sessions that
    overlap (the next range's first arrival less than a gap after this
    range's last) join up.  That second pass sees sessions, not messages.
    """
    x = valid.select("id", "seq", "arrival_ts", F.unix_micros("arrival_ts").alias("_us"))
    hot = hot_keys(x, "id", "_us", rows_per_split)
    x = key_splits(x, "id", "_us", rows_per_split, hot)
    # Spark joins an arrival exactly one gap after the previous one; a gap
    # one microsecond short makes "less than the gap" exact at timestamp
    # precision, and the microsecond is added back to each session's end.
    gap = f"{int(gap_seconds) * 1_000_000 - 1} microseconds"
    one_us = F.expr("INTERVAL 1 MICROSECOND")
    per_range = (x.groupBy("id", SPLIT, F.session_window("arrival_ts", gap).alias("_w"))
                 .agg(F.count(F.lit(1)).alias("messages"))
                 .select("id", F.col("_w.start").alias("session_start"),
                         (F.col("_w.end") + one_us).alias("session_end"), "messages"))
    if not hot:
        return per_range
    length_us = F.unix_micros("session_end") - F.unix_micros("session_start") - F.lit(1)
    dynamic_gap = F.concat(length_us.cast("string"), F.lit(" microseconds"))
    merged = (per_range.groupBy("id", F.session_window("session_start", dynamic_gap).alias("_w"))
              .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                   F.sum("messages").alias("messages")))
    return merged.select("id", "session_start", "session_end", "messages")


def snapshot_gaps(valid: DataFrame, min_gap_seconds: int = 21600,
                  rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Consecutive distinct snapshot times of an id more than
    ``min_gap_seconds`` apart."""
    times = valid.select("id", "time").distinct()
    s = sequence_columns(times, "id", ["time"], previous=["time"], rows_per_split=rows_per_split)
    gap = F.col("time") - F.col("prev_time")
    return (s.filter(gap > min_gap_seconds)
            .select("id", F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                    gap.alias("gap_seconds")))
