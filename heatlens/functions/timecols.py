"""Time bucketing that does not depend on the session time zone.

Batches, days and windows are UTC periods of an instant, so they are built
from epoch arithmetic rather than from session-local calendar functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding the instant ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of the instant ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_text(ts: Column) -> Column:
    """``ts`` written as UTC wall-clock text, ``yyyy-MM-dd HH:mm:ss``.

    Two instants never share a text where the session's clocks go back.
    """
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    parts = [F.lpad(F.floor(second / size % base).cast("string"), 2, "0") for size, base in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(utc_day(ts).cast("string"), F.lit(" "), F.concat_ws(":", *parts))
