"""Heat formulas as Column expressions.

For the snapshots of one title in arrival (seq) order:
  raw_heat      = sum(weight * counter)
  heat_delta    = raw_heat - previous raw_heat (0 for the first snapshot)
  decay         = exp(-rate * (time - anchor_time) / period), where the
                  anchor is the time of the title's first snapshot to arrive
  total_heat    = raw_heat * decay + heat_delta
  comment_total = short_comment_count + comment_count
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatlens.functions.json_fields import HEAT_WEIGHTS

# Decay rate and period: exp(-8 * dt / 864000), with dt in seconds.
DECAY_RATE = 8
DECAY_PERIOD_SECONDS = 864000

INT32_MAX = 2 ** 31 - 1


def raw_heat(weights: dict | None = None) -> Column:
    """Weighted sum of the engagement counters, in 64-bit integers."""
    weights = weights or HEAT_WEIGHTS
    terms = [F.lit(int(w)).cast("bigint") * F.col(name).cast("bigint") for name, w in weights.items()]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def heat_delta(raw: Column, previous_raw: Column) -> Column:
    """Change against the previous snapshot; 0 when there is none."""
    return F.coalesce(raw - previous_raw, F.lit(0).cast("bigint"))


def decay(time: Column, anchor_time: Column, rate: float = DECAY_RATE,
          period: float = DECAY_PERIOD_SECONDS) -> Column:
    """Time decay from the anchor; above 1 for a snapshot older than it."""
    return F.exp(F.lit(-float(rate)) * (time - anchor_time).cast("double") / F.lit(float(period)))


def truncated_decay(decay_value: Column) -> Column:
    """Decay cut to a 32-bit integer the legacy way: floor(min(decay, 2^31-1))."""
    return F.floor(F.least(decay_value, F.lit(float(INT32_MAX)))).cast("bigint")


def total_heat(raw: Column, decay_value: Column, delta: Column) -> Column:
    return raw.cast("double") * decay_value + delta.cast("double")


def comment_total() -> Column:
    return F.col("short_comment_count").cast("bigint") + F.col("comment_count").cast("bigint")


def wrap_int32(x: Column) -> Column:
    """The signed 32-bit value congruent to the 64-bit integer ``x`` mod 2^32."""
    return (F.pmod(x + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)).cast("bigint")


def fixed6_text(x: Column) -> Column:
    """``x`` in fixed point with six decimals; null when not finite or when it
    needs more than 32 integer digits."""
    return x.try_cast("decimal(38,6)").cast("string")
