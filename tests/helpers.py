"""Small input builders for tests."""

import datetime as dt
import json

from heatlens.sources.tables import MESSAGE_SCHEMA

BASE = 1704067200
COUNTER_NAMES = ("awaiting", "watching", "seen", "short_comment_count", "comment_count",
                 "comment_reply_count", "comment_usefulness_count", "comment_share_count",
                 "comment_collect_count")


def snapshot(i, t, counters, title="T", score="8.50"):
    d = {"id": i, "time": BASE + t, "title": title, "score": score}
    d.update(dict(zip(COUNTER_NAMES, counters)))
    return json.dumps(d, ensure_ascii=False)


def messages_df(spark, rows):
    """rows: (seq, value, arrival hour offset) -> full message table rows."""
    out = []
    for seq, value, hour in rows:
        ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=seq % 50)
        out.append((seq, "title-stats", 0, seq, None, value, ts))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


# A worked scenario of eight made-up snapshot messages: (batch, seq, id, t, counters).
SCENARIO = [
    (0, 1, "A", 0, (10, 5, 2, 3, 1, 4, 6, 2, 1)),
    (0, 2, "B", 60, (1, 1, 1, 1, 1, 1, 1, 1, 1)),
    (1, 3, "A", 3600, (12, 6, 3, 4, 2, 4, 7, 2, 1)),
    (1, 4, "B", 60, (2, 1, 1, 1, 1, 1, 1, 1, 1)),
    (2, 5, "A", 108000, (8, 4, 3, 4, 2, 4, 7, 2, 1)),
    (2, 6, "A", 216000, (20, 4, 3, 4, 2, 4, 7, 2, 1)),
    (2, 7, "C", 216000, (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    (3, 8, "B", -107940, (1, 1, 1, 1, 1, 1, 1, 1, 1)),
]


def scenario_df(spark):
    return messages_df(spark, [(seq, snapshot(i, t, c), batch) for batch, seq, i, t, c in SCENARIO])
