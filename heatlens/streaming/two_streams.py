"""Snapshot messages and user tags as two streams that meet per title.

Both streams have a clock, the arrival of a message and the moment of a tag, and Spark's
watermark follows the slower one. What a title waits for is kept in keyed state until
the watermark says that nothing more can come: an hour's activity until the hour closes,
a tag until all messages before it are in.
"""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatlens.operators import snapshots as S

HOUR = 3600
PARTS = 4  # a title's hour is gathered in this many buckets, so that a busy title is no single task
BUCKETS = 256  # states that titles are dealt over: a micro-batch costs a call for each, however many titles it touches
FAR_FUTURE = "2900-01-01 00:00:00+00:00"


def end_of_stream(table: DataFrame, clock: str) -> DataFrame:
    """A row without content whose clock is far ahead, which closes all that is open.

    The streams leave it out by its clock. Spark would apply a condition on other columns before
    it takes the watermark.
    """
    row = [F.lit(FAR_FUTURE if f.name == clock else None).cast(f.dataType).alias(f.name) for f in table.schema]
    return table.sparkSession.range(1).select(*row)


def _valid(messages: DataFrame, disorder: str) -> DataFrame:
    rows = messages.select("seq", "value", "arrival_ts").withWatermark("arrival_ts", disorder)
    return S.valid_rows(rows, extra=("arrival_ts",))


# Rows of the hours that are still open, by column.
OPEN = {"closes": "int64", "id": "object", "is_tag": "bool", "seq": "int64", "time": "int64", "raw_heat": "int64", "user_id": "Int64"}
HOUR_STATE = ("closes array<long>, id array<string>, is_tag array<boolean>, seq array<long>, time array<long>, "
              "raw_heat array<long>, user_id array<long>")
HOUR_ROWS = "closes long, id string, time long, seq long, raw_heat long, messages long, tags long, taggers long"


def _gather_hours(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Collects the hours of one bucket, and gives out those that have closed. Late messages pass through."""
    held = pd.DataFrame(dict(zip(OPEN, state.getOption or [[]] * len(OPEN)))).astype(OPEN)
    rows = pd.concat([held, *(frame[list(OPEN)].astype(OPEN) for frame in (() if state.hasTimedOut else frames))], ignore_index=True)
    late = rows["closes"] == 0
    if late.any():
        yield rows[late].assign(messages=1, tags=0, taggers=0)[_names(HOUR_ROWS)]
    closed = ~late & (rows["closes"] < state.getCurrentWatermarkMs())
    if closed.any():
        done, title = rows[closed], ["closes", "id"]
        messages = done[~done["is_tag"]].sort_values(["time", "seq"])
        last = messages.drop_duplicates(title, keep="last").set_index(title)[["time", "seq", "raw_heat"]].astype("Int64")
        tags = done[done["is_tag"]].groupby(title)["user_id"]
        counts = pd.concat([messages.groupby(title)["seq"].nunique().rename("messages"), tags.size().rename("tags"),
                            tags.nunique().rename("taggers")], axis=1).fillna(0).astype("int64")
        yield counts.join(last).reset_index()[_names(HOUR_ROWS)]
    rows = rows[~late & ~closed]
    if rows.empty:
        state.remove() if state.exists else None
        return
    state.update(tuple(rows[name].tolist() for name in OPEN))
    state.setTimeoutTimestamp(int(rows["closes"].min()))


def closed_hours(messages: DataFrame, tags: DataFrame, grace_seconds: int = HOUR, disorder: str = "0 seconds") -> DataFrame:
    """Parts of each title's hour once it has closed, and late messages with ``closes`` 0.

    A message belongs to the hour of its own time, a tag to the hour it was made in. An hour
    closes ``grace_seconds`` after its end, by the clock of arrivals. Records of a
    stream may arrive out of order by up to ``disorder``; the part of an hour that is
    further behind is lost. Sum the parts in each micro-batch: all of an hour close in the same one.
    """
    def closes(seconds):
        return (F.floor(seconds / HOUR) * HOUR + HOUR + grace_seconds) * 1000

    def bucket(title, row):
        return F.pmod(F.xxhash64(title, F.pmod(F.xxhash64(row), F.lit(PARTS))), F.lit(BUCKETS)).alias("bucket")

    valid = _valid(messages, disorder).withColumn("closes", closes(F.col("time")))
    on_time = F.unix_millis("arrival_ts") < F.col("closes")
    snapshots = valid.select(
        F.when(on_time, F.col("closes")).otherwise(0).alias("closes"), "id", bucket("id", "seq"),
        F.col("arrival_ts").alias("at"), F.lit(False).alias("is_tag"), "seq", "time", "raw_heat", F.lit(0).cast("long").alias("user_id"))
    none = F.lit(0).cast("long")
    made = tags.withWatermark("tagged_at", disorder).where(F.col("tagged_at") < FAR_FUTURE).select(
        closes(F.unix_seconds("tagged_at")).alias("closes"), F.col("title_id").alias("id"), bucket("title_id", "user_id"),
        F.col("tagged_at").alias("at"), F.lit(True).alias("is_tag"), none.alias("seq"), none.alias("time"), none.alias("raw_heat"), "user_id")
    return snapshots.union(made).groupBy("bucket").applyInPandasWithState(
        _gather_hours, HOUR_ROWS, HOUR_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def write_closed_hours(batch: DataFrame, batch_id: int, path: str, grace_seconds: int = HOUR) -> None:
    """Publish the hours that a micro-batch closed in ``hours``, one row a title, and its late messages in ``late``."""
    batch.persist()
    last = F.max(F.struct("time", "seq", "raw_heat"))["raw_heat"]
    hours = batch.where("closes > 0").groupBy("closes", "id").agg(
        F.sum("messages").alias("messages"), last.alias("raw_heat"), F.sum("tags").alias("tags"), F.sum("taggers").alias("taggers"))
    hours.select(F.timestamp_millis(F.col("closes") - (HOUR + grace_seconds) * 1000).alias("hour_start"), "id", "messages", "raw_heat",
                 "tags", "taggers").write.mode("overwrite").parquet(f"{path}/hours/batch={batch_id}")
    batch.where("closes = 0").select("seq", "id", "time", "raw_heat").dropDuplicates(
        ["seq"]).write.mode("overwrite").parquet(f"{path}/late/batch={batch_id}")
    batch.unpersist()


TAG_STATE = ("message_titles array<string>, arrivals array<long>, seqs array<long>, heats array<long>, "
             "tag_titles array<string>, tag_ids array<long>, moments array<long>, users array<string>, tags array<string>")
TAG_ROWS = "tag_id long, title_id string, user_id string, tag string, tagged_us long, seq long, raw_heat long"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def newest_before(messages: list[tuple], moments: list[int], reach: int) -> list[tuple]:
    """For each of the ascending ``moments`` the (seq, heat) with the largest seq among messages, as
    ascending (arrival, seq, heat), that arrived at most then and less than ``reach`` before; a pair of nulls if none did."""
    out, best, at = [], deque(), 0  # best: messages that no later one outdoes
    for moment in moments:
        while at < len(messages) and messages[at][0] <= moment:
            while best and best[-1][1] <= messages[at][1]:
                best.pop()
            best.append(messages[at])
            at += 1
        while best and best[0][0] <= moment - reach:
            best.popleft()
        out.append(best[0][1:] if best else (None, None))
    return out


def _match_tags(reach: int):
    def match(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.getOption or [[]] * 9
        messages, waiting = defaultdict(list), defaultdict(list)  # by title
        for title, *message in zip(*held[:4]):
            messages[title].append(tuple(message))
        for title, *tag in zip(*held[4:]):
            waiting[title].append(tuple(tag))
        for rows in frames if not state.hasTimedOut else ():
            new = rows[~rows["is_tag"]]
            for title, *message in zip(new["id"], new["at_us"].tolist(), new["seq"].tolist(), new["raw_heat"].tolist()):
                messages[title].append(tuple(message))
            new = rows[rows["is_tag"]]
            for title, *tag in zip(new["id"], new["tag_id"].tolist(), new["at_us"].tolist(), new["user_id"], new["tag"]):
                waiting[title].append(tuple(tag))
        now = state.getCurrentWatermarkMs() * 1000  # all messages before are in
        matched, kept, left = [], [], []
        for title in messages.keys() | waiting.keys():
            known, tags = sorted(messages[title]), sorted(waiting[title], key=lambda tag: tag[1])
            ready = [tag for tag in tags if tag[1] < now]
            left += [(title, *tag) for tag in tags[len(ready):]]
            found = newest_before(known, [tag[1] for tag in ready], reach)
            matched += [(tag_id, title, user, tag, us, *best) for (tag_id, us, user, tag), best in zip(ready, found)]
            largest = -1
            for message in reversed(known):  # of settled messages only those can match that no later one outdoes
                if message[0] >= now or (message[0] > now - reach and message[1] > largest):
                    kept.append((title, *message))
                if message[0] < now:
                    largest = max(largest, message[1])
        if matched:
            yield pd.DataFrame(matched, columns=_names(TAG_ROWS)).astype({"seq": "Int64", "raw_heat": "Int64"})
        if not kept and not left:
            state.remove() if state.exists else None
            return
        state.update((*(map(list, zip(*kept)) if kept else [[]] * 4), *(map(list, zip(*left)) if left else [[]] * 5)))
        next_us = min([tag[2] for tag in left] + [message[1] + reach for message in kept])
        state.setTimeoutTimestamp(max(next_us // 1000, now // 1000) + 1)
    return match


def tags_with_heat(tags: DataFrame, messages: DataFrame, reach_seconds: int = 24 * HOUR, disorder: str = "0 seconds") -> DataFrame:
    """Each tag with the seq and raw heat of its title as known when it was made.

    That is the valid message with the largest seq that had arrived by then, less than
    ``reach_seconds`` before; nulls without one. A tag waits until the message stream has
    passed it. Messages out of reach, or outdone by a later one, are forgotten.
    """
    none, text = F.lit(0).cast("long"), F.lit(None).cast("string")
    snapshots = _valid(messages, disorder).select(
        "id", F.col("arrival_ts").alias("at"), F.unix_micros("arrival_ts").alias("at_us"), F.lit(False).alias("is_tag"), "seq", "raw_heat",
        none.alias("tag_id"), text.alias("user_id"), text.alias("tag"))
    made = tags.withWatermark("tagged_at", disorder).where(F.col("tagged_at") < FAR_FUTURE).select(
        F.col("title_id").alias("id"), F.col("tagged_at").alias("at"), F.unix_micros("tagged_at").alias("at_us"), F.lit(True).alias("is_tag"),
        none.alias("seq"), none.alias("raw_heat"), "tag_id", F.col("user_id").cast("string"), "tag")
    rows = snapshots.union(made).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)))
    found = rows.groupBy("bucket").applyInPandasWithState(
        _match_tags(reach_seconds * 1_000_000), TAG_ROWS, TAG_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("tag_id", "title_id", F.col("user_id").cast("long"), "tag", F.timestamp_micros("tagged_us").alias("tagged_at"), "seq", "raw_heat")


# The state functions run in Python workers; shipping them by value means
# executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
