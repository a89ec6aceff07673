"""Consuming topic partitions from stored offsets, with one arrival order over all of them.

A record is known by topic, partition and offset, and Kafka orders records only within a
partition. Scoring needs one order over all partitions. ``MessageIntake`` sorts what each
run consumes by arrival and numbers it on from the run before:

- ``records/run=<n>``: the run's records, range-partitioned and sorted, with their place.
- ``ranges/run=<n>``: the number before each range's first record. A range's place numbers start
  at 0, so no task counts all records, and they are written once.
- ``offsets/run=<n>``: the next offset to read in each topic partition. It is written last and
  completes the run; a run that stopped earlier is done again under the same number.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatlens.session import path_exists

RECORD = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL = ("arrival_ts", *RECORD)
COLUMNS = (*RECORD, "arrival_no", "msg_key", "value", "arrival_ts")
RANGE_BITS = 33  # monotonically_increasing_id keeps the row's number in the lower bits


def topic_names(topics: str) -> list[str]:
    """The names in a comma-separated list, each once."""
    return sorted({t.strip() for t in topics.split(",")} - {""})


def one_per_record(records: DataFrame) -> DataFrame:
    """Of rows with equal topic, partition and offset, the one with the smallest ``seq``."""
    first = Window.partitionBy(*RECORD).orderBy("seq", "arrival_ts", "value", "msg_key")
    return records.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")


class MessageIntake:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _last_run(self) -> int:
        if not path_exists(self.spark, f"{self.path}/offsets"):
            return 0
        return self.spark.read.parquet(f"{self.path}/offsets").agg(F.max("run")).first()[0] or 0

    def next_offsets(self) -> dict[tuple[str, int], int]:
        """The next offset to read in each topic partition consumed so far."""
        run = self._last_run()
        rows = self.spark.read.parquet(f"{self.path}/offsets/run={run}").collect() if run else []
        return {(r["topic"], r["kafka_partition"]): r["next_offset"] for r in rows if r["topic"] is not None}

    def starting_offsets(self) -> str:
        """``next_offsets`` in the form of the Kafka source's option ``startingOffsets``."""
        out: dict[str, dict[str, int]] = {}
        for (topic, partition), offset in sorted(self.next_offsets().items()):
            out.setdefault(topic, {})[str(partition)] = offset
        return json.dumps(out)

    def consume(self, records: DataFrame, topics: str | None = None,
                assigned: dict[tuple[str, int], int] | None = None) -> None:
        """Add the records that no run has read yet.

        ``topics`` is a comma-separated list. ``assigned`` maps topic partitions to their first
        offset and leaves out all others. By default every partition is read from its
        first record. Where a run has stored a next offset, reading goes on there.
        """
        run, stored = self._last_run() + 1, self.next_offsets()
        if topics is not None:
            records = records.where(F.col("topic").isin(topic_names(topics)))
        starts = {p: stored.get(p, first) for p, first in (assigned if assigned is not None else stored).items()}
        # One row a topic partition.
        table = F.broadcast(self.spark.createDataFrame([(*p, first) for p, first in starts.items()],
                                                       "topic string, kafka_partition int, _first long"))
        new = records.join(table, ["topic", "kafka_partition"], "left" if assigned is None else "inner").where(
            F.coalesce(F.col("kafka_offset") >= F.col("_first"), F.lit(True))).select("seq", *ARRIVAL, "msg_key", "value")
        (one_per_record(new).drop("seq").orderBy(*ARRIVAL).withColumn("place", F.monotonically_increasing_id())
         .write.mode("overwrite").parquet(f"{self.path}/records/run={run}"))
        written = self.spark.read.parquet(f"{self.path}/records/run={run}")

        before = self.count()
        ranges = []
        for r in written.groupBy(F.shiftright("place", RANGE_BITS).alias("range")).count().orderBy("range").collect():
            ranges.append((r["range"], before))
            before += r["count"]
        self._write("ranges", run, ranges, "range long, before long")
        ends = {(r["topic"], r["kafka_partition"]): r["next"] for r in written.groupBy("topic", "kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("next")).collect()}
        offsets = [(*p, first, before) for p, first in sorted((starts | stored | ends).items())]
        self._write("offsets", run, offsets or [(None, None, None, before)],
                    "topic string, kafka_partition int, next_offset long, records long")

    def _write(self, name: str, run: int, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{name}/run={run}")

    def count(self) -> int:
        """Number of records consumed so far."""
        run = self._last_run()
        return self.spark.read.parquet(f"{self.path}/offsets/run={run}").first()["records"] if run else 0

    def records(self) -> DataFrame:
        """All consumed records with ``arrival_no``, from 1 on without gaps.

        Within a run it follows arrival time, then topic, partition and offset.
        """
        done = F.col("run") <= self._last_run()
        ranges = self.spark.read.parquet(f"{self.path}/ranges").where(done)
        number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << RANGE_BITS) - 1)) + 1
        rows = self.spark.read.parquet(f"{self.path}/records").where(done).withColumn("range", F.shiftright("place", RANGE_BITS))
        return rows.join(F.broadcast(ranges), ["run", "range"]).withColumn("arrival_no", number).select(*COLUMNS)
