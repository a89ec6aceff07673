"""A key-value table of (row_key, json) records on Parquet, last write wins.

Rows are stored in partitions ``batch=<n>``: the starting rows in
``batch=-1`` and each streaming micro-batch in its own partition, written
with dynamic partition overwrite.  Writing a batch id again replaces only
that partition, so a replayed micro-batch leaves the table as it was.  The
current table takes, per row key, the row of the highest batch.

Compacting writes that result as the starting rows of the table's next
version, a folder ``version=<n>``, and retires the version before with all its
batches.  Reads and writes go to the newest complete version, so a scoring job
goes on with the same path.  Each row keeps the number of the batch that wrote
it (``written_in``), so an old batch that runs again doesn't overrule it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.session import folder_names, path_exists

INITIAL_BATCH = -1
SCHEMA = "row_key string, json string, written_in long, batch long"


class KeyValueStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """The newest version whose starting rows are complete; 0 before the first compaction."""
        names = [n for n in folder_names(self.spark, self.path) if n.startswith("version=")]
        return next((v for v in sorted((int(n.removeprefix("version=")) for n in names), reverse=True)
                     if path_exists(self.spark, f"{self._folder(v)}/batch={INITIAL_BATCH}")), 0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _write(self, records: DataFrame, batch_id: int, version: int | None = None) -> None:
        written_in = F.col("batch_id") if "batch_id" in records.columns else F.lit(None)
        self._write_batches(records.select("row_key", "json", written_in.cast("long").alias("written_in"),
                                           F.lit(int(batch_id)).alias("batch")).hint("rebalance"), version)

    def _write_batches(self, rows: DataFrame, version: int | None = None) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self._folder(self.version() if version is None else version)))

    def initialize(self, rows: DataFrame) -> None:
        """Start the table with existing rows (one per row key), and the
        ``batch_id`` that wrote each if they have one."""
        self._write(rows, INITIAL_BATCH)

    def restore(self, writes: DataFrame) -> None:
        """Write exported records of many batches, each to its own partition.
        Of several writes to a row key in one batch the largest ``write_id`` counts."""
        last = writes.groupBy("row_key", "batch_id").agg(F.max_by(F.struct("json"), "write_id").alias("last"))
        self._write_batches(last.select("row_key", "last.json", F.lit(None).cast("long").alias("written_in"),
                                        F.col("batch_id").alias("batch")).hint("rebalance", "batch"))

    def upsert(self, records: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of records (at most one per row key)."""
        self._write(records, batch_id)

    def history(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self._folder(self.version()))

    def current(self) -> DataFrame:
        """One row per row key: its most recent write."""
        return self.last_writes().select("row_key", "json")

    def last_writes(self) -> DataFrame:
        """The current rows with the ``batch_id`` that wrote each, null for starting rows."""
        written = F.coalesce("written_in", "batch")
        last = F.max_by(F.struct("json", written.alias("by")), F.struct(written, "batch"))
        batch_id = F.when(F.col("last.by") != INITIAL_BATCH, F.col("last.by")).alias("batch_id")
        return self.history().groupBy("row_key").agg(last.alias("last")).select("row_key", "last.json", batch_id)

    def compact(self) -> None:
        """Replace all batches by one partition of current rows.

        Run it between two micro-batches: what is written meanwhile is retired
        unread.  Retired files stay, for readers that are still on them, and may be
        deleted after that.  Compacting again changes nothing."""
        self._write(self.last_writes(), INITIAL_BATCH, self.version() + 1)
