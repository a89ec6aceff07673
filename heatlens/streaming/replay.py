"""Stored tables replayed as streams in bounded steps.

The tables are read once and written as one folder of files per step, a stretch of time or of
arrival numbers. Each step moves its folder to where the stream looks, and runs the stream until
nothing is left. So a micro-batch, and what the state functions
hold of a busy key, grows with the step and not with the table. The query stops after each
step and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.session import move_folder, path_exists

ROWS_PER_STEP = 5_000_000


def step_ends(table: DataFrame, clock: Column, steps: int) -> list[float]:
    """Clock values that cut ``table`` into about equal steps; the last step has no end."""
    if steps < 2:
        return []
    shares = [i / steps for i in range(1, steps)]
    return sorted(set(table.select(clock.cast("double").alias("at")).approxQuantile("at", shares, 0.1 / steps)))


def replay(tables: list[tuple[DataFrame, Column]], folder: str, process: Callable[..., None],
           steps: int | None = None, rows_per_step: int = ROWS_PER_STEP, last: list[DataFrame] | None = None) -> None:
    """Land ``tables`` under ``folder`` step by step and call ``process`` with a stream of each after every step.

    Each table comes with its clock, a number that tells which step a row belongs to.
    The steps are cut by the first table: ``steps`` of them, or more if they would have over
    ``rows_per_step`` rows. ``process`` has to run its query over all that is available, always
    with the same checkpoint. ``last`` has rows for each table that land after all steps.
    """
    spark = tables[0][0].sparkSession
    rows = tables[0][0].count()
    ends = step_ends(*tables[0], max(steps or 1, -(-rows // rows_per_step)))
    rows_per_file = max(1, rows // (len(ends) + 1) // spark.sparkContext.defaultParallelism)

    def write(part: DataFrame, path: str, *by: str) -> None:
        part.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*by).parquet(path)

    for i, (table, clock) in enumerate(tables):
        if ends:
            step = F.size(F.filter(F.lit(ends), lambda end: end < clock))
            write(table.where(clock.isNotNull()).withColumn("_step", step), f"{folder}/{i}/waiting", "_step")
        else:
            write(table, f"{folder}/{i}/waiting/_step=0")
        if last:
            write(last[i], f"{folder}/{i}/waiting/_step={len(ends) + 1}")

    for n in range(len(ends) + (2 if last else 1)):
        for i, (table, _) in enumerate(tables):
            waiting, landed = f"{folder}/{i}/waiting/_step={n}", f"{folder}/{i}/landed/{n}"
            if path_exists(spark, waiting):
                move_folder(spark, waiting, landed)
            else:
                write(table.limit(0), landed)
        process(*[spark.readStream.schema(table.schema).parquet(f"{folder}/{i}/landed/*") for i, (table, _) in enumerate(tables)])
