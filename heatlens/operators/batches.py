"""Hourly batches of the message stream, computed on stored tables.

A batch is the UTC hour of ``arrival_ts``.  These operators give per-batch
accounting, the legacy whole-batch totals (including the 32-bit wrapping
heat product), per-batch reductions to the latest message per title, and
per-batch joins with tagging activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.functions import heat as H
from heatlens.functions.timecols import utc_hour_start

BATCH = "batch_start"


def with_batch(df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    return df.withColumn(BATCH, utc_hour_start(F.col(ts_col)))


def batch_accounting(classified: DataFrame) -> DataFrame:
    """Per batch: records (with copies), messages (distinct seq), valid,
    rejected, smallest and largest seq.  ``classified`` has seq, arrival_ts
    and reason."""
    per_seq = (with_batch(classified)
               .groupBy(BATCH, "seq")
               .agg(F.count(F.lit(1)).alias("_copies"),
                    F.max(F.col("reason").isNull().cast("int")).alias("_valid")))
    return (per_seq.groupBy(BATCH)
            .agg(F.sum("_copies").alias("records"),
                 F.count(F.lit(1)).alias("messages"),
                 F.sum("_valid").cast("bigint").alias("valid"),
                 F.min("seq").alias("min_seq"),
                 F.max("seq").alias("max_seq"))
            .select(BATCH, "records", "messages", "valid",
                    (F.col("messages") - F.col("valid")).alias("rejected"), "min_seq", "max_seq"))


def batch_accounting_per_record(records: DataFrame) -> DataFrame:
    """The same accounting from one row per distinct record that already
    carries its copy count (``copies``) and ``reason``."""
    return (with_batch(records).groupBy(BATCH)
            .agg(F.sum("copies").alias("records"),
                 F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("reason").isNull().cast("bigint")).alias("valid"),
                 F.min("seq").alias("min_seq"),
                 F.max("seq").alias("max_seq"))
            .select(BATCH, "records", "messages", "valid",
                    (F.col("messages") - F.col("valid")).alias("rejected"), "min_seq", "max_seq"))


def batch_comment_total(valid_distinct: DataFrame) -> DataFrame:
    """Per batch, short comments plus reviews over every valid message."""
    return (with_batch(valid_distinct).groupBy(BATCH)
            .agg(F.sum(H.comment_total()).alias("comment_total")))


def _fold_product(values):
    return F.aggregate(values, F.lit(1).cast("bigint"), lambda acc, x: H.wrap_int32(acc * x))


def wrapped_products(df: DataFrame, group_cols: list[str], value_cols: list[str],
                     order_col: str = "seq", fan_in: int = 4096, sum_cols: tuple[str, ...] = ()) -> DataFrame:
    """32-bit wrapping products of each value column per group, plus plain
    64-bit sums of ``sum_cols`` carried through the same passes.

    Multiplication mod 2^32 is associative and commutative, so it is folded
    as a tree: first over chunks of at most ``fan_in`` consecutive distinct
    ``order_col`` values, then over chunks of chunks, then per group.  No
    list ever holds more than ``fan_in`` entries per level, whatever the
    group size.
    """
    level = df.select(*group_cols, F.floor(F.col(order_col) / fan_in).alias("_c"),
                      *[H.wrap_int32(F.col(v).cast("bigint")).alias(v) for v in value_cols],
                      *[F.col(c).cast("bigint").alias(c) for c in sum_cols])

    def fold(keys):
        return level_agg(level.groupBy(*keys))

    def level_agg(grouped):
        return grouped.agg(*[_fold_product(F.collect_list(v)).alias(v) for v in value_cols],
                           *[F.sum(c).alias(c) for c in sum_cols])

    for _ in range(2):
        level = fold([*group_cols, "_c"]).withColumn("_c", F.floor(F.col("_c") / fan_in))
    return fold(group_cols)


def batch_heat_product(scored: DataFrame) -> DataFrame:
    """Per batch: wrap(product of every raw heat and every truncated decay)
    and wrap(product of every raw heat).  ``scored`` holds one row per valid
    distinct seq with arrival_ts, raw_heat and decay."""
    x = with_batch(scored).withColumn("_tdecay", H.truncated_decay(F.col("decay")))
    p = wrapped_products(x, [BATCH], ["raw_heat", "_tdecay"])
    return p.select(BATCH,
                    H.wrap_int32(F.col("raw_heat") * F.col("_tdecay")).cast("int").alias("heat_product"),
                    F.col("raw_heat").cast("int").alias("raw_product"))


def batch_total_heat(scored: DataFrame) -> DataFrame:
    """Per batch: wrap(heat product + sum of heat deltas), in one pass."""
    x = with_batch(scored).withColumn("_tdecay", H.truncated_decay(F.col("decay")))
    p = wrapped_products(x, [BATCH], ["raw_heat", "_tdecay"], sum_cols=("heat_delta",))
    product = H.wrap_int32(F.col("raw_heat") * F.col("_tdecay"))
    return p.select(BATCH, H.wrap_int32(product + F.col("heat_delta")).cast("int").alias("total_heat"))


def per_batch_latest(valid_distinct: DataFrame) -> DataFrame:
    """Per batch and id: the id's valid message with the largest seq in the
    batch (seq, time, raw_heat) and the number of its valid messages."""
    last = F.max_by(F.struct("seq", "time", "raw_heat"), F.col("seq"))
    return (with_batch(valid_distinct).groupBy(BATCH, "id")
            .agg(last.alias("_l"), F.count(F.lit(1)).alias("messages"))
            .select(BATCH, "id", "_l.seq", "_l.time", "_l.raw_heat", "messages"))


def hourly_active_titles(valid_distinct: DataFrame) -> DataFrame:
    return (with_batch(valid_distinct).groupBy(BATCH)
            .agg(F.count_distinct("id").alias("titles"), F.count(F.lit(1)).alias("messages")))


def approx_active_titles(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per batch; copies never raise it."""
    return (with_batch(valid_rows).groupBy(BATCH)
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("titles_estimate")))


def hourly_heat_leaderboard(scored: DataFrame, k: int = 10) -> DataFrame:
    """Per batch, the k ids with the highest total heat of their last message
    in that batch; ties by id."""
    per_id = (with_batch(scored).groupBy(BATCH, "id")
              .agg(F.max_by("total_heat", "seq").alias("total_heat")))
    w = Window.partitionBy(BATCH).orderBy(F.col("total_heat").desc(), F.col("id").asc())
    return (per_id.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(BATCH, F.col("rank").cast("int"), "id", "total_heat"))


def batch_join(valid_distinct: DataFrame, tags: DataFrame) -> DataFrame:
    """Per hour and title active on both sides: message and tag counts."""
    msgs = with_batch(valid_distinct).groupBy(BATCH, "id").agg(F.count(F.lit(1)).alias("messages"))
    tg = (with_batch(tags, "tagged_at").groupBy(BATCH, F.col("title_id").alias("id"))
          .agg(F.count(F.lit(1)).alias("tags")))
    return msgs.join(tg, [BATCH, "id"], "inner").select(BATCH, "id", "messages", "tags")


def batch_cogroup(valid_distinct: DataFrame, tags: DataFrame) -> DataFrame:
    """Per hour and title active on either side: sorted seq and tag_id lists.

    Each side is gathered separately and then full-outer joined, so the list
    of one side never waits on the other; the lists are the output itself.
    """
    msgs = (with_batch(valid_distinct).groupBy(BATCH, "id")
            .agg(F.array_sort(F.collect_set("seq")).alias("seqs")))
    tg = (with_batch(tags, "tagged_at").groupBy(BATCH, F.col("title_id").alias("id"))
          .agg(F.array_sort(F.collect_list("tag_id")).alias("tag_ids")))
    empty = F.array().cast("array<bigint>")
    return (msgs.join(tg, [BATCH, "id"], "full")
            .select(BATCH, "id", F.coalesce("seqs", empty).alias("seqs"),
                    F.coalesce("tag_ids", empty).alias("tag_ids")))


def hourly_rank_moves(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per batch, the k titles whose heat rank rose most and the k whose rank
    fell most since the previous batch in which they were updated.

    A title's rank in a batch orders the titles updated in it by the total
    heat of their last message there (descending, ties by id).  Ranking
    partitions by batch (bounded by the titles active in an hour); the
    look-back partitions by title over its hourly rows (bounded by hours).
    """
    per_id = (with_batch(scored).groupBy(BATCH, "id")
              .agg(F.max_by("total_heat", "seq").alias("total_heat")))
    by_heat = Window.partitionBy(BATCH).orderBy(F.col("total_heat").desc(), F.col("id").asc())
    ranked = per_id.withColumn("rank", F.row_number().over(by_heat))
    by_title = Window.partitionBy("id").orderBy(BATCH)
    moves = (ranked.withColumn("previous_rank", F.lag("rank").over(by_title))
             .filter(F.col("previous_rank").isNotNull())
             .withColumn("rank_change", F.col("previous_rank") - F.col("rank")))
    up = Window.partitionBy(BATCH).orderBy(F.col("rank_change").desc(), F.col("id").asc())
    down = Window.partitionBy(BATCH).orderBy(F.col("rank_change").asc(), F.col("id").asc())
    risers = (moves.filter(F.col("rank_change") > 0).withColumn("place", F.row_number().over(up))
              .filter(F.col("place") <= k).withColumn("direction", F.lit("up")))
    fallers = (moves.filter(F.col("rank_change") < 0).withColumn("place", F.row_number().over(down))
               .filter(F.col("place") <= k).withColumn("direction", F.lit("down")))
    cols = [BATCH, "direction", F.col("place").cast("int").alias("place"), "id",
            F.col("rank").cast("int").alias("rank"), F.col("previous_rank").cast("int").alias("previous_rank"),
            F.col("rank_change").cast("int").alias("rank_change"), "total_heat"]
    return risers.select(*cols).unionByName(fallers.select(*cols))
