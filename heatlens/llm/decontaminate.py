"""Documents that hold passages of a benchmark, found despite replaced words.

Fixed masks pick some of a few consecutive words and skip the others. Their hashes
are joined between documents and benchmark items, so a hit survives changes to the
skipped words. Each hit carries the words around it, as hashes, and the two texts are laid
side by side there to count their equal words. So documents are read once and never moved.

A bitmap of fixed size tells first which places of a document can have a partner at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.llm.common import settled, text_key, without_rows
from heatlens.session import materialize

# 1: the word counts, 0: it may differ. Two replaced words of ten, or one of nine, leave a hash
# of the three intact wherever they stand.
MASKS = ("11111", "111011", "11010011")
WINDOW = 13  # words compared at once
BEFORE, AFTER = WINDOW - len(MASKS[0]), WINDOW - 1  # how far a window that holds a hit reaches
SHORTEST, TOLERANT = 5, 9  # words of an item that can match at all, and despite replacements
BITMAP = 1 << 17  # numbers of 64 bits
PIECE = 32


def word_codes(text: Column) -> Column:
    """A hash of each run of letters and digits in lower case; null and empty texts have none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.hash(w))


def _places(rows: DataFrame, codes: str) -> DataFrame:
    """``rows`` once for each word, with its place ``at`` and the ``piece`` of the text that holds its surroundings.

    Word ``i`` of a piece has ``BEFORE`` codes ahead of it and ``AFTER`` behind it, null beyond the text.
    Each new row copies what it goes with, so texts are cut into pieces first.
    """
    def padding(n: int) -> Column:
        return F.array_repeat(F.lit(None).cast("int"), n)

    others = [c for c in rows.columns if c != codes]
    padded = settled(rows, _n=F.size(codes), _padded=F.concat(padding(BEFORE), F.col(codes), padding(AFTER))).where("_n > 0")
    pieces = F.transform(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(PIECE)), lambda start: F.struct(
        start.alias("start"), F.slice("_padded", start + 1, PIECE + BEFORE + AFTER).alias("codes")))
    cut = padded.select(*others, "_n", F.explode(pieces).alias("p")).select(*others, "_n", "p.start", F.col("p.codes").alias("piece"))
    return cut.select(*others, "start", "piece", F.explode(F.sequence(F.lit(0), F.least(F.lit(PIECE), F.col("_n") - F.col("start")) - 1)).alias("i")
                      ).withColumn("at", F.col("start") + F.col("i"))


def _seeds() -> list[Column]:
    """The hash of the words that each mask picks from the place on."""
    return [F.xxhash64(F.lit(k), *[F.get("piece", F.col("i") + BEFORE + j) for j, c in enumerate(mask) if c == "1"])
            for k, mask in enumerate(MASKS)]


def _bits(seed: Column) -> list[tuple[Column, Column]]:
    """Two places of a bitmap, as number and bit."""
    return [(F.shiftright(seed, by).bitwiseAND(BITMAP - 1).cast("int"), F.shiftright(seed, by + 17).bitwiseAND(63).cast("int"))
            for by in (0, 32)]


def _bitmap(seeds: DataFrame) -> Column:
    """All bits of ``seeds``, as one array whatever their number."""
    places = seeds.select(F.explode(F.array(*[F.struct(n.alias("n"), b.alias("b")) for n, b in _bits(F.col("seed"))])).alias("p"))
    numbers = places.groupBy(F.col("p.n").cast("long").alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p.b"))).alias("bits"))
    every = seeds.sparkSession.range(0, BITMAP, 1, 1).join(numbers, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]).scalar()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that overlap: ids, ``text_key``, ``n_equal`` and ``n_words`` of the overlap.

    An overlap is a stretch of 13 words, or the whole item if that is shorter, of which
    at least ``min_share`` stand at the same places in both. Items of five to eight
    words match only in full. Case and punctuation don't count. Items of fewer than five words
    are too short to tell a leak from chance and match nothing; so do null texts. Rows with
    equal id and text give one row for each item, as do repeated items.
    """
    spark = docs.sparkSession
    items = materialize(spark, benchmark.select(F.col(item_col).alias("item"), word_codes(F.col(item_text_col)).alias("codes"))
                        .distinct().where(F.size("codes") >= SHORTEST).withColumn("item_key", F.xxhash64("codes")), "benchmark")
    fits = [F.when(F.col("at") + len(mask) <= F.col("n"), seed) for mask, seed in zip(MASKS, _seeds())]
    seeds = materialize(spark, _places(items.select("item_key", F.size("codes").alias("n"), "codes"), "codes").select(
        "item_key", F.col("at").alias("item_at"), F.explode(F.array(*fits)).alias("seed")).where("seed IS NOT NULL").distinct(), "benchmark-seeds")

    bitmap = _bitmap(seeds)
    places = _places(docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                                 word_codes(F.col(text_col)).alias("codes")), "codes")
    # One row a hash keeps the condition short enough for the JVM to compile it.
    hashed = places.select("id", "text_key", "piece", "i", F.explode(F.array(*_seeds())).alias("seed"))
    for number, bit in _bits(F.col("seed")):
        hashed = hashed.where(F.getbit(F.get(bitmap, number), bit) == 1)
    hits = hashed.select("id", "text_key", F.slice("piece", F.col("i") + 1, BEFORE + 1 + AFTER).alias("around"), "seed").join(seeds, "seed")
    pairs = hits.join(items, "item_key")

    first = F.greatest(F.col("item_at") - BEFORE, F.lit(0))
    last = F.least(F.col("item_at") + AFTER, F.size("codes") - 1)
    equal = F.transform(F.sequence(first, last), lambda i: F.when(
        F.get("codes", i) == F.get("around", i - F.col("item_at") + BEFORE), 1).otherwise(0))
    pairs = settled(pairs, equal=equal, n_words=F.least(F.size("codes"), F.lit(WINDOW)))
    sums = F.transform(F.sequence(F.lit(1), F.size("equal") - F.col("n_words") + 1), lambda i: F.aggregate(
        F.slice("equal", i, F.col("n_words")), F.lit(0), lambda a, b: a + b))
    share = F.when(F.col("n_words") < TOLERANT, 1.0).otherwise(min_share)
    return settled(pairs, n_equal=F.array_max(sums)).where(F.col("n_equal") >= share * F.col("n_words")).groupBy(
        "id", "text_key", "item").agg(F.max(F.struct("n_equal", "n_words")).alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "text_key", "best.n_equal", "best.n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that overlap with a benchmark item; null texts stay, as do all rows if there are no items.

    Repeated rows are treated alike.
    """
    leaks = benchmark_overlaps(docs, benchmark, text_col, id_col, **options)
    return without_rows(docs, leaks.select(F.col(id_col).alias("_id"), "text_key").distinct(), text_col, id_col)
