"""Quality rules for whole documents, compiled from a table of thresholds.

All counts come from built-in functions: the words of a text are split once, and
one projection then turns the table's ratios into a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.llm.common import SPACES, settled, words

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that for it was on with as be by at this are from or an have not which
    der die und das von zu mit den im ein eine ist nicht des auf für dem sich als auch
    le la les de des et un une que qui dans en pour du est pas au sur par avec
    el los las y se del con una por su al lo como más o pero sus
""".split()


@dataclass(frozen=True)
class Threshold:
    """``numerator`` / ``denominator`` has to lie between ``low`` and ``high``, ends included."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("mean_word_length", "word_chars", "n_words", 2.0, 14.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", high=0.25),
    Threshold("stop_word_share", "n_stop_words", "n_words", low=0.05),
    Threshold("repeated_line_share", "n_dup_lines", "n_lines", high=0.5),
)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its counts: words, code points in words, symbols, lines, repeats and stop words.

    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier one.
    - ``n_repeat_words``: words inside a run of three that occurs again in the text.

    A null text counts as an empty one. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    step = docs.withColumns({
        "_words": words(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
    })
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        "_runs": F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                         1, F.greatest(F.size("_words") - 2, F.lit(0))),
    }).drop("_words", "_lines")
    # Only texts that repeat a run need the positions, in the order of the runs' hashes.
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_runs")
    again = F.filter("_sorted", lambda run, j: (run["h"] == F.get("_sorted", j + 1)["h"])
                     | ((j > 0) & (run["h"] == F.get("_sorted", F.greatest(j - 1, F.lit(0)))["h"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(F.sort_array(F.transform(again, lambda run: run["i"])), start, lambda acc, i: F.struct(
        (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n"), i.alias("last")))
    counts = {c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words")}
    return settled(step, **counts, n_repeat_words=F.coalesce(covered["n"], F.lit(0).cast("long"))).drop("_sorted")


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """True where every ratio of the table is in its range; a ratio without a denominator passes."""
    checks = F.lit(True)
    for t in thresholds:
        n, d = F.col(t.numerator), F.col(t.denominator)
        for bound, ok in ((t.low, lambda b: n >= b * d), (t.high, lambda b: n <= b * d)):
            if bound is not None:
                checks = checks & ok(F.lit(bound))
    return checks


def judge_quality(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeat_share: float = 0.5,
                  thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """``docs`` with the counts of ``text_counts``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated runs. Null and empty texts fail.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    return text_counts(docs, text_col).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & passes(thresholds))
