"""Periodic runs against a search through all periods."""

import random

from heatlens.llm.repeats import collapse_repeats


def plain_runs(words, min_length):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at - start >= q and at + q - start >= min_length:
                found.setdefault((start, at + q), q)
            at += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_up_repeats(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 5, 50]))) for _ in range(rng.choice([1, 5, 12, 40, 100, 300]))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(len(words)), rng.randint(1, 1 + len(words) // 3)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_and_collapsed_texts_equal_those_of_a_plain_search(spark):
    rng = random.Random(8)
    long_texts = {"x " * 5000: [(0, 5000, 1)], "a b c " * 700 + "d": [(0, 2100, 3)]}
    texts = [made_up_repeats(rng) for _ in range(300)] + [None, "", " \n", *long_texts]
    texts += texts[:20] + ["ab\u00a0c " * 12]  # a no-break space is part of a word
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id int, text string, runs int").repartition(4)
    for r in collapse_repeats(docs).collect():
        words = (r.text or "").encode().split()
        runs = [tuple(run) for run in r.runs]
        assert runs == (long_texts.get(r.text) or plain_runs(words, 12))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()


def test_no_rows(docs):
    assert collapse_repeats(docs.limit(0)).count() == 0
