"""Documents made up for the tests, odd rows included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, n, words):
    out = []
    for _ in range(n):
        out.append(rng.choice(words) + rng.choice(["", "", ",", "."]))
        out.append(rng.choice([" ", " ", " ", "  ", "\n", "\t"]))
    return "".join(out)


@pytest.fixture(scope="session")
def rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "is", "Über", "naïve", "ñandú", "café", "river", "stone", "a", "window", "日本", "😀"]
    vocabulary += ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    out = [(i, made_up_text(rng, rng.randint(1, 300), vocabulary), rng.choice(["en", "de"]), rng.choice(["a", "b", "c", None]), 1)
           for i in range(60)]
    out += [(100, None, None, None, None), (101, "", "en", "a", 0), (102, " \n\t ", "en", "b", 3), (None, "no id here", "en", "c", 9),
            (103, "x " * 3000, "en", "a", 6000), (104, made_up_text(rng, 6000, vocabulary), "en", "b", 1)]
    out += [(105, out[3][1], "en", "a", 1), (106, out[3][1] + " more", "en", "b", 1), out[4], out[4]]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
