"""Small documents made up for the tests, odd ones included."""

import random

import pytest

WORDS = "the of and to in is was for that on with as by river stone market letter window garden winter music number".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "er", "ing"]) for _ in range(words))


@pytest.fixture(scope="session")
def documents():
    """(doc_id, text) with copies, near copies, shared passages, nulls, empty, short and very long texts."""
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.choice([1, 2, 5, 60, 300]))) for i in range(0, 240, 3)]
    passage = sentence(rng, 60)
    rows += [(300 + i, sentence(rng, 40) + "\n" + passage + "\n" + sentence(rng, 30)) for i in range(6)]
    rows += [(400 + i, rows[5][1]) for i in range(3)]
    long = sentence(rng, 400)
    rows += [(500 + i, long + " " + sentence(rng, 1)) for i in range(5)]
    rows += [(600, None), (601, ""), (602, "  \n\t "), (603, "É ß Σ 日本語 " * 40), (604, "a" * 900), (605, sentence(rng, 30_000)),
             (606, "Hello <|endoftext|> there"), (None, "a row without an id"), (607, "Word WORD word"), (-5, "negative id")]
    rows += [rows[2], rows[2]]
    return rows


@pytest.fixture(scope="session")
def docs(spark, documents):
    """The same as a table with further columns, some named like an operator's own."""
    rows = [(i, t, 1, "x") for i, t in documents]
    return spark.createDataFrame(rows, "doc_id long, text string, value int, kept string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, value int, kept string")
