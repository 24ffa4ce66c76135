"""Phrases against their plain count in SQL, whatever the size of the subtrees' groups."""

import os
import random

import duckdb
import pytest

from shopscope.llm import phrases
from shopscope.llm.queries import common_phrases
from shopscope.llm.reference_sql import COMMON_PHRASES
from tests.conftest import assert_same_rows, data_root


def compare(spark, folder):
    con = duckdb.connect()
    files = f"{folder}/documents.parquet"
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{files}{'/*.parquet' if os.path.isdir(files) else ''}')")
    wanted = con.sql(COMMON_PHRASES)
    found = common_phrases(spark, str(folder))
    assert found.columns == wanted.columns
    assert_same_rows(found.collect(), rows := wanted.fetchall())
    return rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_documents(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    assert compare(spark, folder)


def odd_texts():
    rng = random.Random(6)
    words = ["The", "the", "of", "é", "日本", "a\x01", "a", "x\x1fy", "<br>", "New", "York", "river"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! ", " \x0b"]
    rows = [(i, "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([1, 40, 300]))), rng.choice(["en", "de", None]))
            for i in range(60)]
    rows += [(100 + i, "new york city hall", "en") for i in range(400)] + [(600, "one and the same word " * 9000, "fr")]
    return rows + [(601, None, "en"), (602, "", None), (603, " \t ", "en"), (604, "word" * 50_000, "en"), (None, "new york", "en"), (600, "x", "fr")]


@pytest.mark.parametrize("group", [phrases.GROUP, 400])
def test_small_groups_and_long_prefixes_give_the_same(spark, tmp_path, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP", group)
    monkeypatch.setattr(phrases, "LONGEST", group // 8)
    monkeypatch.setattr(phrases, "CHUNK", 10_000)
    docs = spark.createDataFrame([(*r, 1, "x") for r in odd_texts()], "doc_id long, text string, lang string, count int, phrase string")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert ("en", "new york city hall") in {(r[0], r[2]) for r in compare(spark, tmp_path)}


def test_no_documents(spark, no_docs):
    assert phrases.collocations(no_docs.selectExpr("*", "kept AS lang"), top=5).collect() == []


def test_words_taken_for_common_by_chance_change_no_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases.HashedSet, "has", lambda self, keys: keys == keys)
    spark.createDataFrame(odd_texts(), "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    compare(spark, tmp_path)
