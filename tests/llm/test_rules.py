"""Counts against plain Python, and rules learnt from made-up counts and from held-out documents."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from shopscope.llm.folds import HELD_OUT, fold
from shopscope.llm.queries import rule_verdicts
from shopscope.llm.rules import COUNTS, breaks_base_rules, count_texts, covers, judge_quality, learn_rules, rejected_by
from tests.conftest import data_root

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)),
            len(repeated), len(set(words)))


def test_counts_of_whole_texts(spark, documents):
    odd = ["a b", "a b c", "a b c a b c", "x x x x", "ab c d a bc d", "   a\x0bb\x1fc ", "one\r\none\n\none\ntwo|#", "a b c d a b c a b c d", "\n" * 5]
    texts = [t for _, t in documents] + odd + [" " * 300_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x")).repartition(4)
    found = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in count_texts(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def made_up_counts(spark, poor):
    rows = []
    for i in range(4000):
        words, symbols, lines = 60 + i * 7 % 900, i * 13 % 40, 1 + i * 11 % 30
        rows.append((words, words * (3 + i % 5), symbols, lines, 0, 0, words // 2, int(not poor(words, symbols, lines)), 1 + i % 4))
    return spark.createDataFrame(rows, ", ".join(f"{c} long" for c in COUNTS) + ", label int, fold int")


def test_rules_find_the_thresholds_behind_the_labels(spark):
    examples = made_up_counts(spark, lambda words, symbols, lines: words > 500 and words / lines > 100 or symbols / words > 0.2)
    rules = learn_rules(examples)
    assert 2 <= len(rules) <= 8
    judged = examples.withColumn("poor", rejected_by(rules).isNotNull())
    assert judged.where(F.col("poor") == (F.col("label") == 0)).count() > 0.97 * examples.count()
    # The list names the first rule that covers a row.
    first = judged.where(covers(rules[0])).select(rejected_by(rules).alias("rule")).distinct().collect()
    assert len(first) == 1 and " and ".join(map(str, rules[0])) == first[0]["rule"]


def test_labels_of_one_kind_or_none_give_no_rules(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = judge_quality(docs, labels)
    assert judged.where("rule IS NOT NULL").count() == 0 and judged.where(F.col("kept") == F.col("base_failed")).count() == 0
    assert judged.count() == docs.count() and judge_quality(no_docs, labels).count() == 0
    assert learn_rules(made_up_counts(spark, lambda *_: False)) == learn_rules(made_up_counts(spark, lambda *_: True)) == []


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = rule_verdicts(spark, folder).where((fold(F.col("doc_id")) == HELD_OUT) & ~F.col("base_failed")).join(labels, "doc_id")
    right = judged.where(F.col("kept") == (F.col("quality") == 1)).count()
    assert right > 0.98 * judged.count() > 0


def test_base_rules(spark):
    rows = [(49, 0), (50, 0), (100, 50), (100, 51)]
    found = spark.createDataFrame(rows, "n_words long, n_repeat_words long").select(breaks_base_rules()).collect()
    assert [r[0] for r in found] == [True, False, False, True]
