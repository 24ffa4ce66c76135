"""Held-out accuracy of the classifiers, and their behaviour on odd input."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from shopscope.llm.folds import fold
from shopscope.llm.quality import STATISTICS, quality_model, statistics
from shopscope.llm.queries import quality_scores, toxicity_scores
from shopscope.llm.toxicity import DISCOUNT, TOXIC_SHARE, WORD, _count_known, _preceding_words, by_first_word, count_documents, fit_toxicity, words
from tests.conftest import data_root


def ranked_right(scores, labels):
    """Chance that a document with label 1 scores above one with label 0."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return np.mean((good[:, None] > bad).astype(float) + 0.5 * (good[:, None] == bad))


def held_out(spark, query, label):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    return rows["score"].to_numpy(), rows["predicted"].to_numpy(), rows[label].to_numpy()


def test_quality_of_held_out_documents(spark):
    score, predicted, label = held_out(spark, quality_scores, "quality")
    assert ranked_right(score, label) > 0.97 and np.mean(predicted == label) > 0.95


def test_toxicity_of_held_out_documents(spark):
    score, predicted, label = held_out(spark, toxicity_scores, "toxic")
    assert ranked_right(score, label) > 0.93 and np.mean(predicted == label) > 0.97


def made_up_model(spark):
    """A model of texts made up for this test: 'zugron', '坏蛋' and 'river stone' occur in toxic ones only."""
    rng, rows = random.Random(8), []
    vocabulary = ["river", "stone", *(a + b + "n" for a in "bdfgklmprst" for b in "aeiou")]
    signs = ["坏", "蛋", *map(chr, range(0x4E00, 0x4E40))]
    for i in range(600):
        text = re.sub("river( stone)+", "river", " ".join(rng.choices(vocabulary, k=30)))
        chinese = re.sub("坏蛋+", "坏", "".join(rng.choices(signs, k=30)))
        if i % 3 == 0:
            text, chinese = text + rng.choice([" zugron", " river stone river stone"]), chinese + "坏蛋"
        rows.append((i, chinese if i % 2 else text, int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(table, table)


def test_toxic_words_count_wherever_and_however_often_they_stand(spark):
    model = made_up_model(spark)
    clean = max(model.compare(text) for text in ("", "zugrob", "river ban", "ban stone", "一坏丁蛋", "蛋坏"))
    assert clean < 0.1
    for text in ("zugron", "zugron " * 50, "一丁七万丈三上下" + "坏蛋", "river stone " * 5):
        assert model.compare(text) > clean + 0.05, text


def test_likelihoods_match_a_plain_count(spark):
    """Made-up texts, compared with both models' chances worked out for one word after another."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        text = rng.choices("abcdefgh", k=12) + (rng.choices(["x y", "x", "z"], k=2) if toxic or i % 7 == 0 else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 1)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table)

    split = [(text.split(), toxic) for i, text, toxic in rows if zlib.crc32(str(i).encode()) % 5 > 1]
    pairs = [(set(t), set(zip(t, t[1:])), toxic) for t, toxic in split]
    toxic_pairs = {p for _, held, toxic in pairs if toxic for p in held}
    known = {p for p in toxic_pairs if sum(p in held for _, held, toxic in pairs if toxic) > DISCOUNT}
    vocabulary = sorted({w for t, _ in split for w in t})
    before = {w: 1 + len({a for _, text, _ in rows for a, b in zip(text.split(), text.split()[1:]) if b == w})
              for w in vocabulary}
    shared = {w: n / (sum(before.values()) + 1) for w, n in before.items()}  # one more for words outside the vocabulary

    def chance(word, previous, label):
        own = [(held, two) for held, two, toxic in pairs if toxic == label]
        counts = {w: sum(w in held for held, _ in own) for w in vocabulary}
        total = sum(counts.values()) + 1
        found = (max(counts[word] - DISCOUNT, 0) + (1 + sum(min(n, DISCOUNT) for n in counts.values())) * shared[word]) / total
        after = {b: max(sum((a, b) in two for _, two in own) - DISCOUNT, 0) for a, b in known if a == previous}
        if not after:
            return found
        times = sum(a == previous for _, two in own for a, _ in two) + 1
        return (after.get(word, 0) + (times - sum(after.values())) * found) / times

    for text in ("a b c", "x y z a", "h x x y", "z"):
        ratios = [chance(w, p, 1) / chance(w, p, 0) for w, p in zip(text.split(), [None, *text.split()])]
        expected = np.mean([np.log(1 - TOXIC_SHARE + TOXIC_SHARE * r) for r in ratios])
        assert np.isclose(model.compare(text), expected), text


def test_preceding_words_are_counted_exactly(spark):
    words_before = [a + b for a in "abcdefghijklmno" for b in "abcdefghijklmnopqrst"]
    texts = [f"{w} common {w}" for w in words_before] * 2 + ["unseen common", "new common", "common", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = _preceding_words(docs, dict.fromkeys(["", "common", "never", "ab common", "ab ", *words_before], 3))
    assert found == {"": 1, "common": 1 + 300 + 1, "never": 1, **dict.fromkeys(words_before, 2)}


def test_known_expressions_are_counted_as_in_a_plain_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(12))) for _ in range(500)] + [None, "", "a", "天地天 a b"]
    plain = count_documents(texts)
    known = [e for e in plain if not set(e) & set("fgh")]
    found = _count_known(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), [*known, "never", "never ", "f "])
    assert found == {e: plain[e] for e in known}
    assert _count_known(spark.createDataFrame([("a b",)], "text string"), []) == {"": 2}


def test_plain_ascii_texts_have_the_same_words():
    text = "".join(map(chr, range(128))) + "it's 3 Words_and\tmore\x1cA"
    assert words(text) == WORD.findall(text.lower()) == words(text + "é")[:-1] + ["a"]


def test_words_are_told_apart_as_a_whole():
    assert len(set(words("приветливый приветливая internationally internationalism"))) == 4
    assert len(words("天地人 ab, c1d")) == 6 and words("Ab-ab")[0] == words(" x aB")[1]
    assert words("“Ça va”, l’été… ½ ナイス！") == ["ça", "va", "l", "été", "ナ", "イ", "ス"] and words(None) == []


def test_every_document_gets_a_score(spark, docs, documents):
    labels = spark.createDataFrame([(i, k % 2, k % 2) for k, (i, _) in enumerate(documents)] + [(3, None, None)],
                                   "doc_id long, quality int, toxic int")
    for scored in (quality_model(docs, labels)[0].score_text(F.col("text")), fit_toxicity(docs, labels).score_text(F.col("text"))):
        found = [r[0] for r in docs.select(scored).collect()]
        assert len(found) == len(documents) and all(0 <= s <= 1 for s in found)


def test_without_labels_or_documents(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for table in (docs, no_docs):
        for scored in (quality_model(table, labels)[0].score_text(F.col("text")), fit_toxicity(table, labels).score_text(F.col("text"))):
            assert len({round(r[0], 6) for r in table.select(scored).collect()}) <= 1


def test_statistics_of_a_repetitive_text():
    found = dict(zip(STATISTICS, statistics("no no no no\nno no no no")))
    assert found["distinct_words"] == 1 / 8 and found["repeated_next_word"] == 7 / 8 and found["distinct_lines"] == 0.5
    assert all(np.isfinite(statistics(None)))


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", fold(F.col("id"))).collect()
    assert all(f == zlib.crc32(str(i).encode()) % 5 for i, f in rows)


def test_a_toxicity_model_keeps_each_word_once():
    known = by_first_word({"": 1.0, "stone": 2.0, "bank": 0.5, "stone ": 0.9, "bank ": 0.8, "stone bank": 3.0, "bank bank": 4.0})
    assert known["stone"][::2] == (2.0, {"": 0.9, "bank": 3.0}) and known["bank"][2] == {"": 0.8, "bank": 4.0} and known[""][2] is None
    words = {id(w) for w in known}
    assert all(id(w) in words for _, _, followers in known.values() for w in followers or ())
