from pyspark.sql import functions as F

from shopscope.llm.digest import bucket_counts, digest, digest_column, likeness
from shopscope.llm.neighbours import with_next


def test_edits_lower_the_likeness_step_by_step(documents):
    long = [t for _, t in documents if t and len(t.split()) == 300]
    a, b = long[:2]
    alike = [likeness(digest(a), digest(a[:len(a) - cut] + b[:cut])) for cut in (0, len(a) // 10, len(a) // 2)]
    assert alike[0] == 1 and alike[0] > alike[1] > alike[2]


def test_counts_do_not_depend_on_the_chunks(monkeypatch):
    data = bytes(range(256)) * 9
    whole = bucket_counts(data)
    monkeypatch.setattr("shopscope.llm.digest.CHUNK", 100)
    assert (bucket_counts(data) == whole).all() and whole.sum() == 3 * len(data) - 2 - 3 - 3


def test_next_document_in_id_order(docs, documents):
    rows = with_next(docs, ["doc_id", "text"]).select("doc_id", "next_doc_id").collect()
    ids = sorted(i for i, _ in documents if i is not None)
    assert sorted(map(tuple, rows)) == sorted(zip(ids, ids[1:] + ids[:1]))


def test_odd_texts(docs, no_docs, documents):
    found = dict(docs.select("doc_id", digest_column(F.col("text"))).collect())
    assert found[600] == found[601] == digest("") and len({len(d) for d in found.values()}) == 1
    assert with_next(no_docs, ["text"]).collect() == []


def test_single_document_follows_itself(spark):
    assert with_next(spark.createDataFrame([(4, "x")], "doc_id long, text string"), ["text"]).first().next_text == "x"
