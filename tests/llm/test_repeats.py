from collections import Counter

import pandas as pd
import pytest

from shopscope.llm import repeats
from shopscope.llm.repeats import text_without_repeats, without_repeats


def plain_cut(texts, length):
    """Kept bytes and number of removed parts of each text, by counting every window."""
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(t, gone) if not g), len(bytes(gone).replace(b"\0", b" ").split())


@pytest.mark.parametrize("length, many", [(200, 5000), (40, 5000), (40, 2)])
def test_against_counting_every_window(docs, documents, monkeypatch, length, many):
    monkeypatch.setattr("shopscope.llm.repeats.MANY_RUNS", many)
    found = without_repeats(docs.select("doc_id", "text", "kept"), length).select("doc_id", "kept", "removed_spans").collect()
    wanted = [(i, *cut) for (i, _), cut in zip(documents, plain_cut([(t or "").encode() for _, t in documents], length))]
    assert sorted(map(str, wanted)) == sorted(str((r[0], bytes(r[1]), r[2])) for r in found)


def test_texts_stay_valid(docs, documents):
    cut = text_without_repeats(docs.withColumnRenamed("value", "n_chars"))
    assert cut.columns == ["doc_id", "text", "n_chars", "kept"]
    rows = cut.collect()
    assert len(rows) == len(documents) and all(len(r.text) == r.n_chars for r in rows)


def test_no_documents(no_docs):
    assert without_repeats(no_docs).collect() == []


def test_a_large_batch_of_runs_is_compared_in_parts(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", 500)
    compared, whole = [], repeats.repeated_windows
    monkeypatch.setattr(repeats, "repeated_windows", lambda runs, length: compared.append(runs["content"].map(len).sum()) or whole(runs, length))
    # Made-up runs: each anchor has two that share their first 30 bytes.
    rows = [(a, True, 2 * a + i, 0, b"%030d" % a + bytes([65 + i]) * 10) for a in range(200) for i in range(2)]
    runs = pd.DataFrame(rows, columns=["anchor", "single", "key", "first", "content"])
    found = pd.concat(repeats._compare(iter([runs[:0], runs]), 30))
    assert sorted(found["key"]) == list(range(400)) and not found["first"].any()
    assert sum(compared) == 400 * 40 and max(compared) <= 500 * (repeats.SHARDS + 1)
