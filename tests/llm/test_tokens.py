"""Encoding against the tokenizers library, and packing put together again."""

import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from shopscope.llm.bpe import encode_column, text_encoder
from shopscope.llm.packing import END_OF_DOCUMENT, SEQUENCE, Tokens, pack


def path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_random_words_and_characters():
    file, rng = path("word_bpe_49k.json"), random.Random(3)
    known, encoder = Tokenizer.from_file(file), text_encoder(open(file, encoding="utf-8").read())
    texts = ["".join(rng.choice("abcdehiklnorst") for _ in range(rng.randrange(1, 20))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x600), rng.randrange(0x900, 0x3000)]))
                      for _ in range(40)) for _ in range(300)]
    for text in texts + ["İ ΑΣ e\u0301", "<|startoftext|>Don't<|endoftext|>", "'s 'S ''s"]:
        pieces, ids = next(encoder.encode([text])), known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist() == ids
        assert " ".join(p[2] for p in pieces) == known.decode(ids, skip_special_tokens=False)


def test_very_long_words():
    file, rng = path("word_bpe_49k.json"), random.Random(5)
    known, encoder = Tokenizer.from_file(file), text_encoder(open(file, encoding="utf-8").read())
    for text in ("a" * 80_000, "".join(rng.choices("abcdeorst", k=80_000))):
        started = time.monotonic()
        (_, ids, _), = next(encoder.encode([text]))
        assert time.monotonic() - started < 10  # copying the walk's state for each letter takes far longer
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_very_long_white_space():
    file = path("byte_bpe_50k.json")
    known, tokens = Tokenizer.from_file(file), Tokens(open(file, encoding="utf-8").read())
    for text in (" " * 2_000_000 + "a", "b" + "\n" * 2_000_000 + "é c"):
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_documents_are_encoded_and_decoded_like_the_library(docs, documents):
    file = path("word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    found = docs.select("doc_id", "text", encode_column(F.col("text"), file).alias("c")).select("doc_id", "text", "c.*").collect()
    assert len(found) == len(documents)
    for row in found:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == known.decode(ids, skip_special_tokens=False)


def test_packed_pieces_make_up_the_documents(docs, documents):
    file = path("byte_bpe_50k.json")
    known = Tokenizer.from_file(file)
    rows = pack(docs.dropDuplicates(["doc_id"]), file).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in dict(documents).items():
        wanted = known.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
        own = sorted(pieces[doc_id])
        assert np.frombuffer(b"".join(p[1] for p in own), "<u4").tolist() == wanted
        assert [p[0] for p in own] == [sum(len(q[1]) // 4 for q in own[:i]) for i in range(len(own))]
        assert {p[2] for p in own} == {len(wanted)}
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        total = sum(p[1] for p in parts)
        assert total <= SEQUENCE and total & (total - 1) == 0


def test_no_documents(no_docs):
    assert pack(no_docs, path("byte_bpe_50k.json")).collect() == []
