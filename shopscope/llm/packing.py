"""Packing tokenized documents into training sequences of a fixed length.

Every partition keeps a fixed number of open windows.  A document goes into
the window it fills best.  When none has room, the fullest window is topped up
with the document's head and closed, and the rest is placed anew.  At the end
of the partition the windows still open are merged.  What then remains of less
than one sequence is cut into sequences whose lengths are powers of two, so no
sequence needs padding.

Memory holds the open windows and one batch of documents, whatever the size of
the partition, and no row is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscope.llm.bpe import byte_letters

SEQUENCE = 2048
OPEN_WINDOWS = 16
END_OF_DOCUMENT = 1
ID_BYTES = 4
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# How byte-level tokenizers of this kind split a text before merging.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
LONG_SPACE = re.compile(r"\s{100000}")  # more than the fast encoder's patterns can step back over
LETTER_KINDS = {"a": r"\p{L}", "1": r"\p{N}", "!": r"[^\s\p{L}\p{N}]"}  # an example of each kind and its pattern


class Tokens:
    """Token ids of texts by a byte-level tokenizer, described by a JSON file's text.

    The ids must follow the order of the merges.  Texts with characters that
    the fast encoder would split otherwise, or with very long white space, go to
    the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer, described = Tokenizer.from_str(definition), json.loads(definition)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        one_byte = {bytes([b]): b for b in range(256)}
        self.kinds = {example: tiktoken.Encoding(example, pat_str=pattern, mergeable_ranks=one_byte, special_tokens={})
                      for example, pattern in LETTER_KINDS.items()}
        self.plain: dict[str, bool] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if (text.isascii() or all(map(self._is_plain, set(text)))) and not LONG_SPACE.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _is_plain(self, letter: str) -> bool:
        """Whether both encoders count this character as the same kind."""
        if letter not in self.plain:
            self.plain[letter] = all(
                (len(self.tokenizer.pre_tokenizer.pre_tokenize_str(x + letter + x)) == 1) == bool(kind.encode_ordinary(letter))
                for x, kind in self.kinds.items())
        return self.plain[letter]


@lru_cache(maxsize=2)
def _tokens(definition: str) -> Tokens:
    return Tokens(definition)


class Packer:
    """Places documents in windows of ``size`` tokens; closed windows' pieces collect in ``rows``."""

    def __init__(self, first_sequence: int, size: int = SEQUENCE, windows: int = OPEN_WINDOWS) -> None:
        self.size, self.next_sequence = size, first_sequence
        self.windows: list[list[tuple]] = [[] for _ in range(windows)]
        self.used = [0] * windows
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0
        while total - start >= self.size:
            self._close([(doc_id, start, ids[start * ID_BYTES:(start + self.size) * ID_BYTES], total)])
            start += self.size
        while start < total:
            left = total - start
            roomy = [i for i, used in enumerate(self.used) if used + left <= self.size]
            best = max(roomy or range(len(self.used)), key=self.used.__getitem__)
            taken = min(left, self.size - self.used[best])
            self.windows[best].append((doc_id, start, ids[start * ID_BYTES:(start + taken) * ID_BYTES], total))
            self.used[best] += taken
            start += taken
            if self.used[best] == self.size:
                self._close(self.windows[best])
                self.windows[best], self.used[best] = [], 0

    def finish(self) -> None:
        """Merge the open windows into full sequences, then into ones of a power of two."""
        left, pieces = sum(self.used), [p for w in self.windows for p in w][::-1]
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1)) if left < self.size else self.size
            left -= room
            merged = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                taken = min(room, len(ids) // ID_BYTES)
                merged.append((doc_id, start, ids[:taken * ID_BYTES], total))
                if taken * ID_BYTES < len(ids):
                    pieces.append((doc_id, start + taken, ids[taken * ID_BYTES:], total))
                room -= taken
            self._close(merged)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, length, ids, total, self.next_sequence, offset))
            offset += length
        self.next_sequence += 1


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; others are ignored) into sequences of at most ``size`` tokens.

    Each document is its token ids followed by ``END_OF_DOCUMENT``; null and
    empty texts are that id alone.  Returns one row per piece of a document:
    its place in the document (``start``, ``length``), its ``ids`` as
    little-endian 32-bit integers, the document's ``doc_tokens``, and its place
    in a sequence (``sequence_id``, ``offset``).  Sequences are full or have a
    power of two as length.  Repeated rows are packed each for itself.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    columns = [c.split()[0] for c in SCHEMA.split(", ")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, packer = _tokens(definition), Packer(TaskContext.get().partitionId() << 40, size, windows)

        def closed() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(None if pd.isna(doc_id) else int(doc_id), tokens.encode(text or "") + end)
                if len(packer.rows) >= 2000:
                    yield closed()
        packer.finish()
        yield closed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(packed, SCHEMA)
