"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form groups.

Equal fingerprints are merged first, so copies cost one row each.  Two
fingerprints within ``max_bits`` bits agree on all but ``max_bits`` of their
eight bytes.  Every fingerprint is therefore sent to one shard for each choice
of bytes to leave out, and a shard holds fingerprints that agree on all other
bytes: at most ``256 ** max_bits`` of them, however large the corpus.  Each
shard is searched with a BK-tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.components import connected_components
from shopscope.llm.scratch import write_shared
from shopscope.llm.texts import each_text

SEED = 42
CHUNK = 100_000  # shingles hashed at a time, so that a very long text needs little memory
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased and words are split at ASCII white space.  Repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1]
    ends = ends[width - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        for i, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[8 * i:8 * i + 8] += np.bincount(column, minlength=256) @ BITS_OF_BYTE
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """:func:`simhash` of every text, as signed 64-bit integers."""
    return np.fromiter((simhash(t, shingle_words) for t in each_text(texts)), np.uint64, len(texts)).view(np.int64)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a (signed) long; a null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(simhashes(texts, shingle_words))

    return hashed(text)


class BkTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored values at most ``radius`` bits away; only edges that can lead to one are followed."""
        pending = [self.root] if self.root else []
        while pending:
            found, children = pending.pop()
            distance = (value ^ found).bit_count()
            if distance <= radius:
                yield found
            pending += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect a shard's fingerprints; fewer than it has members."""
    tree, parent = BkTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in values:
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                yield value, other
        tree.add(value)


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of all shards in a partition that is sorted by shard."""
    kept = [np.zeros(0, np.int64)] * 3

    def linked(left_out: np.ndarray, shard: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero((np.diff(left_out) != 0) | (np.diff(shard) != 0)) + 1
        bounds = np.concatenate([[0], new, [len(value)]])
        several = np.flatnonzero(np.diff(bounds) > 1)
        found = [link for i in several for link in _shard_links(value[bounds[i]:bounds[i + 1]].view(np.uint64).tolist(), radius)]
        pairs = np.array(found, np.uint64).view(np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["x", "y"])

    for batch in batches:
        rows = [np.concatenate([k, batch.column(i).to_numpy(zero_copy_only=False)]) for i, k in enumerate(kept)]
        if not len(rows[0]):
            continue
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        kept = [r[cut:] for r in rows]
        if cut:
            yield linked(*[r[:cut] for r in rows])
    if len(kept[0]):
        yield linked(*kept)


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``x``, ``y`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one distinct long per row in its only column.  The
    links leave out pairs that are connected anyway within a shard.
    """
    value = F.col(fingerprints.columns[0])
    masks = [sum(0xFF << (8 * i) for i in range(8) if i not in out) for out in combinations(range(8), max_bits)]
    shards = F.array(*[
        F.struct(F.lit(i).cast("long").alias("left_out"), value.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("shard"))
        for i, m in enumerate(masks)])
    sharded = fingerprints.select(F.explode(shards).alias("s"), value.alias("value")).select("s.left_out", "s.shard", "value")
    return (sharded.repartition("left_out", "shard").sortWithinPartitions("left_out", "shard")
            .mapInArrow(lambda batches: _links(batches, max_bits), "x long, y long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id of the group.  Null and empty
    texts have fingerprint 0 and are grouped like any other.  Rows without a
    doc_id take part in a group but never name it; a group of such rows only
    has a null component_id.  ``max_bits`` is at most 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    hashed = write_shared(docs.select(F.col("doc_id"), fingerprint(F.col("text"), shingle_words).alias("value")), "fingerprints")
    groups = write_shared(hashed.groupBy("value").agg(F.min("doc_id").alias("first")), "groups")
    components = connected_components(
        fingerprint_links(groups.select("value"), max_bits).select(F.col("x").alias("a"), F.col("y").alias("b")))
    named = components.join(groups, F.col("node") == F.col("value")).select("value", "first", "component")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component").select("value", "smallest")
    resolved = groups.join(named, "value", "left").select("value", F.coalesce("smallest", "first").alias("component_id"))
    return hashed.join(write_shared(resolved, "components"), "value").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each group stays.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    dropped = near_duplicates(docs, shingle_words, max_bits).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
