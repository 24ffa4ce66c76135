"""Removing every passage that occurs more than once in a corpus, to the byte.

A window is a string of ``length`` bytes; a byte is removed if some window over
it also starts anywhere else.  Comparing all windows would shuffle many times
the corpus, so they are first gathered into runs:

1. A window's anchor is the shorter string within it with the smallest hash.
   It depends on the window's bytes only, so equal windows have equal anchors
   at the same place.  Neighbouring windows mostly share their anchor and form
   a run.
2. Runs whose anchor occurs once hold no repeated window and are done.
3. Runs that are equal as a whole hold repeated windows only and are done.
4. What is left, mostly the ends of repeated passages, is compared byte by
   byte among the runs with the same anchor: each task sorts shards of them
   into Burrows-Wheeler transforms and merges these.  Anchors with very many
   different runs are compared by the hashes of their windows instead, so that
   no task has to hold all their runs.

Anchors, runs and the windows of very common anchors are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.scratch import write_shared
from shopscope.llm.transforms import repeated_starts

LENGTH = 200
CHUNK = 1 << 20  # windows of a text hashed at a time
MANY_RUNS = 5_000  # different runs of an anchor that one task still compares
SHARD = 1 << 19  # bytes of runs in one transform
SHARDS = 2  # merged at a time, or as many as the runs of one anchor need
END = b"\xff"  # stands between runs; no byte of a text in UTF-8 has this value
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, at least ``size`` of each."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(2 * size, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.multiply.accumulate(factors)
    return _POWERS


class Hashes:
    """Hashes of any substrings of a text, from one running sum."""

    def __init__(self, data: bytes) -> None:
        self.up, down = _powers(len(data) + 1)
        terms = _BYTE_VALUES[np.frombuffer(data, np.uint8)] * down[:len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.up[:len(self.sums)][starts]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(29)

    def every(self, length: int) -> np.ndarray:
        """Hash of the string of ``length`` bytes at each place."""
        return self.of(slice(0, len(self.sums) - length), slice(length, None))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    filled = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(filled, axis=1).ravel()
    after = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def runs_of(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: first window, end of the last one's start, anchor hash, run hash."""
    part = max(length // 2, 1)
    for at in range(0, len(data) - length + 1, CHUNK):
        hashes = Hashes(data[at:at + CHUNK + length - 1])
        anchors = hashes.every(part)
        places = np.arange(len(anchors), dtype=np.uint64)
        low = np.uint64((1 << 24) - 1)
        place = (_smallest(anchors & ~low | places, length - part + 1) & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        stop = np.append(first[1:], len(place))
        yield first + at, stop + at, anchors[place[first]].view(np.int64), hashes.of(first, stop + length - 1).view(np.int64)


def _runs(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    names, rows, count = ["key", "first", "stop", "anchor", "run"], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            for found in runs_of(text.encode(), length):
                rows.append((np.full(len(found[0]), key), *found))
                count += len(found[0])
            if count > 50_000:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows)))))
                rows, count = [], 0
    if rows:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows)))))


def _contents(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The bytes of the runs listed beside each text."""
    for batch in batches:
        for text, runs in zip(batch["text"], batch["runs"]):
            data = text.encode()
            rows = [(r["anchor"], r["many"], r["single"], r["key"], r["first"], data[r["first"]:r["stop"] + length - 1]) for r in runs]
            yield pd.DataFrame(rows, columns=["anchor", "many", "single", "key", "first", "content"])


def _windows(content: Column, length: int) -> Column:
    """Hash of every window of a run."""

    @F.pandas_udf("array<long>")
    def hashed(contents: pd.Series) -> pd.Series:
        return pd.Series([Hashes(c).every(length).view(np.int64) for c in contents], dtype="object")

    return hashed(content)


def repeated_windows(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """``key`` and ``first`` byte of the windows in single ``runs`` that another place in ``runs`` holds too."""
    sizes = runs["content"].map(len).to_numpy() + 1
    shard = np.cumsum(sizes) // max(SHARD, -(-int(sizes.sum()) // 255))
    found = []
    for number, own in enumerate(np.split(np.arange(len(runs)), np.flatnonzero(np.diff(shard)) + 1)):
        found.append((own, END.join([*runs["content"].iloc[own], b""])))
    rows = []
    for (own, data), starts in zip(found, repeated_starts([d for _, d in found], length)):
        begins = np.cumsum(sizes[own]) - sizes[own]
        run = np.searchsorted(begins, starts, side="right") - 1
        offset = starts - begins[run]
        hit = (offset + length < sizes[own][run]) & runs["single"].to_numpy()[own][run]
        picked = runs.iloc[own[run[hit]]]
        rows.append(pd.DataFrame({"key": picked["key"].to_numpy(), "first": picked["first"].to_numpy() + offset[hit]}))
    return pd.concat(rows)


def _parts(runs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``runs`` in order, in parts of about a quarter of a shard."""
    number = runs["content"].map(len).cumsum().to_numpy() * 4 // SHARD
    return (part for _, part in runs.groupby(number))


def _compare(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """:func:`repeated_windows` of a partition that is sorted by anchor, some anchors at a time.

    Comparing takes about a hundred times the memory of the runs, so a batch is not taken as a whole.
    """
    kept: list[pd.DataFrame] = []
    size = 0
    for part in chain.from_iterable(map(_parts, batches)):
        kept.append(part)
        size += int(part["content"].map(len).sum())
        if size > SHARD * SHARDS:
            rows = pd.concat(kept, ignore_index=True)
            last = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
            if not last.all():
                yield repeated_windows(rows[~last], length)
            kept, size = [rows[last]], int(rows["content"][last].map(len).sum())
    if kept:
        yield repeated_windows(pd.concat(kept, ignore_index=True), length)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per ``key`` of ``texts`` (``key``, ``text``): ``spans``, the parts made of repeated windows.

    Spans hold the ``first`` byte and the ``end`` and may overlap.  Keys of
    texts without one are left out.
    """
    long_enough = texts.where(F.octet_length("text") >= length)
    runs = long_enough.mapInPandas(lambda b: _runs(b, length), "key long, first long, stop long, anchor long, run long")
    common = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("anchor")
    repeated = write_shared(runs.join(write_shared(common, "anchors"), "anchor"), "runs")
    kinds = write_shared(repeated.groupBy("anchor", "run").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "stop")).alias("place")), "kinds")
    whole = repeated.join(kinds.where(F.col("copies") > 1).select("anchor", "run"), ["anchor", "run"]).select(
        "key", "first", (F.col("stop") + (length - 1)).alias("end"))

    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), F.min("copies").alias("fewest")).where(
        (F.col("runs") > 1) & (F.col("fewest") == 1))
    open_runs = kinds.join(several, "anchor").select("place.*", F.struct(
        "anchor", (F.col("runs") > MANY_RUNS).alias("many"), (F.col("copies") == 1).alias("single"), "place.*").alias("run"))
    listed = open_runs.groupBy("key").agg(F.collect_list("run").alias("runs"))
    contents = write_shared(texts.dropDuplicates(["key"]).join(listed, "key").select("text", "runs").mapInPandas(
        lambda b: _contents(b, length),
        "anchor long, many boolean, single boolean, key long, first long, content binary"), "contents")
    few = contents.where(~F.col("many")).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        lambda b: _compare(b, length), "key long, first long")
    each = contents.where("many").select("key", "first", "single", F.posexplode(_windows(F.col("content"), length)).alias("at", "window"))
    twice = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("window")
    many = each.where("single").join(twice, "window").select("key", (F.col("first") + F.col("at")).alias("first"))
    spans = whole.unionByName(few.unionByName(many).select("key", "first", (F.col("first") + length).alias("end")))
    return spans.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def kept_bytes(data: bytes, spans: list) -> tuple[bytes, int]:
    """What is left of a text without its spans, and how many separate parts that removes."""
    kept, at, parts = [], 0, 0
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if first > at or not parts:
            kept.append(data[at:first])
            parts += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), parts


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` plus ``kept`` (binary) and ``removed_spans``: each text without its repeated passages.

    A null text counts as empty.  Repeated rows repeat each other's text and
    lose it if it has ``length`` bytes.  Columns named ``kept`` or
    ``removed_spans`` are replaced.
    """
    docs = docs.drop("kept", "removed_spans")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, length)

    @F.pandas_udf("kept binary, removed_spans long")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [kept_bytes((t or "").encode(), [] if s is None else list(s)) for t, s in zip(text, found)]
        return pd.DataFrame(rows, columns=["kept", "removed_spans"])

    joined = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(
        spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left")
    return joined.withColumn("_cut", cut("text", "_spans")).select(*docs.columns, "_cut.*")


def text_without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; ``n_chars`` follows where it exists.

    Characters of which a passage covers only some bytes go as a whole.
    Documents of which nothing is left stay, with an empty text.
    """

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: b.decode(errors="ignore")).astype("object")

    cut = without_repeats(docs, length).withColumn("text", decoded("kept"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
