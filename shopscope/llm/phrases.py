"""Phrases whose words stand together more often than apart, by a suffix tree built in parts.

Every word begins a suffix of at most four words, which ends early where a piece
of text ends.  The tree of all suffixes is cut into groups of subtrees that fit
in memory: a subtree is named by a prefix, and a prefix that begins too many
suffixes is made longer until it doesn't.  Each task builds the subtrees of one
group on its own, and reads off how often a phrase occurs as the total of the
leaves below its node.

A phrase cannot occur more often than its words or the pairs in it.  So pairs are
counted first, in trees of that depth, and the suffixes of the full tree end before
a rare word or pair.  Which ones are common, and which prefixes are long, is told by
hashed bits of a fixed size.  One taken for common by chance costs time but changes
no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.llm.scratch import write_shared

DEPTH = 4  # words of the longest phrase
BITS = 1 << 25
GROUP = 500_000  # suffixes that one task is meant to hold
LONGEST = GROUP // 8  # a prefix that begins more suffixes is made longer
CHUNK = 4 << 20  # bytes of text taken at a time

_LETTERS = bytes(range(65, 91))
_TO_PLAIN = bytes.maketrans(_LETTERS + b"\t.,;:!?\x0b\x0c\r", _LETTERS.lower() + b" " + b"\n" * 9)


def phrase_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row of words, from the words' hashes; 0 is no word."""
    keys = np.zeros(len(rows), np.uint64)
    for words in rows.T:
        keys = np.where(words > 0, keys * np.uint64(0x9E3779B97F4A7C15) + hashes[words], keys)
    return keys


def slots(keys: np.ndarray) -> np.ndarray:
    return ((keys ^ keys >> np.uint64(32)) % np.uint64(BITS)).astype(np.int64)


@dataclass(frozen=True)
class HashedSet:
    """Set of phrases that may hold a few others by chance."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = slots(keys)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def hashed_set(phrases: DataFrame) -> HashedSet:
    """The rows' ``lang`` and ``phrase`` as bits; they take 4 MB whatever the number of rows."""

    @F.pandas_udf("long")
    def slot(langs: pd.Series, texts: pd.Series) -> pd.Series:
        keys = []
        for lang, text in zip(langs, texts):
            numbers = Numbers(lang)
            row = numbers.of(text.encode().split(b" "))
            keys.append(phrase_keys(numbers.hashes(), row[None])[0])
        return pd.Series(slots(np.array(keys, np.uint64)) + 1)

    found = phrases.select(slot("lang", "phrase").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros(BITS // 8, np.uint8)
    for part, own in found:
        at = (part - 1) * len(own)
        bits[at:at + len(own)] = np.frombuffer(own, np.uint8)
    return HashedSet(bits)


def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """A language and the words of some of its texts, with ``\\n`` between pieces."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def words(lang: str) -> list[bytes]:
        sizes[lang] = 0
        return b"\n".join(waiting.pop(lang)).translate(_TO_PLAIN).replace(b"\n", b" \n ").split(b" ")

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            data = text.encode()
            waiting.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
            if sizes[lang] > CHUNK:
                yield lang, words(lang)
    for lang in list(waiting):
        yield lang, words(lang)


class Numbers(dict):
    """Numbers a language's words in the order in which they come up, from 1; ends of pieces are 0, and nothing is -1."""

    def __init__(self, lang: str = ""):
        super().__init__({b"\n": 0, b"": -1})
        self.words, self._start, self._hashes = [b""], lang.encode() + b"\n", [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return found[found >= 0]

    def hashes(self) -> np.ndarray:
        self._hashes += [xxhash.xxh64_intdigest(self._start + w) for w in self.words[len(self._hashes):]]
        return np.array(self._hashes, np.uint64)

    def phrase(self, row: np.ndarray) -> str:
        return b" ".join([self.words[i] for i in row if i]).decode()


def suffixes(numbers: np.ndarray, depth: int, joined: np.ndarray | None = None) -> np.ndarray:
    """The suffix of up to ``depth`` words that begins at each word, filled up with 0.

    ``joined`` tells for each word whether the next one may follow it in a suffix.
    """
    padded = np.concatenate([numbers, np.zeros(depth, np.int64)])
    apart = np.concatenate([np.zeros(len(numbers), bool) if joined is None else ~joined, np.ones(depth, bool)])
    found = np.stack([padded[i:len(numbers) + i] for i in range(depth)], axis=1)
    for i in range(1, depth):
        found[(found[:, i - 1] == 0) | apart[i - 1:len(numbers) + i - 1], i] = 0
    return found


def nodes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the tree node that each row of words leads to, and one row for each node."""
    node = np.zeros(len(rows), np.int64)
    for words in rows.T:  # a node is its parent and a word
        node = pd.factorize(node * (int(words.max(initial=0)) + 1) + words)[0]
    example = np.zeros(int(node.max(initial=-1)) + 1, np.int64)
    example[node] = np.arange(len(rows))
    return node, example


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all words."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Numbers] = {}
        totals: dict[str, np.ndarray] = {}
        for lang, words in chunks(frames):
            numbers = known.setdefault(lang, Numbers(lang))
            found = np.bincount(numbers.of(words), minlength=len(numbers.words))
            found[:len(totals.get(lang, ()))] += totals.get(lang, np.zeros(0, np.int64))
            totals[lang] = found
        for lang, numbers in known.items():
            words = [w.decode() for w in numbers.words[1:]]
            yield pd.DataFrame({"lang": lang, "phrase": words, "count": totals[lang][1:]}, dtype="object")

    return texts.mapInPandas(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Known:
    """What is known of shorter phrases: common words, common pairs, and prefixes too long for one group."""

    words: HashedSet
    pairs: HashedSet | None
    long: HashedSet


def grouped_suffixes(texts: DataFrame, depth: int, groups: int, known: Known) -> DataFrame:
    """All suffixes of common words, counted and dealt into groups by their shortest prefix that is not long.

    A row holds what one chunk of text has for a group: ``words``, and per
    distinct suffix the ``places`` of its words among them, its ``totals``, and the
    ``sizes`` of the prefix that named the group.
    """

    def deal(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group, size = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int8)
        for end in range(1, depth + 1):
            left = np.flatnonzero(size == 0)
            keys = phrase_keys(hashes, rows[left, :end])
            final = ~known.long.has(keys) if end < depth else np.ones(len(left), bool)
            group[left[final]], size[left[final]] = keys[final] % np.uint64(groups), end
        return group, size

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Numbers] = {}
        for lang, words in chunks(frames):
            numbers = seen.setdefault(lang, Numbers(lang))
            found = numbers.of(words)
            hashes = numbers.hashes()
            found[~known.words.has(hashes)[found]] = 0
            joined = None
            if known.pairs:
                pairs = suffixes(found, 2)
                joined = known.pairs.has(phrase_keys(hashes, pairs)) & (pairs[:, 1] > 0)
            rows = suffixes(found, depth, joined)
            rows = rows[rows[:, 1 if known.pairs is None else 2] > 0]  # shorter ones are counted already
            node, example = nodes(rows)
            rows, totals = rows[example], np.bincount(node)
            group, size = deal(hashes, rows)
            order = np.lexsort((rows[:, 1], rows[:, 0], group))
            parts = []
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(part):
                    own, places = np.unique(rows[part], return_inverse=True)
                    parts.append((lang, group[part[0]], b"\n".join([numbers.words[i] for i in own]), places.astype(np.int32).tobytes(),
                                  totals[part].astype(np.int32).tobytes(), size[part].tobytes()))
            yield pd.DataFrame(parts, columns=["lang", "group", "words", "places", "totals", "sizes"], dtype="object")

    return texts.mapInPandas(collect, "lang string, group long, words binary, places binary, totals binary, sizes binary")


def build_subtrees(parts: pd.DataFrame, shortest: int, depth: int, least: int) -> pd.DataFrame:
    """Phrases of ``shortest`` words or more in one group's subtrees, with the total of the leaves below each.

    Those found fewer than ``least`` times are left out, unless other groups
    hold suffixes that begin with them too.
    """
    numbers, rows = Numbers(), []
    for words, places in zip(parts["words"], parts["places"]):
        own = np.array([numbers[w] if w else 0 for w in words.split(b"\n")], np.int64)
        rows.append(own[np.frombuffer(places, np.int32)].reshape(-1, depth))
    rows = np.concatenate(rows)
    totals = np.frombuffer(b"".join(parts["totals"]), np.int32)
    sizes = np.frombuffer(b"".join(parts["sizes"]), np.int8)
    phrases, counts = [], []
    for size in range(shortest, depth + 1):
        below = rows[:, size - 1] > 0
        node, example = nodes(rows[below, :size])
        total = np.bincount(node, totals[below], len(example)).astype(np.int64)
        wanted = (total >= least) | (sizes[below][example] > size)
        phrases += [numbers.phrase(r) for r in rows[below][example[wanted], :size]]
        counts.append(total[wanted])
    return pd.DataFrame({"lang": parts["lang"].iloc[0], "phrase": phrases, "count": np.concatenate(counts)}, dtype="object")


def longer_counts(texts: DataFrame, depth: int, groups: int, known: Known, least: int) -> DataFrame:
    """Phrases of up to ``depth`` words that ``known`` does not count yet, with their ``count``, if that is at least ``least``."""
    shortest = 2 if known.pairs is None else 3
    parts = grouped_suffixes(texts, depth, groups, known).groupBy("lang", "group")
    counts = parts.applyInPandas(lambda part: build_subtrees(part, shortest, depth, least), "lang string, phrase string, count long")
    return write_shared(counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "phrases")


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words that occur at least ``least`` times, and the number of all words, per ``lang``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = write_shared(word_counts(texts), "words")
    words = all_words.where(F.col("count") >= least)
    groups = lambda counts: 1 + (counts.agg(F.sum("count")).first()[0] or 0) // GROUP
    is_long = F.col("count") > LONGEST
    known = Known(hashed_set(words), None, hashed_set(words.where(is_long)))
    pairs = longer_counts(texts, 2, groups(words), known, least)
    long = words.where(is_long).unionByName(pairs.where(is_long))
    known = Known(known.words, hashed_set(pairs), hashed_set(long))
    if not pairs.where(is_long).isEmpty():
        triples = longer_counts(texts, 3, groups(pairs), known, LONGEST + 1)
        known = Known(known.words, known.pairs, hashed_set(long.unionByName(triples)))
    longer = longer_counts(texts, DEPTH, groups(pairs), known, least)
    return write_shared(words.unionByName(pairs).unionByName(longer), "phrases"), all_words.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(docs: DataFrame, top: int, least: int = 30, absorbed: int = 80) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Letters A-Z are lower-cased; phrases do not cross punctuation or line ends.
    A phrase of two to four words found ``a`` times, at least ``least``, is cut
    in two where its parts, found ``l`` and ``r`` times, say least for it: the
    score is a million times the share ``2 a / (l + r)``, rounded down.  A phrase
    is dropped if a longer one holds it in ``absorbed`` per cent of its places or
    more.  Equal scores are sorted by ``a``, then by the phrase's bytes.  A null
    language is ``und``, a null text is empty, and repeated rows count each time.
    """
    counts, sizes = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("size", F.size(words))
    found = phrases.where("size > 1").select("lang", "phrase", F.col("count").alias("a"), "size", words.alias("words"))

    joined = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = found.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"),
                       joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    inner = found.where("size > 2").select("lang", "a", "size", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("inner"))
    inner = inner.select("lang", "a", "words", "inner", F.explode(F.expr("sequence(1, size - inner + 1)")).alias("at"))
    inner = inner.groupBy("lang", joined(F.col("at"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * absorbed))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
