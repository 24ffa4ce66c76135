"""Toxicity scores from two word models, one per class, with Kneser-Ney backoff.

Each class counts in how many labelled documents a word, or a pair of
neighbouring words, occurs.  In scripts without spaces every character is a
word, so pairs are what tells their words apart.  Counts are discounted.  Pairs
back off to their class's words, and words of both classes back off to one shared
distribution: after how many different words each word occurs in the whole corpus.

The vocabulary is what more than ``DISCOUNT`` toxic documents hold, so it grows
with them.  All other words count as one, also before a word, and each class has a
chance for it, too.

Most words of a toxic text are ordinary.  A text is therefore compared under the
ordinary model and under a mixture that takes a share of its words from the toxic
model; the difference of the log-likelihoods is divided by the number of words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, count, repeat
from math import log
from zlib import compress, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.folds import CALIBRATION, training_labels
from shopscope.llm.scratch import write_shared
from shopscope.llm.texts import each_text, few_texts

MAX_LABELS = 200_000  # labelled documents to learn from, at most; chosen by a hash of their id
DISCOUNT = 2  # documents
TOXIC_SHARE = 0.05  # of the words in a toxic text
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# ASCII and Latin-1 characters other than letters, and the blocks of punctuation and symbols.
BETWEEN_WORDS = r"\x00-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\xd7\xf7\u2000-\u2bff\u3000-\u303f\uff00-\uff20\U0001f000-\U0001faff"
WORD = re.compile(f"[{UNSPACED}]|[^{BETWEEN_WORDS}{UNSPACED}]+")
ASCII_LETTERS = {c: chr(c) if WORD.match(chr(c)) else " " for c in range(128)}  # everything else becomes a space
OTHER = ""  # stands for all words outside the vocabulary
PART_WORDS = 256  # whose preceding words are merged together
MAX_PAIRS = 1_000_000  # different neighbours that a task holds before it passes them on
MAX_COUNTS = 200_000  # that a task holds before it passes them on to be added up


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; null counts as empty."""
    text = (text or "").lower()
    return text.translate(ASCII_LETTERS).split() if text.isascii() else WORD.findall(text)


def count_documents(texts: Iterable[str | None]) -> Counter[str]:
    """In how many texts each word and pair (``a b``) occurs.

    ``OTHER`` counts all words, each once per text, and ``a`` with a space at its
    end counts the different words after ``a`` in each text.
    """
    counts: Counter[str] = Counter()
    for text in texts:
        found = words(text)
        single, pairs = set(found), set(zip(found, found[1:]))
        counts[OTHER] += len(single)
        for held in (single, map(" ".join, pairs), [first + " " for first, _ in pairs]):
            counts.update(held)
    return counts


def word_chances(counts: Mapping[str, int], shared: Mapping[str, float]) -> dict[str, float]:
    """One class's chance of each word of ``shared``, the distribution that it backs off to."""
    total = counts.get(OTHER, 0) + 1
    own = {w: counts.get(w, 0) for w in shared if w != OTHER}
    freed = 1 + sum(min(n, DISCOUNT) for n in own.values())
    kept = {w: max(n - DISCOUNT, 0) for w, n in own.items()}
    kept[OTHER] = total - freed - sum(kept.values())
    return {w: (n + freed * shared[w]) / total for w, n in kept.items()}


def pair_chances(counts: Mapping[str, int], single: Mapping[str, float], pairs: Iterable[str]) -> dict[str, float]:
    """One class's chance of the second word of each pair after the first.

    Under ``a`` with a space at its end: the factor for the chance of words that form no known pair with ``a``.
    """
    kept = {p: max(counts.get(p, 0) - DISCOUNT, 0) for p in pairs}
    used: Counter[str] = Counter()
    for pair, n in kept.items():
        used[pair[:pair.index(" ") + 1]] += n
    free = {first: (counts.get(first, 0) - n + 1) / (counts.get(first, 0) + 1) for first, n in used.items()}
    chances = dict(free)
    for pair, n in kept.items():
        first, second = pair.split(" ")
        chances[pair] = n / (counts.get(first + " ", 0) + 1) + free[first + " "] * single[second]
    return chances


def _mixture(ratio: float) -> float:
    return log(1 - TOXIC_SHARE + TOXIC_SHARE * ratio)


Known = dict[str, tuple[float, float, dict[str, float] | None]]


def by_first_word(ratios: Mapping[str, float]) -> Known:
    """Per word: its ratio and that ratio's log-likelihood difference, and the ratios of words known to follow it."""
    found: Known = {e: (r, _mixture(r), None) for e, r in ratios.items() if " " not in e}
    same = {w: w for w in found}  # one string for each word, however many pairs it ends
    for expression, ratio in ratios.items():
        if " " in expression:
            first, second = expression.split(" ")
            if found[first][2] is None:
                found[first] = (*found[first][:2], {})
            found[first][2][same[second]] = ratio
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """How many times likelier each expression is in toxic documents, by its first word, and the scale of the score.

    Every Python worker holds a model, so it is kept in the one form that scoring needs.
    """

    known: Known
    weights: tuple[float, float] = (0.0, 0.0)

    def compare(self, text: str | None) -> float:
        """Length-normalised difference of the toxic and the ordinary log-likelihood; 0 for a text without words."""
        found, known = words(text), self.known
        total, followers = 0.0, None
        for word, (ratio, difference, next_followers) in zip(found, map(known.get, found, repeat(known[OTHER]))):
            if followers and word in known:
                difference = _mixture(followers[word] if word in followers else ratio * followers[""])
            total += difference
            followers = next_followers
        return total / len(found) if found else 0.0

    def compare_all(self, texts: pa.Array) -> np.ndarray:
        """:meth:`compare` for every text."""
        return np.fromiter(map(self.compare, each_text(texts)), float, len(texts))

    def score_text(self, text: Column) -> Column:
        """Probability that each text is toxic."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(_chance(self.compare_all(texts), np.array(self.weights)))

        return scored(text)


def word_models(toxic: Mapping[str, int], ordinary: Mapping[str, int], preceding: Mapping[str, int]) -> ToxicityModel:
    """Compare two classes' counts; ``preceding`` says after how many different words each word occurs."""
    total = sum(preceding.values())
    shared = {w: n / total for w, n in preceding.items()}
    pairs = [e for e in toxic if " " in e and not e.endswith(" ")]
    chances = []
    for counts in (toxic, ordinary):
        single = word_chances(counts, shared)
        chances.append(single | pair_chances(counts, single, pairs))
    return ToxicityModel(by_first_word({e: chance / chances[1][e] for e, chance in chances[0].items()}))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Fit both word models and the score on ``docs`` (``doc_id``, ``text``) and ``labels.toxic``.

    The shared distribution covers every document.  The class counts and the
    scale of the score use up to ``max_labels`` labelled documents.  Without
    labels both models are equal and every score is the same.
    """
    chosen = write_shared(training_labels(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels), "labels")
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "fold")
    training = labelled.where(F.col("fold") != CALIBRATION)
    toxic = _count(training.where("label = 1"))
    model = word_models(toxic, _count_known(training.where("label = 0"), toxic), _preceding_words(docs, toxic))
    return replace(model, weights=_fit_scale(labelled.where(F.col("fold") == CALIBRATION), model))


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str | None]]:
    for batch in batches:
        yield from few_texts(batch.column("text"))


def _count(docs: DataFrame) -> dict[str, int]:
    """Documents that hold each expression, for those in more than ``DISCOUNT`` documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for texts in _few_texts(batches):
            counts.update(count_documents(texts))
            if len(counts) > MAX_COUNTS:
                yield pa.record_batch({"expression": list(counts), "documents": list(counts.values())})
                counts.clear()
        if counts:
            yield pa.record_batch({"expression": list(counts), "documents": list(counts.values())})

    sums = (docs.select("text").mapInArrow(counted, "expression string, documents long")
            .groupBy("expression").agg(F.sum("documents").alias("documents")))
    found = sums.where((F.col("documents") > DISCOUNT) | (F.col("expression") == OTHER)).toArrow()
    return dict(zip(found["expression"].to_pylist(), found["documents"].to_pylist()))


def _vocabulary(expressions: Iterable[str]) -> dict[str, int]:
    """Place of each single word among ``expressions``; ``OTHER`` comes first."""
    return {w: i for i, w in enumerate([OTHER, *sorted(e for e in expressions if e != OTHER and " " not in e)])}


def _numbered(texts: list[str | None], places: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the number of every word in ``texts``, and the place in the vocabulary that each number stands for."""
    found = [words(t) for t in texts]
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    word = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64)
    text = np.repeat(np.arange(len(found)), np.fromiter(map(len, found), np.int64))
    return text, word, np.fromiter(map(places.get, numbers, repeat(0)), np.int64, len(numbers))


def _find(numbers: np.ndarray, ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number would stand in ``ascending``, and whether it does."""
    at = np.searchsorted(ascending, numbers)
    return at, ascending[np.minimum(at, len(ascending) - 1)] == numbers if len(ascending) else np.zeros(len(at), bool)


def _count_known(docs: DataFrame, expressions: Iterable[str]) -> dict[str, int]:
    """What :func:`count_documents` finds in ``docs`` for ``OTHER`` and the given expressions.

    An expression is one number: the first word's place times the size of the vocabulary, plus the second word's place.
    """
    places = _vocabulary(expressions)
    size = len(places)
    named = {0: OTHER}
    for expression in expressions:
        first, second = expression.split(" ") if " " in expression else (OTHER, expression)
        if first in places:  # what follows a word outside the vocabulary is not asked for
            named[places[first] * size + places[second]] = expression
    known = np.array(sorted(named), np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(known), np.int64)
        for texts in _few_texts(batches):
            text, word, place = _numbered(texts, places)
            different = max(len(place), 1)
            single = np.unique(text * different + word)
            pairs = np.unique(((text[1:] * different + word[:-1]) * different + word[1:])[text[1:] == text[:-1]])
            first, second = place[pairs // different % different], place[pairs % different]
            documents[0] += len(single)
            for held in (place[single % different], first * size, (first * size + second)[(first > 0) & (second > 0)]):
                at, found = _find(held[held > 0], known)
                documents += np.bincount(at[found], minlength=len(known))
        held = np.flatnonzero(documents)
        yield pa.record_batch({"expression": known[held], "documents": documents[held]})

    sums = (docs.select("text").mapInArrow(counted, "expression long, documents long")
            .groupBy("expression").agg(F.sum("documents").alias("documents"))).toArrow()
    return dict(zip(map(named.get, sums["expression"].to_pylist()), sums["documents"].to_pylist()))


def _preceding_words(docs: DataFrame, toxic: Mapping[str, int]) -> dict[str, int]:
    """After how many different words each word of the vocabulary occurs in the corpus, plus one.

    A pair of neighbours is one number: the word's place times the size of the vocabulary, plus the rank of the
    word before.  Tasks pass sorted pairs on as compressed differences, of little more than a byte each.  Pairs in
    ``toxic`` are known to occur in ``docs``, so only the others are passed on.
    """
    places = _vocabulary(toxic)
    size = len(places)
    rank = np.empty(size, np.int64)  # frequent words lie close together
    rank[np.argsort([-toxic.get(w, 0) for w in places], kind="stable")] = np.arange(size)
    neighbouring = [e.split(" ") for e in toxic if " " in e and not e.endswith(" ")]
    certain = np.array(sorted(places[word] * size + rank[places[before]] for before, word in neighbouring), np.int64)

    def packed(pairs: np.ndarray) -> pa.RecordBatch:
        part, first = np.unique(pairs // (size * PART_WORDS), return_index=True)
        return pa.record_batch({"part": part, "pairs": [pack_sorted(p) for p in np.split(pairs, first[1:])]})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, more, held = np.empty(0, np.int64), [], 0
        for texts in _few_texts(batches):
            text, word, place = _numbered(texts, places)
            known = place[word]
            found = np.unique((known[1:] * size + rank[known[:-1]])[text[1:] == text[:-1]])
            more.append(found[~_find(found, certain)[1]])
            held += len(more[-1])
            if held > MAX_PAIRS:
                pairs, more, held = np.unique(np.concatenate([pairs, *more])), [], 0
                if len(pairs) > MAX_PAIRS:
                    yield packed(pairs)
                    pairs = pairs[:0]
        if len(pairs := np.unique(np.concatenate([pairs, *more]))):
            yield packed(pairs)

    def counted(part: pd.DataFrame) -> pd.DataFrame:
        pairs = np.unique(np.concatenate([unpack_sorted(p) for p in part["pairs"]]))
        word, different = np.unique(pairs // size, return_counts=True)
        return pd.DataFrame({"word": word, "different": different})

    seen = docs.select("text").mapInArrow(neighbours, "part long, pairs binary")
    sums = seen.groupBy("part").applyInPandas(counted, "word long, different long").toArrow()
    found = dict(zip(sums["word"].to_pylist(), sums["different"].to_pylist()))
    known_before = np.bincount(certain // size, minlength=size)
    return {w: 1 + int(known_before[i]) + found.get(i, 0) for w, i in places.items()}


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Compressed differences of ascending 64-bit integers; their equal bytes stand together, most of them zero."""
    return compress(np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _chance(compared: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * compared, -30, 30)))


def _fit_scale(labelled: DataFrame, model: ToxicityModel, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the labels on the compared likelihoods of documents that no class count has seen."""

    @F.arrow_udf("double")
    def compared(texts: pa.Array) -> pa.Array:
        return pa.array(model.compare_all(texts))

    weights = np.zeros(2)
    rows = labelled.select("label", compared("text").alias("compared")).toPandas()
    if not len(rows):
        return 0.0, 0.0
    x, y = np.column_stack([np.ones(len(rows)), rows["compared"]]), rows["label"].to_numpy(float)
    penalty = np.diag([1e-6, 1e-3])
    for _ in range(steps):
        p = _chance(x[:, 1], weights)
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty @ weights)
        weights = weights + step * min(1.0, 50 / max(np.abs(step).max(), 1e-12))
        weights[1] = max(weights[1], 0.0)  # more toxic words never make a text less toxic
    return float(weights[0]), float(weights[1])
