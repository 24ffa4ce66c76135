"""Quality scores from document statistics, by kernel ridge regression.

A document is described by a few statistics of its letters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, so a linear
ridge fit on them is a kernel fit whose cost does not grow with the number of
labelled documents: each partition sums its own normal equations, and only the
sums leave it.  Isotonic regression on documents kept out of the fit turns the
fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.folds import CALIBRATION, training_labels
from shopscope.llm.scratch import write_shared
from shopscope.llm.texts import each_text

STATISTICS = (
    "log_bytes", "log_words", "lower", "upper", "digits", "spaces", "newlines", "sentence_marks", "other_symbols",
    "non_ascii", "word_length", "distinct_words", "repeated_next_word", "distinct_lines", "words_per_line", "capital_words",
)
_KINDS = np.full(256, 7)  # other symbols
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                                  b".,;:'\"?()-")):
    _KINDS[list(_members)] = _kind
_KINDS[128:] = 6


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; null counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    size, n = max(len(data), 1), max(len(words), 1)
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=8) / size
    lower, upper, digits, spaces, newlines, marks, non_ascii, symbols = kinds
    return [
        np.log1p(len(data)), np.log1p(len(words)), lower, upper, digits, spaces, newlines, marks, symbols, non_ascii,
        min(size / n, 50.0), len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1)), sum(map(bytes.isupper, words)) / n,
    ]


def statistics_column(text: Column) -> Column:
    """:func:`statistics` of a text column, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in each_text(texts)], pa.list_(pa.float64()))

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``score`` gives the probability of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray  # fitted values, ascending
    chances: np.ndarray  # calibrated probability at each level

    def features(self, values: np.ndarray) -> np.ndarray:
        waves = np.cos((values - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(values), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        raw = self.raw(values)
        order = 1 / (1 + np.exp(-np.clip(raw - 0.5, -30, 30)))  # tells documents of one calibration step apart
        return 0.99 * np.interp(raw, self.levels, self.chances) + 0.01 * order

    def score_statistics(self, column: Column) -> Column:
        """Scores of a column made by :func:`statistics_column`."""

        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

        return scored(column)

    def score_text(self, text: Column) -> Column:
        """Scores of a text column."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(self.score(np.array([statistics(t) for t in each_text(texts)])) if len(texts) else [], pa.float64())

        return scored(text)


def fit_quality(measured: DataFrame, labels: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit a classifier of ``labels.quality`` on ``measured`` (``doc_id``, ``statistics``).

    The statistics are scaled by their mean and deviation over all documents.
    ``waves`` is the number of random features, ``width`` the kernel's width
    in deviations and ``ridge`` the penalty per labelled document.  Without
    any labelled document every score is 0.5.
    """
    k = len(STATISTICS)
    value = [F.col("statistics")[i] for i in range(k)]
    row = measured.agg(*[F.mean(v) for v in value], *[F.stddev_pop(v) for v in value]).first()
    mean, scale = np.array([x or 0.0 for x in row[:k]]), np.array([x or 1.0 for x in row[k:]])
    random = np.random.default_rng(7)
    blank = QualityModel(mean, scale, random.normal(size=(k, waves)) / width, random.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), np.array([0.0]), np.array([0.5]))
    known = write_shared(measured.join(training_labels(labels, "quality"), "doc_id").select("statistics", "label", "fold"), "quality")
    sums = _normal_equations(known.where(F.col("fold") != CALIBRATION), blank)
    if not sums[-2, -2]:
        return blank
    weights = np.linalg.solve(sums[:-1, :-1] + ridge * sums[-2, -2] * np.eye(waves + 1), sums[:-1, -1])
    fitted = QualityModel(mean, scale, blank.directions, blank.phases, weights, blank.levels, blank.chances)
    return _calibrated(fitted, known.where(F.col("fold") == CALIBRATION))


def _normal_equations(known: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum of ``z z'`` over all rows, z being the features followed by the label."""
    size = len(model.weights) + 1

    def partition_sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                z = np.column_stack([model.features(np.stack(batch["statistics"].to_numpy())), batch["label"]])
                total += z.T @ z
        yield pd.DataFrame({"line": range(size), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "sums": [np.sum(np.stack(lines["sums"].to_numpy()), axis=0)]})

    schema = "line int, sums array<double>"
    lines = known.mapInPandas(partition_sum, schema).groupBy("line").applyInPandas(add, schema).collect()
    total = np.zeros((size, size))
    for line, sums in lines:
        total[line] = sums
    return total


def _calibrated(model: QualityModel, known: DataFrame, steps: int = 1000) -> QualityModel:
    """Isotonic regression of the labels on the fitted values, counted in ``steps`` bins."""

    @F.pandas_udf("double")
    def raw(rows: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    level = F.round(F.least(F.greatest(raw("statistics"), F.lit(-1.0)), F.lit(2.0)) * (steps / 3))
    bins = known.groupBy(level.alias("bin")).agg(F.count("label"), F.sum("label")).collect()
    blocks: list[list[float]] = []  # rows, rows with label 1, sum of levels
    for at, n, good in sorted(tuple(b) for b in bins):
        blocks.append([n, good, n * at * 3 / steps])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][0] >= blocks[-1][1] / blocks[-1][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    if not blocks:
        levels, chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        levels, chances = np.array([b[2] / b[0] for b in blocks]), np.array([b[1] / b[0] for b in blocks])
    return QualityModel(model.mean, model.scale, model.directions, model.phases, model.weights, levels, chances)


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[QualityModel, DataFrame]:
    """Fit on ``docs`` (``doc_id``, ``text``); also returns the measured documents."""
    measured = write_shared(docs.select("doc_id", statistics_column(F.col("text")).alias("statistics")), "statistics")
    return fit_quality(measured, labels), measured
