"""Whole-table statistics computed as distributed aggregates.

Exact quantiles
---------------
A quantile is the value at a rank, and :func:`exact_quantiles` finds it by
counting: the range of a column's values is divided into buckets of equal width,
one aggregate counts the rows of each bucket, and the search goes on in the one
bucket that holds the rank, between its smallest and its largest value.  It ends
when a bucket holds a single value, however often that value occurs.  Most columns
take one to three passes; every pass serves all columns at once.

Each pass groups at most a thousand buckets per wanted rank, and rows are counted
inside their tasks before the shuffle.  Neither the number of distinct values nor
a value that most rows share changes the method, and the result does not depend
on partitioning.  Quantiles interpolate linearly at position ``p * (n - 1)`` of
the sorted non-null values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1000


def nan_to_null(c: Column) -> Column:
    """NaN means missing: turn it into SQL null so aggregates skip it."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


@dataclass(frozen=True)
class _Span:
    """Values of a column from ``low`` to ``high``, with ``before`` values below them."""

    column: str
    low: float
    high: float
    before: int


def _bucket(value: Column, span: _Span) -> Column:
    """Bucket of a value within a span; the smallest value has one of its own, so every pass narrows the search.

    Where positive values lie magnitudes apart, buckets have equal ratios instead of equal widths.
    """
    low, high = F.lit(span.low), F.lit(span.high)
    place = (value - low) / (high - low)
    if 0 < span.low < span.high / BUCKETS < math.inf:
        place = (F.ln(value) - math.log(span.low)) / (math.log(span.high) - math.log(span.low))
    return F.when(value == low, -1).when(value == high, BUCKETS).otherwise(F.floor(place * BUCKETS)).cast("long")


def _narrowed(df: DataFrame, columns: Mapping[str, Column], wanted: Mapping[tuple[str, int], _Span]) -> dict[tuple[str, int], _Span]:
    """The bucket that holds each wanted rank, as a new span; one pass over ``df`` for all of them."""
    spans = sorted(set(wanted.values()), key=lambda s: (s.column, s.before))
    inside = [F.when(columns[s.column].between(s.low, s.high),
                     F.struct(F.lit(i).alias("span"), _bucket(columns[s.column], s).alias("bucket"), columns[s.column].alias("value")))
              for i, s in enumerate(spans)]
    counts = df.select(F.explode(F.array(*inside)).alias("v")).where("v IS NOT NULL").groupBy("v.span", "v.bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.min("v.value").alias("low"), F.max("v.value").alias("high")).orderBy("span", "bucket").collect()
    found, before, last = {}, 0, None
    for row in counts:
        span = spans[row["span"]]
        before = span.before if row["span"] != last else before
        last = row["span"]
        for key, own in wanted.items():
            if own == span and before <= key[1] < before + row["rows"]:
                found[key] = _Span(span.column, row["low"], row["high"], before)
        before += row["rows"]
    return found


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    probs: Mapping[str, Sequence[float]],
    profile: Mapping[str, tuple[int, float | None, float | None]] | None = None,
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of several columns at once.

    ``columns`` maps a name to a numeric column expression over ``df``;
    ``probs`` maps the same names to the wanted probabilities.  ``profile``
    may carry ``(non-null count, lower bound, upper bound)`` per name when the
    caller has it already; otherwise one aggregate computes it.  NaN counts as
    missing.  A column with no values gives ``None`` for every probability.
    """
    cols = {k: nan_to_null(c.cast("double")) for k, c in columns.items()}
    if profile is None:
        row = df.agg(*[f(c).alias(f"{name}{i}") for i, c in enumerate(cols.values())
                       for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
        profile = {k: (row[f"n{i}"], row[f"low{i}"], row[f"high{i}"]) for i, k in enumerate(cols)}
    places = {k: [p * (profile[k][0] - 1) for p in probs[k]] for k in cols if profile[k][0]}
    ranks = {(k, min(int(at) + up, profile[k][0] - 1)) for k, found in places.items() for at in found for up in (0, 1)}
    spans = {key: _Span(key[0], float(profile[key[0]][1]), float(profile[key[0]][2]), 0) for key in ranks}
    while wanted := {key: span for key, span in spans.items() if span.low < span.high}:
        spans |= _narrowed(df, cols, wanted)

    def quantile(k: str, at: float) -> float:
        low, high = (spans[k, min(int(at) + up, profile[k][0] - 1)].low for up in (0, 1))
        return low + (at - int(at)) * (high - low) if at > int(at) else low

    return {k: [quantile(k, at) for at in places[k]] if k in places else [None for _ in probs[k]] for k in cols}


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null when fewer than two pairs remain or either side is constant; never
    raises (plain ``corr`` divides by zero on a constant column).
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(x: Column, y: Column) -> Column:
    """Number of rows where both ``x`` and ``y`` are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())
