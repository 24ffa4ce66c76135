"""Exact quantiles against a brute-force sort, whatever the number of buckets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.functions import stats


def brute(values, p):
    v = sorted(x for x in values if x is not None and not np.isnan(x))
    if not v:
        return None
    h = p * (len(v) - 1)
    lo = int(np.floor(h))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo]) if h > lo else v[lo]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    cont = rng.normal(size=5000).tolist()
    few = rng.integers(0, 5, size=5000).astype(float).tolist()
    cont[3] = None
    few[10] = float("nan")
    rows = list(zip(cont, few))
    return spark.createDataFrame(rows, "c double, f double").repartition(7), rows


def check(df, rows):
    probs = [0.0, 0.001, 0.25, 0.33, 0.5, 0.66, 0.999, 1.0]
    got = stats.exact_quantiles(df, {c: F.col(c) for c in df.columns}, {c: probs for c in df.columns})
    for i, c in enumerate(df.columns):
        assert got[c] == [pytest.approx(brute([r[i] for r in rows], p), abs=1e-12) for p in probs], c


@pytest.mark.parametrize("buckets", [stats.BUCKETS, 2])
def test_exact_quantiles(table, buckets, monkeypatch):
    monkeypatch.setattr(stats, "BUCKETS", buckets)
    check(*table)


def test_far_outliers_and_a_value_that_most_rows_share(spark):
    shared = [0.25] * 1200 + [i / 799 for i in range(800)]
    spread = [10.0 ** (i % 600 - 300) for i in range(1997)] + [-5.0, 1e308, float("inf")]
    check(spark.createDataFrame(list(zip(shared, spread)), "shared double, spread double").repartition(5), list(zip(shared, spread)))


def test_most_rows_equal_among_a_million_others(spark):
    """Three million rows in eight partitions, 60% of them equal: no task may get more than counts."""
    df = spark.range(0, 3_000_000, 1, 8).select(F.when(F.col("id") % 5 < 3, 0.5).otherwise(F.col("id") / 3_000_000).alias("x"))
    got = stats.exact_quantiles(df, {"x": F.col("x")}, {"x": [0.1, 0.5, 0.9]})["x"]
    values = np.arange(3_000_000)
    values = np.where(values % 5 < 3, 0.5, values / 3_000_000)
    assert got == pytest.approx(np.quantile(values, [0.1, 0.5, 0.9]).tolist(), abs=1e-15)


def test_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert stats.exact_quantiles(df, {"x": F.col("x")}, {"x": [0.5]}) == {"x": [None]}


def test_pearson_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, None), (None, 1.0), (4.0, 7.9)], "x double, y double")
    pdf = [(1.0, 2.0), (2.0, 4.1), (4.0, 7.9)]
    want = float(np.corrcoef([a for a, _ in pdf], [b for _, b in pdf])[0, 1])
    r = df.agg(stats.pearson(F.col("x"), F.col("y")).alias("r"), stats.pair_count(F.col("x"), F.col("y")).alias("n")).first()
    assert r["n"] == 3 and r["r"] == pytest.approx(want, rel=1e-12)
