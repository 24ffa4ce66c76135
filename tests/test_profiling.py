"""The schema-generic profilers on an unrelated table, checked against DuckDB and NumPy."""

import os

import duckdb
import numpy as np
import pytest

from shopscope.operators import profiling
from tests.conftest import assert_same_rows, data_root


@pytest.fixture(scope="module")
def lineitem(spark):
    path = os.path.join(data_root(), "sf0.001", "lineitem.parquet")
    return path, spark.read.parquet(path)


def test_null_profile_any_table(lineitem):
    path, df = lineitem
    got = profiling.null_profile(df).collect()
    rows = duckdb.sql(f"SELECT COUNT(*) FROM '{path}'").fetchall()[0][0]
    assert len(got) == len(df.columns) and all(r["null_pct"] == round(r["null_count"] / rows * 100, 2) for r in got)


def test_describe_numeric_any_table(lineitem):
    path, df = lineitem
    got = {r["column_name"]: r for r in profiling.describe_numeric(df).collect()}
    pdf = duckdb.sql(f"SELECT * FROM '{path}'").df()
    for c in profiling.numeric_columns(df):
        v = pdf[c].dropna().astype(float).to_numpy()
        r = got[c]
        assert r["count"] == len(v)
        assert r["mean"] == pytest.approx(v.mean(), rel=1e-9)
        assert r["std"] == pytest.approx(v.std(ddof=1), rel=1e-9)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert r[name] == pytest.approx(np.quantile(v, q), rel=1e-12, abs=1e-12)


def test_top_values_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("é",), ("a",), (None,)], "s string")
    got = [(r["value"], r["count"], r["rank"]) for r in profiling.top_values(df, k=3).collect()]
    assert got == [("a", 2, 1), ("B", 1, 2), ("b", 1, 3)]


def test_describe_all_text_columns(spark):
    df = spark.createDataFrame([("x", 1), ("y", 2), ("y", None), (None, 4)], "s string, n bigint")
    got = {r["column_name"]: r for r in profiling.describe_all(df).collect()}
    assert (got["s"]["count"], got["s"]["unique"], got["s"]["top"], got["s"]["freq"]) == (3, 2, "y", 2)
    assert got["n"]["count"] == 3 and got["n"]["p50"] == 2.0 and got["n"]["top"] is None


def test_value_counts_domain(spark):
    df = spark.createDataFrame([("Low",), ("Low",), (None,)], "value_tier string")
    got = {(r["value"]): r["count"] for r in profiling.value_counts(df, ["value_tier"], {"value_tier": ["Low", "Mid", "High"]}).collect()}
    assert got == {"Low": 2, "Mid": 0, "High": 0}


def test_shape(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, s string")
    rows = profiling.table_shape(df, "raw").collect()
    assert [(r["position"], r["column_name"], r["data_type"], r["row_count"], r["column_count"]) for r in rows] == [
        (1, "id", "bigint", 1, 2), (2, "s", "string", 1, 2)]
