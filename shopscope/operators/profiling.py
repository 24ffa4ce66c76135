"""Schema-generic profiling operators; they work on any table.

Each returns a small result table computed by one or two distributed
aggregates over the input.  Per-column statistics are computed for all
columns in the same pass and then unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.functions.rounding import round_half_even
from shopscope.functions.stats import exact_quantiles, nan_to_null

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _value(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return nan_to_null(c)
    return c


def _rows(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: stage, position, name, Spark SQL type, row and column counts."""
    cols = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ])
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(stage).alias("stage"), F.inline(cols), "row_count",
        F.lit(len(df.columns)).alias("column_count"),
    ).select("stage", "position", "column_name", "data_type", F.col("row_count").cast("bigint"), "column_count")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, null_count (NaN counts as null), and the table's rows."""
    columns = list(df.columns if columns is None else columns)
    aggs = [F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(columns)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(columns)])
    return wide.select(F.col("_rows").alias("rows"), F.inline(pairs)).select(
        "column_name", F.col("null_count").cast("bigint"), F.col("rows").cast("bigint"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count and ``nulls / rows * 100`` to 2 places (half to even)."""
    counts = null_counts(df)
    pct = F.when(F.col("rows") > 0, round_half_even(F.col("null_count") / F.col("rows") * F.lit(100.0), 2))
    return counts.select("column_name", "null_count", pct.alias("null_pct"))


def remaining_nulls(df: DataFrame) -> DataFrame:
    """Columns that still hold nulls, with their null counts."""
    return null_counts(df).where(F.col("null_count") > 0).select("column_name", "null_count")


_DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """count, mean, sample std, min, quartiles and max of each column, as tuples.

    One aggregate computes the moments and ranges; a few more passes (see
    :func:`exact_quantiles`) compute the exact quartiles of all columns.
    """
    if not columns:
        return []
    vals = {c: _value(df, c).cast("double") for c in columns}
    aggs = []
    for i, c in enumerate(columns):
        v = vals[c]
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    profile = {c: (r[f"n{i}"], r[f"lo{i}"], r[f"hi{i}"]) for i, c in enumerate(columns)}
    q = exact_quantiles(df, vals, {c: [0.25, 0.5, 0.75] for c in columns}, profile=profile)
    out = []
    for i, c in enumerate(columns):
        n = r[f"n{i}"]
        std = r[f"s{i}"] if n >= 2 else None
        out.append((c, n, r[f"m{i}"], std, r[f"lo{i}"], *q[c], r[f"hi{i}"]))
    return out


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, digits: int | None = None) -> DataFrame:
    """Numeric description of every numeric column (or of ``columns``).

    Statistics are rounded to ``digits`` places, ties to the even neighbour, or
    left unrounded if that is None.
    """
    columns = numeric_columns(df) if columns is None else list(columns)
    found = _rows(df.sparkSession, numeric_summary(df, columns), _DESCRIBE_SCHEMA)
    if digits is None:
        return found
    return found.select("column_name", "count", *[round_half_even(c, digits).alias(c) for c in found.columns[2:]])


def _long_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) per non-null value of the given string columns."""
    long = df.select(*[F.col(f"`{c}`").cast("string").alias(f"_s{i}") for i, c in enumerate(columns)]).unpivot(
        [], [f"_s{i}" for i in range(len(columns))], "_k", "value")
    names = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(f"_s{i}"), F.lit(c))])
    return long.where(F.col("value").isNotNull()).select(F.element_at(names, F.col("_k")).alias("column_name"), "value")


def top_values(df: DataFrame, k: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of each string column.

    Ties are broken by value in code-point order.  ``row_number() <= k`` is
    planned as a window group limit, which keeps only the top rows of each
    column inside every task before the window's shuffle, so a column with
    millions of distinct values does not pile up in one task.
    """
    columns = string_columns(df) if columns is None else list(columns)
    if not columns:
        return _rows(df.sparkSession, [], "column_name string, value string, count bigint, rank int")
    counts = _long_strings(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "column_name", "value", F.col("count").cast("bigint"), F.col("rank").cast("int"))


def value_counts(df: DataFrame, columns: Sequence[str], domains: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Frequency table of each column as (feature, value as text, count); nulls not counted.

    Values listed in ``domains[column]`` appear even when absent, with count 0.
    """
    long = _long_strings(df, columns).withColumnRenamed("column_name", "feature")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    if domains:
        zero = [(f, v, 0) for f, vs in domains.items() for v in vs]
        zeros = df.sparkSession.createDataFrame(zero, "feature string, value string, count bigint")
        counts = counts.unionByName(zeros).groupBy("feature", "value").agg(F.sum("count").alias("count"))
    return counts.select("feature", "value", F.col("count").cast("bigint"))


_DESCRIBE_ALL_SCHEMA = (
    "column_name string, count bigint, unique bigint, top string, freq bigint, mean double, "
    "std double, min double, p25 double, p50 double, p75 double, max double"
)


def describe_all(df: DataFrame) -> DataFrame:
    """Describe every column: numeric summary, or count/unique/top/freq for text.

    Text columns are summarized from one distributed value histogram; the top
    value is picked by an aggregate (largest count, then smallest value), with
    no sort of the histogram.
    """
    nums = numeric_columns(df)
    strs = string_columns(df)
    by_name: dict[str, tuple] = {}
    for (c, n, mean, std, lo, p25, p50, p75, hi) in numeric_summary(df, nums):
        by_name[c] = (c, n, None, None, None, mean, std, lo, p25, p50, p75, hi)
    if strs:
        hist = _long_strings(df, strs).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
        summary = hist.groupBy("column_name").agg(
            F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("best")).collect()
        seen = {r["column_name"]: r for r in summary}
        for c in strs:
            r = seen.get(c)
            if r is None:
                by_name[c] = (c, 0, 0, None, None, *([None] * 7))
            else:
                by_name[c] = (c, r["count"], r["unique"], r["best"]["value"], -r["best"]["neg"], *([None] * 7))
    rows = [by_name[c] for c in df.columns if c in by_name]
    return _rows(df.sparkSession, rows, _DESCRIBE_ALL_SCHEMA)
