"""Cleaning operators: names, missing values, duplicates and state codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from shopscope.defaults import STATE_CODES
from shopscope.functions.lookups import lookup
from shopscope.functions.names import standardize_columns
from shopscope.functions.stats import nan_to_null


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column (NaN means missing)."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floats:
        return df
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in floats else F.col(c) for c in df.columns])


def standardize(df: DataFrame) -> DataFrame:
    """Standardize column names (see :mod:`shopscope.functions.names`) and read NaN as null."""
    return nan_as_null(standardize_columns(df))


def _equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` dealt out by whole rows, so that a hot customer id does not concentrate rows in one task.

    Most rows of an export differ.  A task that grouped its share of the input
    before the shuffle would hold nearly all of it in memory, or spill it, and
    save little.  Floating-point columns do not decide where a row goes: 0.0 and
    -0.0 are equal, but not in their bits.
    """
    keys = [F.col(f"`{f.name}`") for f in df.schema.fields
            if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, (DoubleType, FloatType))]
    return df.repartition(*keys) if keys else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, nulls equal to each other."""
    return _equal_rows_together(df).dropDuplicates()


def with_copy_counts(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Distinct rows of ``df`` with the number of copies of each.

    The same aggregate as :func:`drop_duplicate_rows`, but it also carries the
    multiplicity, so the rows removed can be counted from the deduplicated
    table without scanning the raw input again.
    """
    return _equal_rows_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after and duplicates_dropped."""
    counted = with_copy_counts(nan_as_null(df))
    return counted.agg(
        F.sum("_copies").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        "rows_after",
        (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).cast("bigint").alias("duplicates_dropped"),
    )


def null_indicator(df: DataFrame, col: str = "review_rating") -> DataFrame:
    """Add ``<col>_was_null``: 1 where ``col`` is null, else 0."""
    return df.withColumn(f"{col}_was_null", F.col(col).isNull().cast("int"))


def impute(df: DataFrame, col: str, value: float | None) -> DataFrame:
    """Fill nulls of ``col`` with a precomputed whole-table value."""
    if value is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def state_abbrev(df: DataFrame, col: str = "location", mapping: Mapping[str, str] = STATE_CODES) -> DataFrame:
    """Add ``state_abbrev``: the USPS code of an exactly written state name, else null."""
    return df.withColumn("state_abbrev", lookup(col, mapping, "string"))
