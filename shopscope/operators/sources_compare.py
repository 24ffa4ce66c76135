"""Operators over the current and the older purchase export together."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.defaults import ANNUAL_PURCHASES, PURCHASE_COLUMNS
from shopscope.functions.names import standard_name
from shopscope.functions.rounding import round_half_up
from shopscope.operators.cleaning import drop_duplicate_rows, standardize


def column_name_map(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How every raw column name of each table standardizes, and which names collide."""
    rows = []
    for table, df in tables.items():
        names = [standard_name(c) for c in df.columns]
        seen = Counter(names)
        rows += [(table, i + 1, raw, std, seen[std] > 1) for i, (raw, std) in enumerate(zip(df.columns, names))]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, standard_name string, collides boolean")


def combine_sources(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Stack the current and older exports by standardized name, each deduplicated.

    Columns of either table are kept (null where a table lacks them), the
    amount becomes double, and ``source`` says where each row came from.
    """
    cur = drop_duplicate_rows(standardize(current))
    old = drop_duplicate_rows(standardize(legacy))
    order = list(cur.columns) + [c for c in old.columns if c not in cur.columns]
    def align(df: DataFrame, source: str) -> DataFrame:
        types = {c: t for c, t in PURCHASE_COLUMNS}
        types["purchase_amount_usd"] = "double"
        cols = []
        for c in order:
            e = F.col(c) if c in df.columns else F.lit(None)
            cols.append(e.cast(types.get(c, "string") if c not in df.columns else types.get(c, df.schema[c].dataType.simpleString())).alias(c))
        return df.select(*cols, F.lit(source).alias("source"))
    return align(cur, "current").unionByName(align(old, "legacy"))


def source_overlap(current: DataFrame, legacy: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct ids found only in the current export, only in the older one, or in both.

    One aggregate over the union of both id columns (partial aggregation
    collapses hot ids map-side), then a count per membership class.
    """
    ids = current.select(F.col(key).alias("id"), F.lit(1).alias("c"), F.lit(0).alias("l")).unionByName(
        legacy.select(F.col(key).alias("id"), F.lit(0).alias("c"), F.lit(1).alias("l"))).where(F.col("id").isNotNull())
    per_id = ids.groupBy("id").agg(F.max("c").alias("c"), F.max("l").alias("l"))
    cls = (F.when((F.col("c") == 1) & (F.col("l") == 1), "both")
           .when(F.col("c") == 1, "current_only").otherwise("legacy_only"))
    counts = per_id.agg(*[F.count_if(cls == m).cast("bigint").alias(m) for m in ("current_only", "legacy_only", "both")])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("membership"), F.col(m).alias("customers")) for m in ("current_only", "legacy_only", "both")])))


def category_spend_drift(combined: DataFrame) -> DataFrame:
    """Rows and mean spend per category, current against older export."""
    cur = F.col("source") == "current"
    old = F.col("source") == "legacy"
    amt = F.col("purchase_amount_usd")
    return combined.groupBy("category").agg(
        F.count_if(cur).cast("bigint").alias("current_rows"),
        F.count_if(old).cast("bigint").alias("legacy_rows"),
        round_half_up(F.avg(F.when(cur, amt)), 2).alias("current_avg_spend"),
        round_half_up(F.avg(F.when(old, amt)), 2).alias("legacy_avg_spend"),
    )


def unmapped_frequencies(sources: Mapping[str, DataFrame], mapping: Mapping[str, int] = ANNUAL_PURCHASES) -> DataFrame:
    """Frequency labels (as written) that map to no annual count, per source, after deduplication."""
    parts = []
    for source, df in sources.items():
        d = drop_duplicate_rows(standardize(df))
        f = F.col("frequency_of_purchases")
        parts.append(d.where(f.isNull() | ~f.isin(*mapping.keys())).select(F.lit(source).alias("source"), f.alias("frequency_of_purchases")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source", "frequency_of_purchases").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
