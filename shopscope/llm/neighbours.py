"""Each document beside the next one in id order, without sorting all rows in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` plus ``next_<column>`` from the row with the next larger ``doc_id``.

    The row with the largest id is followed by the one with the smallest; a
    single row follows itself.  Rows with equal ids follow each other in any
    order; rows without an id are left out.  The rows are dealt into ranges of
    ids, and the first row of each range is also sent to the range before it.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    smallest, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10 * ranges)).first()
    firsts = np.unique(np.array([smallest, *cuts] if smallest is not None else [0], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, ids, side="right") - 1, dtype="int32")

    own, before = F.col("_range"), F.pmod(F.col("_range") - 1, F.lit(len(firsts)))
    places = F.when(F.col("doc_id").isin(firsts.tolist()),
                    F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                            F.struct(before.alias("range"), F.lit(True).alias("guest")))
                    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    dealt = docs.withColumn("_range", range_of("doc_id")).withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", "doc_id")
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(
        ~F.col("_place.guest")).drop("_range", "_place")
