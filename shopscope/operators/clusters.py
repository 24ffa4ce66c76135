"""Groups that the data itself shows: k-means over a few scores of each row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETTLED = 0.002  # a centre that moves less stays where it is


def _distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared distance of a row from a centre."""
    return reduce(Column.__add__, [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, centre)])


def _nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """``distance`` and ``cluster`` of the nearest centre; of several equally near, the first."""
    return F.array_min(F.array(*[F.struct(_distance(features, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]))


def cluster_rows(df: DataFrame, features: Sequence[str], groups: str, clusters: int = 6) -> DataFrame:
    """Rows of ``df`` without a null feature, with the ``cluster`` (from 0) that each belongs to.

    The search starts at the means of ``groups``, so the clusters fit the rows at
    least as well as these groups do (the largest ones count, if there are more
    of them than clusters).  Equal rows are counted once with their number, and
    each pass is one small aggregate over them.  A cluster that is missing starts
    at the row farthest from its centre; with fewer distinct rows than clusters,
    some stay empty.
    """
    complete = df.dropna(subset=list(features))
    means = [F.avg(f).alias(f) for f in features]
    start = complete.groupBy(groups).agg(F.count(F.lit(1)).alias("rows"), *means).orderBy(F.desc("rows"), groups).limit(clusters).collect()
    if not start:
        return complete.withColumn("cluster", F.lit(None).cast("int"))
    centres = [tuple(row[f] for f in features) for row in start]
    points = complete.groupBy(*features).agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            placed = points.withColumn("_at", _nearest(features, centres))
            found = placed.groupBy("_at.cluster").agg(
                *[(F.sum(F.col(f) * F.col("rows")) / F.sum("rows")).alias(f) for f in features],
                F.max(F.struct("_at.distance", *features)).alias("farthest")).orderBy("cluster").collect()
            moved = [tuple(row[f] for f in features) for row in found]
            farthest = max(row["farthest"] for row in found)
            if len(moved) < clusters and farthest["distance"] > 0:
                centres = [*moved, tuple(farthest)[1:]]
            elif len(moved) < len(centres) or max(map(math.dist, centres, moved)) > SETTLED:
                centres = moved
            else:
                return complete.withColumn("cluster", _nearest(features, centres)["cluster"])
    finally:
        points.unpersist()
