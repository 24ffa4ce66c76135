"""Connected components of a graph given as links, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.scratch import write_shared


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` holds pairs of long ids ``a`` and ``b`` in any order; pairs with
    a null or with equal ids are ignored.  Each round moves links towards
    smaller nodes: first every larger neighbour of a node is linked to the
    node's smallest neighbour, then every smaller one.  The rounds end when
    each component is a star around its smallest node, after about log(n)
    rounds.  Every round's links are written to the shared folder.
    """
    edges = write_shared(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = write_shared(_towards_smallest(edges), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _towards_smallest(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("first")).select("node", F.least("node", "first").alias("first"))
    large = both.where(F.col("other") > F.col("node")).join(smallest, "node").select(
        F.col("other").alias("high"), F.col("first").alias("low")).distinct()
    smallest = large.groupBy("high").agg(F.min("low").alias("first"))
    small = large.join(smallest, "high").where(F.col("low") != F.col("first")).select(
        F.col("low").alias("high"), F.col("first").alias("low"))
    return small.unionByName(smallest.select("high", F.col("first").alias("low"))).distinct()
