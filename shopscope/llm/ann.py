"""Nearest neighbours by inner product, with a forest of random-projection trees.

A tree halves a bounded sample of the vectors again and again, each time along
the line between two of them.  The forest is small, so every task has a copy,
and every vector is filed in one leaf of each tree.  A query walks all trees
with one priority queue that always opens the branch nearest to the query's
side of a split, until it has enough leaves.  The vectors in those leaves are
compared with the query exactly.

How many leaves are enough is measured on the sample: as many as find the
wanted share of the true neighbours there.  The nearest vectors of the sample are
candidates too: what is less near than all of them cannot be among the nearest,
so a leaf returns few rows.  Leaves with many vectors or queries
are searched in blocks, so no task has to hold a whole leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.llm.scratch import write_shared

SAMPLE = 20_000  # vectors that the trees are fitted on, at most
TREES = 4
LEAF = 750  # vectors in a leaf, about; more where the sample is too small to split further
LEAST_SAMPLED = 16  # sampled vectors in a leaf
RECALL = 0.95  # share of true neighbours that the sample's queries must find
BLOCK = 20_000  # vectors or queries searched at a time


@dataclass(frozen=True)
class Forest:
    """Splits of all trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``; the last level are leaves."""

    normals: np.ndarray  # trees x nodes x dimensions
    offsets: np.ndarray  # trees x nodes
    probes: int  # leaves that a query visits

    @property
    def leaves(self) -> int:
        return self.offsets.shape[1] + 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        found = np.zeros((len(vectors), len(self.offsets)), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.leaves.bit_length() - 1):
                above = np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node]
                node = 2 * node + 1 + above
            found[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return found

    def nearest_leaves(self, vector: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves to visit first, over all trees."""
        sides = (self.normals @ vector - self.offsets).tolist()
        inner, found = self.leaves - 1, []
        queue = [(-np.inf, tree, 0) for tree in range(len(sides))]
        while queue and len(found) < count:
            away, tree, node = heapq.heappop(queue)
            while node < inner:
                side = sides[tree][node]
                heapq.heappush(queue, (max(away, abs(side)), tree, 2 * node + 1 + (side <= 0)))
                node = 2 * node + 1 + (side > 0)
            found.append(node - inner + tree * self.leaves)
        return found


def fit_forest(sample: np.ndarray, total: int, neighbours: int, trees: int = TREES, leaf: int = LEAF, recall: float = RECALL) -> Forest:
    """Fit trees for ``total`` vectors on a sample of them, and measure how many leaves a query must visit."""
    leaves = min(total / leaf, len(sample) / LEAST_SAMPLED)
    random, depth = np.random.default_rng(11), max(0, int(np.log2(max(leaves, 1))))
    normals, offsets = np.zeros((trees, 2 ** depth - 1, sample.shape[1])), np.zeros((trees, 2 ** depth - 1))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            own = members.pop(node)
            if len(own) > 1:
                a, b = sample[random.choice(own, 2, replace=False)]
                line = a - b if np.any(a != b) else random.normal(size=sample.shape[1])
                normals[tree, node] = line / np.linalg.norm(line)
            along = sample[own] @ normals[tree, node]
            offsets[tree, node] = np.median(along) if len(own) else 0.0
            above = along > offsets[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]
    forest = Forest(normals, offsets, trees * 2 ** depth)
    asked = random.permutation(len(sample))[:200]
    filed, needed = forest.leaves_of(sample), []
    for i in asked:
        order = np.full(trees * forest.leaves, forest.probes)
        order[forest.nearest_leaves(sample[i], forest.probes)] = np.arange(forest.probes)
        near = np.argpartition(-(sample @ sample[i]), min(neighbours, len(sample) - 1))[:neighbours + 1]
        needed.append(order[filed[near]].min(axis=1) + 1)
    return Forest(normals, offsets, int(np.ceil(np.quantile(np.concatenate(needed), recall))) if len(asked) else 1)


def _stacked(vectors: Iterable) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, equal for equal rows."""
    return np.einsum("ij,ij->i", a, np.broadcast_to(b, a.shape))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: it has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for every query row, found approximately.

    ``vectors`` has ``vec_id`` (long) and ``embedding``; ``is_query`` is a
    condition on it.  Each query is compared with all rows but those of its
    own id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller vec_id, and a query has fewer rows if there are
    fewer others.  Null and zero vectors, vectors with a component that is null
    or not finite, rows without an id and vectors of another length than most
    take no part.  Repeated rows count once.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == sizes["size"])
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toPandas()
    sample = sample.drop_duplicates("vec_id")
    sampled_ids, sample = sample["vec_id"].to_numpy(), _stacked(sample["vector"])
    forest, keep = fit_forest(sample, sizes["count"], neighbours), neighbours + 1

    @F.pandas_udf("array<long>")
    def filed(rows: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves_of(_stacked(rows))) if len(rows) else [], dtype="object")

    @F.pandas_udf("array<long>")
    def visited(rows: pd.Series) -> pd.Series:
        return pd.Series([forest.nearest_leaves(np.asarray(v), forest.probes) for v in rows], dtype="object")

    @F.pandas_udf("array<struct<vec_id:long,score:double>>")
    def sampled(rows: pd.Series) -> pd.Series:
        found = []
        for vector in _stacked(rows) if len(rows) else []:
            near = np.argpartition(-(sample @ vector), min(keep, len(sample)) - 1)[:keep]
            found.append([{"vec_id": i, "score": x} for i, x in zip(sampled_ids[near].tolist(), _products(sample[near], vector).tolist())])
        return pd.Series(found, dtype="object")

    # Of equal vectors only the smallest ids can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    stored = write_shared(valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= keep)
                          .select("vec_id", "vector", filed("vector").alias("leaves")), "vectors")
    asking = write_shared(valid.where("asks").select("vec_id", "vector", visited("vector").alias("leaves"), sampled("vector").alias("near")),
                         "queries")
    enough = F.when(F.size("near") == keep, F.array_min("near.score")).otherwise(float("-inf"))

    # Each leaf is a grid of blocks: every block of its vectors meets every block of its queries.
    blocks = []
    for side in (stored, asking):
        counts = dict(side.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect())
        blocks.append(np.array([-(-counts.get(leaf, 0) // BLOCK) for leaf in range(TREES * forest.leaves)]))

    def dealt(side: DataFrame, own: np.ndarray, other: np.ndarray, first: bool) -> DataFrame:
        @F.pandas_udf("array<struct<leaf:long,vectors:long,queries:long>>")
        def cells(ids: pd.Series, leaves: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("leaf", "vectors", "queries"), (leaf, at, b) if first else (leaf, b, at)))
                               for leaf in found for at in [i * 2654435761 % 4294967291 % max(own[leaf], 1)] for b in range(other[leaf])]
                              for i, found in zip(ids.tolist(), leaves)], dtype="object")

        rest = [c for c in side.columns if c != "leaves"]
        return side.select(*rest, F.explode(cells("vec_id", "leaves")).alias("cell")).select("cell.*", *rest)

    def compare(stored_rows: pd.DataFrame, asking_rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(stored_rows) and len(asking_rows):
            ids, matrix = stored_rows["vec_id"].to_numpy(), _stacked(stored_rows["vector"])
            for at in range(0, len(asking_rows), 256):
                asked = asking_rows.iloc[at:at + 256]
                queries, limit = _stacked(asked["vector"]), asked["floor"].to_numpy()
                scores = queries @ matrix.T
                if len(ids) > keep:
                    limit = np.maximum(limit, np.partition(scores, -keep, axis=1)[:, -keep])
                row, near = np.nonzero(scores >= (limit - 1e-9 * (1 + np.abs(limit)))[:, None])
                found.append(pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[row], "vec_id": ids[near],
                                           "score": _products(matrix[near], queries[row])}))
        return pd.concat(found[-1:] if len(found) == 2 else found)

    cell = ["leaf", "vectors", "queries"]
    pairs = (dealt(stored, *blocks, True).groupBy(cell).cogroup(dealt(asking.select("vec_id", "vector", "leaves", enough.alias("floor")), *blocks[::-1], False).groupBy(cell))
             .applyInPandas(compare, result)
             .unionByName(asking.select(F.col("vec_id").alias("query_id"), F.inline("near"))).where(F.col("query_id") != F.col("vec_id"))
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
