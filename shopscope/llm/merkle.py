"""A Merkle manifest: one digest that vouches for every row, and a short proof for each of them.

Rows are the leaves of one tree per group, with three children to a node.  The
tops of these trees are the leaves of a last tree, whose top is the root.  Only
every fifth level is written to the shared folder.  To give the proofs of an
aligned subtree, one small task computes the levels between anew from the
stored nodes below, takes the siblings from them and drops them again.

Every subtree holds at most 243 nodes, whatever the sizes of the groups, so a
group with a large share of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.llm.scratch import write_shared

CHILDREN = 3
STEP = 5  # a level is stored, then this many are climbed to the next stored one
SUBTREE = CHILDREN ** STEP

# ``left`` and ``right``: the siblings before and after the node on every level, joined, from its own level upwards.
PATH = "tree string, position long, left array<string>, right array<string>, subroot string, root string"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(*columns: str) -> Column:
    """SHA-256 of a row: each value as its size in bytes, ``:`` and the value, or ``-`` where it is null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(nodes: Sequence[str], levels: int) -> list[list[str]]:
    """``nodes`` and the given number of levels above them."""
    found = [list(nodes)]
    for _ in range(levels):
        below = found[-1]
        found.append([digest(below[i:i + CHILDREN]) for i in range(0, len(below), CHILDREN)])
    return found


def siblings(levels: Sequence[Sequence[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of node ``at`` and of its ancestors, among the children of one parent."""
    left, right = [], []
    for nodes in levels[:-1]:
        first = at - at % CHILDREN
        left.append("".join(nodes[first:at]))
        right.append("".join(nodes[at + 1:first + CHILDREN]))
        at //= CHILDREN
    return left, right


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``position``, counted from 0 within each ``tree`` by ``order``, and ``above``, the levels over it.

    Rows are dealt into ranges, so that no tree has to be sorted in one task.
    """
    ranges = write_shared(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaves")
    sizes = ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    sizes = sizes.select("tree", "part", F.sum("rows").over(tree).alias("size"),
                         (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before"))
    powers = F.array(*[F.lit(CHILDREN ** k).cast("long") for k in range(39)])
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranges.join(sizes, ["tree", "part"]).select(
        *nodes.columns, (F.col("before") + rank).alias("position"),
        F.size(F.filter(powers, lambda power: power < F.col("size"))).alias("above"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every fifth level of all trees, from the leaves upwards, each written to the shared folder."""

    def top(subtree: pd.DataFrame) -> pd.DataFrame:
        first = subtree.sort_values("position").iloc[0]
        levels = min(int(first["above"]), STEP)
        node = climb(subtree.sort_values("position")["digest"], levels)[-1]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // SUBTREE], "digest": node,
                             "above": [first["above"] - levels]})

    found = [leaves]
    height = leaves.agg(F.max("above")).first()[0] or 0
    for _ in range(-(-height // STEP)):
        open_nodes = found[-1].where("above > 0").select("tree", "position", "digest", "above")
        subtrees = open_nodes.groupBy("tree", F.expr(f"position div {SUBTREE}"))
        found.append(write_shared(subtrees.applyInPandas(top, "tree string, position long, digest string, above int"), "level"))
    return found


def tops(levels: Sequence[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the single node that ends each tree."""
    ends = [level.where("above = 0").select("tree", "digest") for level in levels]
    found = ends[0]
    for end in ends[1:]:
        found = found.unionByName(end)
    return found


def _ways_within(carried: Sequence[str]):
    """Function that leads each node of one subtree to the root, given the way from the subtree's top."""

    def ways(subtree: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        subtree, up = subtree.sort_values("position", ignore_index=True), top.iloc[0]
        levels = climb(subtree["digest"], min(int(subtree["above"].iloc[0]), STEP))
        left, right = zip(*(siblings(levels, at) for at in range(len(subtree))))
        return subtree[["tree", "position", *carried]].assign(
            left=pd.Series([[*own, *up["left"]] for own in left], dtype="object"),
            right=pd.Series([[*own, *up["right"]] for own in right], dtype="object"),
            subroot=up["subroot"], root=up["root"])

    return ways


def paths(levels: Sequence[DataFrame], ends: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The way from every leaf to the root: columns of ``PATH``, and ``keep`` from the leaves.

    ``ends`` holds the way from each tree's top, as ``PATH`` describes it.
    """
    known = None
    for depth in range(len(levels) - 1, -1, -1):
        carried = list(keep) if depth == 0 else []
        nodes = levels[depth]
        over = ends.join(nodes.where("above = 0").select("tree"), "tree", "left_semi")
        known = over if known is None else known.unionByName(over)
        types = ", ".join([PATH, *(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in carried)])

        below = nodes.select(*dict.fromkeys(["tree", "position", "digest", "above", *carried])).groupBy(
            "tree", F.expr(f"position div {SUBTREE}"))
        known = below.cogroup(known.groupBy("tree", "position")).applyInPandas(_ways_within(carried), types)
        if depth:
            known = write_shared(known, "paths")
    return known


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees, and of the tree over their tops."""

    groups: list[DataFrame]
    over: list[DataFrame]

    def proofs(self, keep: Sequence[str] = ()) -> DataFrame:
        """The proof of every row: ``digest``, ``subroot``, ``root``, ``left``, ``right`` and its columns in ``keep``."""
        nothing = F.array().cast("array<string>")
        start = tops(self.over).select("tree", F.lit(0).cast("long").alias("position"), nothing.alias("left"), nothing.alias("right"),
                                       F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
        ends = paths(self.over, write_shared(start, "root"), ["group", "digest"]).select(
            F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "left", "right",
            F.col("digest").alias("subroot"), "root")
        return paths(self.groups, write_shared(ends, "subroots"), ["digest", *keep]).drop("tree", "position")


def build_manifest(rows: DataFrame, group: str, order: Sequence[str]) -> Manifest:
    """Manifest of ``rows``, which hold a ``digest`` besides the columns named.

    Each value of ``group`` has its own tree, whose leaves are sorted by
    ``order``; the trees are sorted by group.  Null comes first in both.  Rows
    equal in ``order`` are sorted by digest, so repeated rows and the order of
    the input change nothing.  No rows give a manifest without a root.  Other
    columns are kept for the proofs; none may be called ``tree``, ``above`` or
    ``part``, or as the columns of ``PATH``.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # sorts like the group, null first
    leaves = write_shared(placed(rows.withColumn("tree", key), [*order, "digest"]), "leaves")
    groups = stored_levels(leaves)
    over = tops(groups).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    return Manifest(groups, stored_levels(write_shared(placed(over, ["group"]), "leaves")))


def proof_digest() -> Column:
    """SHA-256 of a proof's siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with("left", "right", lambda left, right: F.concat(left, right)), ""), 256)


def root_from(leaf: Column) -> Column:
    """The root that a leaf's digest leads to by the siblings in ``left`` and ``right``."""
    return F.aggregate(F.arrays_zip("left", "right"), leaf,
                       lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
