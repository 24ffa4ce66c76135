"""Clusters obey two laws: a row's own centre is its nearest, and they fit at least as well as the groups they start from."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shopscope.operators.clusters import cluster_rows


def parts(points, labels):
    found = defaultdict(list)
    for point, label in zip(points, labels):
        found[label].append(point)
    return {label: np.array(own) for label, own in found.items()}


def error(groups):
    return sum(((own - own.mean(axis=0)) ** 2).sum() for own in groups.values())


def check(spark, rows, clusters=6):
    found = cluster_rows(spark.createDataFrame(rows, "segment string, x double, y double"), ["x", "y"], "segment", clusters).collect()
    complete = [r for r in rows if None not in r[1:]]
    assert sorted((r["segment"] or "", r["x"], r["y"]) for r in found) == sorted((s or "", x, y) for s, x, y in complete)
    points = [(r["x"], r["y"]) for r in found]
    own = parts(points, [r["cluster"] for r in found])
    assert len(own) == min(clusters, len(set(points))) and set(own) <= set(range(clusters))
    centres = {label: group.mean(axis=0) for label, group in own.items()}
    for point, row in zip(points, found):
        away = {label: np.linalg.norm(np.array(point) - centre) for label, centre in centres.items()}
        assert away[row["cluster"]] <= min(away.values()) + 0.01
    assert error(own) <= error(parts(points, [r["segment"] for r in found])) + 1e-9
    assert len({(p, r["cluster"]) for p, r in zip(points, found)}) == len(set(points))


@pytest.mark.parametrize("segments", [1, 3, 6, 9])
def test_laws(spark, segments):
    rng = random.Random(segments)
    rows = [(f"s{i % segments}", round(rng.gauss(i % 5, 0.3), 1), round(rng.random() * (i % 3), 1)) for i in range(700)]
    if segments <= 6:
        check(spark, [*rows, (None, None, 1.0), *rows[:9]])
    else:  # more groups than clusters: the second law does not apply
        found = cluster_rows(spark.createDataFrame(rows, "segment string, x double, y double"), ["x", "y"], "segment")
        assert found.select("cluster").distinct().count() == 6


def test_fewer_distinct_points_than_clusters(spark):
    check(spark, [("a", 1.0, 1.0), ("a", 2.0, 1.0), ("b", 1.0, 1.0), ("c", 0.0, 5.0)] * 20)
    check(spark, [("a", 1.0, 1.0)] * 5)
    empty = spark.createDataFrame([("a", None, 1.0)], "segment string, x double, y double")
    assert cluster_rows(empty, ["x", "y"], "segment").collect() == []
