"""Merkle proofs against trees built the plain way, over documents made up for the tests."""

import random
from hashlib import sha256
from itertools import groupby
from zlib import crc32

from pyspark.sql import functions as F

from shopscope.llm.merkle import build_manifest, climb, record_digest
from shopscope.llm.queries import document_proofs

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, digest int, position string"


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars):
    shown = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return plain_digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in shown])


def plain_tree(leaves):
    """The top, and the siblings of each leaf on every level as (before, after)."""
    ways, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 3 * 3
            ways[i].append(("".join(nodes[run:a]), "".join(nodes[a + 1:run + 3])))
        nodes, at = [plain_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [a // 3 for a in at]
    return nodes[0], ways


def plain_proofs(rows):
    order = sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(*r)))
    trees = [(list(g), *plain_tree([plain_leaf(*r) for r in g])) for g in (list(g) for _, g in groupby(order, lambda r: r[3]))]
    root, over = plain_tree([top for _, top, _ in trees])
    found = []
    for (group, top, ways), up in zip(trees, over):
        for row, way in zip(group, ways):
            doc_id, text, *others = row
            if text and doc_id is not None and crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = plain_leaf(doc_id, text, *others)
            for before, after in way + up:
                node = plain_digest(before, node, after)
            found.append((doc_id, plain_leaf(*row), top, root, plain_digest(*[b + a for b, a in way + up]), node, node == root))
    return sorted(found, key=str)


def proofs(spark, tmp_path, rows):
    """The query's result for rows in a table with further columns, named like some of the operator's own."""
    spark.createDataFrame([(*r, 7, "x") for r in rows], FIELDS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return sorted(map(tuple, document_proofs(spark, str(tmp_path)).collect()), key=str)


def test_groups_of_all_sizes(spark, tmp_path):
    rng = random.Random(3)
    sizes = {"hot": 800, "b": 243, "c": 244, "d": 81, "e": 3, "é": 4, "z": 1, "": 2, None: 5}
    ids = iter(rng.sample(range(-100, 10_000), sum(sizes.values())))
    rows = [(next(ids), rng.choice(["one\ntwo", "no line end", "日本\n" * 5, "", None]), rng.choice(["en", None]), source, rng.choice([3, None]))
            for source, n in sizes.items() for _ in range(n)]
    assert proofs(spark, tmp_path, rows) == plain_proofs(rows)


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "a\nb", "en", "s", 3)] * 4 + [(None, "c\n", None, "s", None), (None, "d", None, None, 1), (1, "other", "en", "s", 5)]
    assert proofs(spark, tmp_path, rows) == plain_proofs(rows)


def test_single_and_no_document(spark, tmp_path):
    assert proofs(spark, tmp_path / "one", [(5, "only", "en", "s", 4)]) == plain_proofs([(5, "only", "en", "s", 4)])
    assert proofs(spark, tmp_path / "none", []) == []


def test_only_every_fifth_level_is_stored(spark):
    rows = spark.range(1000).select("id", F.lit("s").alias("source"), record_digest("id").alias("digest"))
    manifest = build_manifest(rows, "source", ["id"])
    assert [level.count() for level in manifest.groups] == [1000, 5, 1]
    plain = [plain_digest(f"{len(str(i))}:{i}") for i in range(1000)]
    assert manifest.groups[-1].first()["digest"] == climb(plain, 7)[-1][0] == plain_tree(plain)[0]
