import random
import tracemalloc

import pyarrow as pa
import xxhash

from shopscope.llm.components import connected_components
from shopscope.llm.simhash import BkTree, fingerprint_links, keep_one_of_each_group, near_duplicates, simhash, simhashes


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(nodes, linked):
    """Smallest reachable node for each node, by repeated search."""
    found = {}
    for start in sorted(nodes):
        pending = [start]
        while pending:
            node = pending.pop()
            if node not in found:
                found[node] = start
                pending += [n for n in nodes if linked(node, n)]
    return found


def test_tree_finds_what_comparing_all_finds():
    rng = random.Random(1)
    values = list({rng.getrandbits(12) for _ in range(500)})
    tree = BkTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert set(tree.within(v, 2)) == {o for o in values if (o ^ v).bit_count() <= 2}


def test_links_connect_every_close_pair(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(12)} | set(centres)
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "value long")
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in fingerprint_links(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    neighbours = set(links) | {(b, a) for a, b in links}
    assert components(values, lambda a, b: (a, b) in neighbours) == components(values, lambda a, b: (a ^ b).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(101)} | {500 + i: 500 for i in range(60)}


def test_groups_match_comparing_all_documents(docs, documents):
    prints = [plain_simhash(t) for _, t in documents]
    reach = components(set(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for (i, _), p in zip(documents, prints):
        if i is not None:
            smallest[reach[p]] = min(i, smallest.get(reach[p], i))
    expected = [(i, f"{p:016x}", smallest.get(reach[p])) for (i, _), p in zip(documents, prints)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in near_duplicates(docs).collect())
    assert simhash(None, 3) == 0


def test_one_document_of_each_group_stays(docs, documents):
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 500 in ids and not {501, 502, 503, 504} & set(ids)


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).collect() == []


def test_a_large_batch_is_hashed_without_holding_all_its_texts():
    words = [f"word{i}" for i in range(1000)]
    texts = pa.array([None, ""] + [" ".join(words[i % 7:]) for i in range(3000)])  # 24 MB
    tracemalloc.start()
    try:
        found = simhashes(texts, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < texts.nbytes / 4
    assert [int(v) % (1 << 64) for v in found[:9]] == [simhash(t, 3) for t in texts[:9].to_pylist()]
