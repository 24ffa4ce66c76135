import random
import tracemalloc
from collections import Counter

import pytest

from shopscope.llm.transforms import letter_bytes, merge, repeated_starts, transform


@pytest.mark.parametrize("depth", [1, 3, 8, 9, 20])
def test_merge_against_sorting_all_suffixes(depth):
    rng = random.Random(depth)
    for _ in range(40):
        shards = [bytes(rng.choice(b"ab\xff") for _ in range(rng.randrange(1, 60))) for _ in range(rng.randrange(1, 5))]
        strings = [[(s * (depth // len(s) + 2))[i:i + depth] for i in range(len(s))] for s in shards]
        counts = Counter(x for own in strings for x in own)
        for own, starts in zip(strings, repeated_starts(shards, depth)):
            assert sorted(starts) == [i for i, x in enumerate(own) if counts[x] > 1]
        ordered, size = sorted(counts.elements()), letter_bytes(depth)
        common = [next((k for k in range(depth) if a[k] != b[k]), depth) // size * size for a, b in zip(ordered, ordered[1:])]
        assert merge([transform(s, depth) for s in shards], depth)[1].tolist() == [0, *common]


def test_merging_takes_little_memory():
    rng = random.Random(2)
    shards = [rng.randbytes(200_000) + b"a passage that both shards hold" for _ in range(2)]  # made up for the test
    tracemalloc.start()
    try:
        found = repeated_starts(shards, 24)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [sorted(f) for f in found] == [list(range(200_000, 200_008))] * 2
    assert peak < 60 * sum(map(len, shards))
