"""Document digests that stay alike when a text is edited.

The digest counts hashed byte triplets of a text in 256 buckets and keeps, for
each bucket, only the quartile its count falls in, besides the text's length on
a log scale.  Two digests are compared by how far their quartiles and lengths
lie apart, as a share of the largest possible distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
CHUNK = 1 << 20  # bytes counted at a time
LENGTH_STEPS = 12  # length codes further apart than this count as this far


def bucket_counts(data: bytes) -> np.ndarray:
    """How often the triplets within every four neighbouring bytes fall in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 2, 0), CHUNK):
        b = np.frombuffer(data[at:at + CHUNK + 3], np.uint8).astype(np.uint32)
        own = min(CHUNK, len(data) - at)
        for kind, (second, third) in enumerate(((1, 2), (1, 3), (2, 3))):
            n = min(own, len(b) - third)
            if n > 0:
                triplet = b[:n] | b[second:second + n] << 8 | b[third:third + n] << 16 | np.uint32(kind << 24)
                counts += np.bincount((triplet * np.uint32(2654435761)) >> 24, minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """Digest of a whole text in hex: length code, then a quartile (0 to 3) per bucket; null counts as empty."""
    data = (text or "").encode()
    counts = bucket_counts(data)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts[:, None] > cuts).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartile[:, 0] << 6 | quartile[:, 1] << 4 | quartile[:, 2] << 2 | quartile[:, 3]
    return f"{min(255, round(8 * math.log2(len(data) + 1))):02x}" + packed.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, down to 0 for the largest possible difference."""
    first, second = (np.frombuffer(bytes.fromhex(x[2:]), np.uint8) for x in (a, b))
    apart = sum(int(np.abs((first >> s & 3).astype(int) - (second >> s & 3)).sum()) for s in (0, 2, 4, 6))
    length = min(abs(int(a[:2], 16) - int(b[:2], 16)), LENGTH_STEPS)
    return 1 - (apart + length) / (3 * BUCKETS + LENGTH_STEPS)


def digest_column(text: Column) -> Column:
    """:func:`digest` of a text column."""

    @F.pandas_udf("string")
    def digested(texts: pd.Series) -> pd.Series:
        return pd.Series([digest(t) for t in texts], dtype="object")

    return digested(text)


def likeness_column(a: Column, b: Column) -> Column:
    """:func:`likeness` of two digest columns; null where either is null."""

    @F.pandas_udf("double")
    def compared(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) if x and y else None for x, y in zip(first, second)], dtype="float64")

    return compared(a, b)
