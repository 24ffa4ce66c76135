"""Texts of an Arrow column as Python strings, a few at a time.

A batch may hold ten thousand long texts.  As Python strings they take up to four
bytes a character beside the batch itself, in every Python worker of an executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa

TEXTS = 200  # held as strings at a time


def few_texts(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of ``column`` in lists of at most ``TEXTS``."""
    for at in range(0, len(column), TEXTS):
        yield column.slice(at, TEXTS).to_pylist()


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The texts of ``column`` one after the other."""
    return chain.from_iterable(few_texts(column))
