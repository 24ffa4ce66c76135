"""Burrows-Wheeler transforms of text shards, and how to merge them without sorting their suffixes again.

A transform lists, for all suffixes of a shard in sorted order, the letters
before each.  Merging starts with the shards one after the other and refines
their interleave: sorting by the letters before, and by the old place among
equal ones, turns an order by the first ``k`` letters of the suffixes into one
by the first ``k + 1``.  A border that first appears in round ``k`` stands
between suffixes with ``k`` letters in common, so the merge also yields the
common prefixes, and with them the intervals of suffixes that begin alike.

A letter is a string of up to eight bytes, which makes for few rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LETTER = 8  # bytes in a letter, at most
MAX_SHARDS = 256
MAX_BYTES = 1 << 28  # of all merged shards


class Transform(NamedTuple):
    """Suffixes of a shard in order: the letter before each, and where it starts."""

    before: np.ndarray
    start: np.ndarray


def letter_bytes(depth: int) -> int:
    """The longest letter of which ``depth`` bytes are a whole number."""
    return next(n for n in range(LETTER, 0, -1) if depth % n == 0)


def _strings(data: np.ndarray, size: int) -> np.ndarray:
    """The string of ``size`` bytes at each place of a ring, as a number that sorts alike."""
    found = np.zeros(len(data), np.uint64)
    for i in range(size):
        found = found << np.uint64(8) | np.roll(data, -i)
    return found


def transform(data: bytes, depth: int) -> Transform:
    """Transform of a shard, read as a ring, whose suffixes are sorted by at least their first ``depth`` bytes."""
    values, sorted_by = np.frombuffer(data, np.uint8), LETTER
    key = _strings(values, LETTER)
    while True:
        order = np.argsort(key)
        if sorted_by >= depth:
            letter = letter_bytes(depth)
            del key
            return Transform(np.roll(_strings(values, letter), letter)[order], order.astype(np.int32))
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        key = rank << np.uint64(32) | np.roll(rank, -sorted_by)
        sorted_by *= 2


def _numbered(values: np.ndarray) -> np.ndarray:
    """Each value's place among the different values."""
    order = np.argsort(values)
    values = values[order]
    numbers = np.zeros(len(values), np.uint32)
    numbers[order[1:]] = np.cumsum(values[1:] != values[:-1], dtype=np.uint32)
    return numbers


def merge(transforms: Sequence[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merged order of all suffixes by their first ``depth`` bytes.

    Returns the shard of each suffix, and how many bytes it has in common with
    the one before it: ``depth`` at most, and rounded down to whole letters.
    """
    sizes, size = [len(t.start) for t in transforms], letter_bytes(depth)
    if len(transforms) > MAX_SHARDS or sum(sizes) > MAX_BYTES:
        raise ValueError("too much to merge at once")
    # Letters are numbered in order, so that a letter, a block and a shard fit in one number.
    letters = np.split(_numbered(np.concatenate([t.before for t in transforms])), np.cumsum(sizes)[:-1])
    shard = np.repeat(np.arange(len(sizes), dtype=np.uint8), sizes)
    # The rounds work in place: new arrays for each step would take twice the memory.
    place, block = np.empty(len(shard), np.uint64), np.zeros(len(shard), np.uint32)
    common, alike = np.full(len(shard), depth, np.int32), np.ones(len(shard), bool)
    common[:1], alike[:1] = 0, False
    border = np.zeros(len(shard), bool)
    for k in range(depth // size):
        for i, own in enumerate(letters):
            place[shard == i] = own
        place <<= np.uint64(28)
        place |= block
        place <<= np.uint64(8)
        place |= shard
        place.sort()
        shard = place.astype(np.uint8)
        place >>= np.uint64(8)
        np.not_equal(place[1:], place[:-1], out=border[1:])
        common[border & alike] = k * size
        alike &= ~border
        np.cumsum(border, dtype=np.uint32, out=block)
    return shard, common


def repeated_starts(shards: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Where in each shard a string of ``length`` bytes starts that also starts elsewhere in any of them."""
    transforms = [transform(s, length) for s in shards]
    shard, common = merge(transforms, length)
    again = common == length
    again[:-1] |= again[1:]
    return [one.start[again[shard == i]] for i, one in enumerate(transforms)]
