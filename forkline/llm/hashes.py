"""Hashes of words and word sequences over whole texts, and filters for such hashes.

Words are hashed from the bytes of many texts at once, without taking the texts
apart.  A Bloom filter marks a few bits for each of the hashes it was made from.
It never misses one of them, so what doesn't pass can be left out before rows
leave a task; what does pass is checked later by a join or a count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are hashed in blocks of about this many bytes, which bounds the memory that long ones need.
BLOCK_BYTES = 1 << 20
#: Filters have 16 bits per hash, within these bounds (16 KB and 32 MB).
LEAST_BITS, MOST_BITS = 17, 28
#: Bits that a filter marks for each hash.
MARKS = 4
#: Filters look at this many of the last bits of a hash.  The upper half of them is the step from one mark to the next.
HASH_BITS = 40

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with all bits depending on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between spaces: a 64-bit hash of each, and where it starts and ends."""
    found, start = [], 0
    while start < len(data):
        stop = data.find(b" ", start + BLOCK_BYTES)
        stop = len(data) if stop < 0 else stop
        block = np.frombuffer(data, np.uint8, stop - start, start)
        edges = np.flatnonzero(np.diff(block != 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is the sum of its bytes times powers of a constant that start anew with each word.
        sums = np.append(np.uint64(0), np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(block))))
        hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(block) + 1)[starts]
        found.append((mixed(hashes), starts + start, ends + start))
        start = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` successive words, by the place of the first."""
    sums = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for place in range(size if len(sums) else 0):
        sums = sums * np.uint64(_FACTOR) + words[place:place + len(sums)]
    return mixed(sums)


class HashFilter:
    """Tells which hashes may be among those it was made from."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.last = bits, np.uint64(8 * len(bits) - 1)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        passed = np.arange(len(hashes))
        for mark in range(MARKS):
            left = hashes[passed]
            step = (left >> np.uint64(HASH_BITS // 2)) & np.uint64((1 << HASH_BITS // 2) - 1)
            places = (left + np.uint64(mark) * step) & self.last
            passed = passed[(self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        found = np.zeros(len(hashes), bool)
        found[passed] = True
        return found


def filter_of(hashes: DataFrame) -> HashFilter:
    """A filter made from the one column of ``hashes`` (64-bit, signed).

    Only its bits reach the driver, 32 MB at most however many hashes there are.
    """
    column, count = F.col(hashes.columns[0]), hashes.count()
    size = 1 << min(max((16 * count).bit_length(), LEAST_BITS), MOST_BITS)
    step = F.shiftright(column, HASH_BITS // 2).bitwiseAND(F.lit((1 << HASH_BITS // 2) - 1))
    places = F.array(*[(column.bitwiseAND(F.lit(size - 1)) + step * mark).bitwiseAND(F.lit(size - 1)) + 1 for mark in range(MARKS)])
    place = F.col("place")
    parts = hashes.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for part in parts.collect():
        bits[(part.part - 1) * len(part.bits):part.part * len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return HashFilter(bits)
