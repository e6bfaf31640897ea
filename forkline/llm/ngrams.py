"""Hashed character n-grams of words, worked out for many words at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((values ^ (values >> np.uint64(32))) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def hashed_ngrams(words: Sequence[bytes], sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of every word and of its n-grams of bytes, with marks at both ends of the word.

    Returns how many hashes each word has and all of them joined; each word's
    first is that of the whole word.
    """
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    starts = ends - lengths
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers = np.cumprod(powers)
    within = np.arange(len(data)) - np.repeat(starts, lengths)
    whole = np.add.reduceat(data * powers[within], starts)
    owners, hashes = [np.arange(len(words))], [_mixed(whole)]
    owner = np.repeat(np.arange(len(words)), lengths)
    for size in sizes:
        first = np.flatnonzero(within + size <= lengths[owner])
        sums = np.full(len(first), size, np.uint64)
        for place in range(size):
            sums = sums * np.uint64(0x100000001B3) + data[first + place]
        owners.append(owner[first])
        hashes.append(_mixed(sums * np.uint64(0x9E3779B97F4A7C15)))
    owners = np.concatenate(owners)
    return np.bincount(owners, minlength=len(words)), np.concatenate(hashes)[np.argsort(owners, kind="stable")]


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
