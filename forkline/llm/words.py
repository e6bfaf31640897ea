"""Per-word results that are worked out once and used for every repeat.

Tokenising or hashing the n-grams of each word of a corpus costs far more than
looking the word up.  :class:`WordTable` numbers the words a worker has seen
and keeps a row of integers for each; texts become arrays of word numbers.
The table only saves work: words are dropped when it takes more than ``most_bytes``.

Spark keeps Python workers for later tasks, which may belong to another job.
:func:`shared_table` lets tasks of one job go on with the same table, and a
worker gives it back as soon as it works with another.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np

#: Most memory of a table, in bytes.
TABLE_BYTES = 48 << 20
#: What a word takes besides its letters and its row.
WORD_BYTES = 190


class _Numbers(dict):
    """Word to number, given out in order of first sight."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class _Column:
    """An array that grows at its end."""

    def __init__(self, dtype):
        self.values, self.used = np.empty(1024, dtype), 0

    def extend(self, more: np.ndarray) -> None:
        end = self.used + len(more)
        if end > len(self.values):
            grown = np.empty(max(end, 2 * len(self.values)), self.values.dtype)
            grown[:self.used] = self.values[:self.used]
            self.values = grown
        self.values[self.used:end] = more
        self.used = end


class WordTable:
    """Rows of integers for words; ``describe`` gets new words and returns (row lengths, all rows joined)."""

    def __init__(self, describe: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 dtype=np.int32, most_bytes: int = TABLE_BYTES):
        self.describe, self.dtype, self.most_bytes = describe, dtype, most_bytes
        self.numbers, self.bytes = _Numbers(), 0
        self.starts, self.lengths, self.values = _Column(np.int64), _Column(np.int64), _Column(self.dtype)

    def _forget(self) -> None:
        """Drop the latest words until half the memory is free; frequent words come early and stay."""
        while self.bytes > self.most_bytes // 2:
            word, number = self.numbers.popitem()
            length = int(self.lengths.values[number])
            self.bytes -= len(word) + WORD_BYTES + length * self.values.values.itemsize
            self.starts.used, self.lengths.used, self.values.used = number, number, int(self.starts.values[number])

    def number(self, words: list[bytes]) -> np.ndarray:
        """The numbers of ``words``; they hold until the next call."""
        if self.bytes > self.most_bytes:
            self._forget()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            new = self._newest(len(self.numbers) - known)
            lengths, values = self.describe(new)
            self.bytes += sum(map(len, new)) + len(new) * WORD_BYTES + values.nbytes
            self.starts.extend(self.values.used + np.cumsum(lengths) - lengths)
            self.lengths.extend(lengths)
            self.values.extend(values)
        return found

    def _newest(self, count: int) -> list[bytes]:
        from_end = reversed(self.numbers)
        return [next(from_end) for _ in range(count)][::-1]

    def rows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of these word numbers joined in order, and their lengths."""
        lengths = self.lengths.values[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        places = np.arange(total) + np.repeat(self.starts.values[numbers] - ends + lengths, lengths)
        return self.values.values[places], lengths


_shared: dict[Hashable, WordTable] = {}


def shared_table(purpose: Hashable, make: Callable[[], WordTable]) -> WordTable:
    """This worker's table for ``purpose``, which replaces that of any other."""
    if purpose not in _shared:
        _shared.clear()
        _shared[purpose] = make()
    return _shared[purpose]


def groups(texts: list[bytes | None], most_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most_bytes`` at most; a longer text gets a range of its own."""
    start = size = 0
    for place, text in enumerate(texts):
        length = len(text or b"")
        if size and size + length > most_bytes:
            yield start, place
            start, size = place, 0
        size += length
    if start < len(texts):
        yield start, len(texts)
