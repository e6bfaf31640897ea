"""Tables of per-word results: bounded by bytes, one per worker."""

import numpy as np

from forkline.llm.words import TABLE_BYTES, WordTable, shared_table


def lengths_and_letters(words):
    return np.fromiter(map(len, words), np.int64, len(words)), np.frombuffer(b"".join(words), np.uint8).astype(np.int32)


def test_very_long_words_do_not_make_a_table_grow():
    table, largest = WordTable(lengths_and_letters, most_bytes=1 << 20), 0
    for number in range(300):
        words = [b"%d" % number * 20_000, b"short", b"%d" % number]
        values, lengths = table.rows(table.number(words))
        assert lengths.tolist() == [len(w) for w in words] and bytes(values.astype(np.uint8)) == b"".join(words)
        largest = max(largest, table.bytes)
    assert largest < 2 << 20


def test_a_worker_keeps_one_table():
    first = shared_table("first", lambda: WordTable(lengths_and_letters))
    assert shared_table("first", lambda: None) is first and first.most_bytes == TABLE_BYTES
    shared_table("second", lambda: WordTable(lengths_and_letters))
    assert shared_table("first", lambda: WordTable(lengths_and_letters)) is not first
