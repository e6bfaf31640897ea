"""Near-duplicate documents by SimHash, found with a Gray-order index.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it.  Documents whose fingerprints differ in few bits are
linked, and links form groups.

Only distinct fingerprints are compared, so exact copies cost one row.  The top
of the index are masks: 64 bits are cut into one more part than bits may
differ, so two linked fingerprints agree in one part at least and meet below
its node.  Spark deals these nodes out, and very large ones are split by further
bits.  Below a node, fingerprints are sorted
by Gray rank, which puts those next to each other that differ in few bits.
Runs of eight become a node that holds the bits they share, runs of eight nodes
the next level.  A search adds up differences in shared bits and leaves out a
whole node as soon as they are too many, or if all below it is already in the
group of the fingerprint that searches.  That keeps large groups of near
copies from making all their pairs; each part reports a star per group.

Defined cases: a text without words (null, empty, white space) has fingerprint
zero and is linked like any other.  Repeated rows fall into one group.  Null
ids are ignored in the choice of a group's smallest id, which is null if there
is no other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.components import components
from forkline.llm.tables import join_by_size
from forkline.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FAN_OUT = 8
#: Most distinct fingerprints that one task compares below a top node.
NODE_VALUES = 200_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit number."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    pieces = map(joined.__getitem__, map(slice, starts[:len(ends) - last].tolist(), ends[last:].tolist()))
    count = len(words) - last
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 255):  # 255 bits add up to a byte at most
        bits = np.unpackbits(hashes[start:start + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of every text in a column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x or b"", shingle_words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Places of 64-bit numbers in the Gray order, in which neighbours differ in one bit."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Fingerprints of many top nodes, each with a tree over its own in Gray order."""

    def __init__(self, nodes: np.ndarray, values: np.ndarray, max_bits: int):
        order = np.lexsort((gray_rank(values), nodes))
        self.values, self.max_bits = values[order], max_bits
        nodes = nodes[order]
        new = np.concatenate(([True], nodes[1:] != nodes[:-1])) if len(nodes) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        self.place = np.arange(len(nodes)) - np.repeat(first, np.diff(np.append(first, len(nodes))))
        self.label = np.arange(len(nodes))
        # Levels from the leaves up: where each node's children start, the bits they share and which bits those are.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        place, every, some = self.place, self.values, self.values
        while len(place) and place.max() > 0 or not self.levels and len(place):
            starts = np.flatnonzero(place % FAN_OUT == 0)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            self.levels.append((np.append(starts, len(place)), every, ~(every ^ some)))
            place = place[starts] // FAN_OUT
        self.top = np.cumsum(new) - 1

    def search(self, searching: np.ndarray, settled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places within reach, without partners already in the same group."""
        who, node = searching, self.top[searching]
        for level in range(len(self.levels) - 1, -1, -1):
            starts, pattern, mask = self.levels[level]
            apart = np.bitwise_count((self.values[who] ^ pattern[node]) & mask[node])
            near = (apart <= self.max_bits) & (settled[level][node] != self.label[who])
            who, node = who[near], node[near]
            counts = starts[node + 1] - starts[node]
            ends = np.cumsum(counts)
            who = np.repeat(who, counts)
            node = np.arange(len(who)) + np.repeat(starts[node] - ends + counts, counts)
        near = (np.bitwise_count(self.values[who] ^ self.values[node]) <= self.max_bits) & (self.label[who] != self.label[node])
        return who[near], node[near]

    def settled(self) -> list[np.ndarray]:
        """Per level, the group that all fingerprints below a node are in, or -1."""
        found, low, high = [], self.label, self.label
        for starts, _, _ in self.levels:
            low, high = np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])
            found.append(np.where(low == high, low, -1))
        return found

    def unite(self, one: np.ndarray, other: np.ndarray) -> None:
        """Merge the groups of each pair of places."""
        pairs = np.unique(np.sort(np.stack((self.label[one], self.label[other])), axis=0), axis=1)
        parent = np.arange(len(self.label))
        for a, b in pairs.T.tolist():
            while parent[a] != a:
                parent[a] = a = parent[parent[a]]
            while parent[b] != b:
                parent[b] = b = parent[parent[b]]
            parent[max(a, b)] = min(a, b)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        self.label = parent[self.label]

    def link(self, block: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
        """A star per group: its other fingerprints and the one in the centre."""
        near = np.flatnonzero((self.place[1:] > 0) & (np.bitwise_count(self.values[1:] ^ self.values[:-1]) <= self.max_bits))
        self.unite(near, near + 1)
        # Few of each top node search first, then twice as many: the first of a dense group settle the rest.
        start, width, most = 0, 1, int(self.place.max(initial=-1))
        while start <= most:
            turn = np.flatnonzero((self.place >= start) & (self.place < start + width))
            for begin in range(0, len(turn), block):
                self.unite(*self.search(turn[begin:begin + block], self.settled()))
            start, width = start + width, width * 2
        others = np.flatnonzero(self.label != np.arange(len(self.label)))
        return self.values[others], self.values[self.label[others]]


def _parts(value: Column, bits: int, parts: int) -> list[Column]:
    """The lower ``bits`` of ``value`` cut into ``parts``, each with its number."""
    cuts = [bits * i // parts for i in range(parts + 1)]
    return [F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1).alias("bits"))
            for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]


def link_fingerprints(values: DataFrame, max_bits: int = MAX_BITS, most: int = NODE_VALUES) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``values`` has one column of distinct fingerprints.  A top node with more than
    ``most`` of them is split by the bits that it doesn't fix: cut into as many
    parts again, linked fingerprints agree in one of these too.
    """
    parts = max_bits + 1
    value = F.col(values.columns[0])
    # Turned so that the node's own part is on top, the other bits are the lower ones.
    turned = [F.shiftrightunsigned(value, end).bitwiseOR(F.shiftleft(value, 64 - end)) for end in (64 * (i + 1) // parts for i in range(parts))]
    nodes = [F.struct(node.alias("node"), rest.alias("rest")) for node, rest in zip(_parts(value, 64, parts), turned)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not found:
            return
        node, value = (np.concatenate(column) for column in zip(*found))
        one, other = GrayIndex(node, value.view(np.uint64), max_bits).link()
        yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(other.view(np.int64))], ["a", "b"])

    dealt = values.select(value.alias("value"), F.explode(F.array(*nodes)).alias("at")).select("value", "at.*")
    large = materialize(dealt.groupBy("node").count().filter(F.col("count") > most).select(F.col("node").alias("large")))
    if not large.isEmpty():
        below = F.array(*_parts(F.col("rest"), 64 - 64 // parts, parts))
        whole = F.array(F.lit(None).cast("struct<part:int,bits:bigint>"))
        dealt = join_by_size(dealt, large, F.col("node") == F.col("large"), row_bytes=40).select(
            "value", "node", F.explode(F.when(F.col("large").isNull(), whole).otherwise(below)).alias("below"))
        dealt = dealt.select("value", F.struct("node", "below").alias("node"))
    return dealt.select(F.xxhash64("node").alias("node"), "value").repartition("node").mapInArrow(search, "a long, b long")


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint`` and its group's ``component_id`` and ``first``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, ``first``
    the (``doc_id``, ``text_key``) of the document that stands for the group.
    """
    keyed = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                    fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    own = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    values = materialize(keyed.groupBy("fingerprint").agg(F.min(own).alias("first")))
    linked = components(link_fingerprints(values.select("fingerprint"), max_bits))
    groups = values.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("first"))
    # The wrapped keys make Spark deal both sides out anew, so that it can split a fingerprint with many copies.
    groups = (groups.drop("first").join(firsts, "component")
              .select(F.struct("fingerprint").alias("key"), F.struct("first.doc_id", "first.text_key").alias("first")))
    return (keyed.join(groups, F.struct("fingerprint") == F.col("key"))
            .select("doc_id", "text_key", "fingerprint", F.col("first.doc_id").alias("component_id"), "first"))


def keep_first_of_groups(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest id of each group stays."""
    grouped = materialize(group_documents(docs, **options))
    same = lambda other: docs["doc_id"].eqNullSafe(other["id"]) & (F.xxhash64(docs["text"]) == other["key"])
    named = grouped.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "first")
    dropped = named.filter(~F.struct(F.col("id").alias("doc_id"), F.col("key").alias("text_key")).eqNullSafe(F.col("first"))).select("id", "key").distinct()
    kept = join_by_size(docs, dropped, same(dropped), row_bytes=40, how="left_anti")
    repeated = named.groupBy("id", "key").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.withColumn("__key", F.xxhash64("text")).dropDuplicates(["doc_id", "__key"]).drop("__key")
