"""Collocations: phrases whose words stand together more often than by chance.

Phrases of up to ``MOST_WORDS`` words are counted by prefix-free parsing.  Texts
are cut wherever a sequence of words has a certain hash, so the same passage is
cut alike in every text.  The chunks overlap by that sequence, and equal chunks
are stored once with their frequency.  Word sequences are then counted inside the
distinct chunks, weighted.  Each is counted in the chunk in which it starts
before the overlap, so none is missed or counted twice.

A phrase is only as frequent as the rarest of its parts.  So sequences are
counted by length, and only those whose parts both pass a filter of frequent
ones.  Filters and counts by hash only choose; what is left is counted by its words.

Defined cases: texts are split into pieces at ``PIECE_ENDS``, and phrases don't
reach across.  Null texts are empty.  Texts without a language are ``und``.
Repeated rows count as often as they are there.  Other columns are ignored.
Without frequent phrases there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.hashes import HASH_BITS, HashFilter, filter_of, mixed, sequence_hashes, words_of
from forkline.llm.words import groups
from forkline.session import job_folder, materialize

MOST_WORDS = 5
LEAST_TIMES = 100
MOST_PHRASES = 2000
#: Chunks are this many words long on average.
CHUNK_WORDS = 64

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = b"\n"
_OVERLAP = MOST_WORDS - 1
_LOWER = bytes(10 if c in PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_END_HASH = words_of(_END)[0][0]


def parse(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``chunk`` and how many ``times`` it is there.

    Words are parted by spaces; a line end stands for the end of a piece.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in groups(texts):
                # Each text closes with as many ends as chunks overlap, so that its last chunk is like the others.
                closed = [(text or b"").translate(_LOWER).replace(_END, b" \n ") + b" \n" * _OVERLAP for text in texts[start:stop]]
                data = b" ".join(closed)
                words, starts, ends = words_of(data)
                firsts = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in closed]))
                cuts = np.flatnonzero(sequence_hashes(words, _OVERLAP) % np.uint64(chunk_words) == 0)
                cuts = np.union1d(cuts, firsts[:-1])
                last = np.append(cuts[1:], len(words) - _OVERLAP) + _OVERLAP
                owners = np.searchsorted(firsts, cuts, side="right") - 1
                # A cut inside the closing ends begins no chunk, and no chunk reaches into the next text.
                last = np.minimum(last, firsts[owners + 1])
                own = last - cuts > _OVERLAP
                found = [data[a:b] for a, b in zip(starts[cuts[own]].tolist(), ends[last[own] - 1].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners[own] + start)), pa.array(found, pa.binary())],
                                                 ["lang", "chunk"])

    lang = F.coalesce(F.col("lang"), F.lit("und"))
    return (docs.select(lang.alias("lang"), F.col("text").cast("binary")).mapInArrow(chunks, "lang string, chunk binary")
            .groupBy("lang", "chunk").agg(F.count("*").alias("times")))


class _Sequences:
    """The words of many chunks: their hashes, how often each counts, and where sequences may start."""

    def __init__(self, langs: list[str], chunks: list[bytes], times: np.ndarray):
        from xxhash import xxh64_intdigest

        self.langs, self.data = langs, b" ".join(chunks)
        self.words, self.starts, self.ends = words_of(self.data)
        firsts = np.searchsorted(self.starts, np.cumsum([0] + [len(chunk) + 1 for chunk in chunks]))
        self.owners = np.repeat(np.arange(len(chunks)), np.diff(firsts))
        self.times = times[self.owners]
        self.salts = np.array([xxh64_intdigest(lang) for lang in langs], np.uint64)[self.owners]
        self.inside = self.words != _END_HASH
        self.starting = np.ones(len(self.words), bool)
        for back in range(1, _OVERLAP + 1):
            self.starting[firsts[1:] - back] = False

    def frequent(self, filters: Sequence[HashFilter]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length, where sequences start that pass their filter and whose parts do, and their hashes.

        The last length is one more than there are filters, if that isn't too long.
        """
        allowed = self.inside
        for size in range(1, min(len(filters) + 1, MOST_WORDS) + 1):
            places = np.flatnonzero(allowed)
            hashes = np.full(len(places), size, np.uint64)
            for place in range(size):
                hashes = mixed(hashes + self.words[places + place])
            hashes ^= self.salts[places]
            if size <= len(filters):
                passed = filters[size - 1].passing(hashes)
                places, hashes = places[passed], hashes[passed]
            own = self.starting[places]
            yield size, places[own], hashes[own]
            # A longer sequence needs both of its parts that are one word shorter.
            allowed = np.zeros(len(self.words) + 1, bool)
            allowed[places] = True
            allowed = allowed[:-1] & allowed[1:]

    def summed(self, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes, a place of each, and how often it is there."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        return distinct, places[first], np.bincount(which, self.times[places], len(distinct)).astype(np.int64)

    def phrase(self, place: int, size: int) -> str:
        return b" ".join(self.data[self.starts[place]:self.ends[place + size - 1]].split()).decode("utf-8", "replace")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[_Sequences]:
    for batch in batches:
        langs, chunks, times = (batch.column(c) for c in ("lang", "chunk", "times"))
        langs, chunks, times = langs.to_pylist(), chunks.to_pylist(), times.to_numpy()
        for start, stop in groups(chunks, 4 << 20):
            yield _Sequences(langs[start:stop], chunks[start:stop], times[start:stop])


def frequent_sequences(chunks: DataFrame, least: int) -> list[HashFilter]:
    """For each length but the last, a filter of the word sequences that are there ``least`` times or more.

    The longest sequences are few once both of their parts have to pass, so they are only counted by their words.
    """
    filters: list[HashFilter] = []
    for _ in range(MOST_WORDS - 1):
        def count(batches: Iterator[pa.RecordBatch], known=tuple(filters)) -> Iterator[pa.RecordBatch]:
            for sequences in _sequences(batches):
                *_, (_, places, hashes) = sequences.frequent(known)
                found, _, times = sequences.summed(places, hashes)
                # Only the bits that filters look at are shuffled.
                found &= np.uint64((1 << HASH_BITS) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["hash", "times"])

        counted = chunks.mapInArrow(count, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
        filters.append(filter_of(materialize(counted.filter(F.col("times") >= least).select("hash"))))
    return filters


def count_phrases(chunks: DataFrame, least: int = LEAST_TIMES) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``times`` of all word sequences that are there ``least`` times or more.

    Rows of size 0 count all words of a language.
    """
    filters = frequent_sequences(chunks, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _sequences(batches):
            words = s.starting & s.inside
            totals = np.bincount(s.owners[words], s.times[words], len(s.langs)).astype(np.int64)
            rows = [(s.langs, [0] * len(s.langs), [""] * len(s.langs), totals.tolist())]
            for size, places, hashes in s.frequent(filters):
                _, first, times = s.summed(places, hashes)
                rows.append(([s.langs[owner] for owner in s.owners[first].tolist()], [size] * len(first),
                             [s.phrase(place, size) for place in first.tolist()], times.tolist()))
            columns = [[value for part in column for value in part] for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))],
                                             ["lang", "size", "phrase", "times"])

    return (chunks.mapInArrow(count, "lang string, size int, phrase string, times long").groupBy("lang", "size", "phrase")
            .agg(F.sum("times").alias("times")).filter((F.col("size") == 0) | (F.col("times") >= least)))


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def score_phrases(counted: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r``, ``n`` and ``score`` of every phrase of two words or more, at its weakest cut.

    A phrase that is there ``a`` times is cut in two parts that are there ``l`` and
    ``r`` times among ``n`` words; its score is 1000 a n / (l r), rounded down.
    """
    known = lambda phrase, times: counted.filter("size > 0").select("lang", F.col("phrase").alias(phrase), F.col("times").alias(times))
    words = counted.filter("size = 0").select("lang", F.col("times").alias("n"))
    cuts = (counted.filter("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"),
                                              F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("first", _part(1, F.col("cut"))).withColumn("rest", _part(F.col("cut") + 1, F.col("size"))))
    exact = lambda one, other: F.col(one).cast("decimal(19,0)") * F.col(other).cast("decimal(19,0)")
    scored = (cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).join(words, "lang")
              .withColumn("over", (exact("a", "n") * F.lit(1000)).cast("decimal(38,0)")).withColumn("under", exact("l", "r"))
              .withColumn("score", F.expr("over div under")))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def inside_longer(counted: DataFrame) -> DataFrame:
    """The phrases that are never there but as a part of one longer phrase."""
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _part(start, size))))
    longer = counted.filter("size > 2").select("lang", "times", F.explode(parts).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("times").alias("most"))
    return counted.join(most, ["lang", "phrase"]).filter("most >= times").select("lang", "phrase")


def mine(docs: DataFrame, least: int = LEAST_TIMES, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores, of those that are there ``least`` times or more.

    The chunks are stored in this run's folder below ``spark.checkpoint.dir``.
    """
    folder = job_folder(docs.sparkSession, "phrases")
    parse(docs).write.option("compression", "zstd").parquet(folder)
    counted = materialize(count_phrases(docs.sparkSession.read.parquet(folder), least))
    scored = score_phrases(counted).join(inside_longer(counted), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
