"""Line dedup: lines that repeat an earlier one, exactly or but for one word, are removed.

The first document in order of id, and the first line in it, keeps a line.
A line is also removed if an earlier one that stays differs by one word that was
put in, left out or changed, and the longer of both has ``MIN_WORDS`` words or more.

Near repeats are found by their deletion neighbourhood.  Each line gives its
own hash and those of all variants with one word left out; two lines within one
edit share one of these.  Lines that share a hash are compared with the earliest
of them only, so a template used by thousands of lines makes no pairs, and each
variant is verified on the words.

Most lines are like no other, and their variants would be many times the text.
So variants are made only for lines that share a half with another line, as
any two within one edit do.

Defined cases: a null text stays null.  Lines without words stay.  Rows equal in
id and text count as one document.  Null ids come last.  A document whose lines
are all repeats keeps its row, with an empty text.  ``n_chars`` is brought up to
date if there is such a column; all other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.llm.tables import WORD_PATTERN, join_by_size
from forkline.llm.words import groups
from forkline.session import materialize

MIN_WORDS = 8
_FACTOR = 0x9E3779B97F4A7C15


def _words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), F.lit(0))


def _order() -> Column:
    """Where a line stands: documents by id, then text, then lines from the top."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "place")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _halves(words: list[bytes]) -> list[int]:
    """Hashes of the first and second halves of a line, cut as for its own length and for one word less."""
    from xxhash import xxh64_intdigest as hashed

    count = len(words)
    if count < MIN_WORDS - 1:
        return []
    middle, lower = count // 2, (count - 1) // 2
    own = [hashed(b" ".join(words[:middle]), 2 * count), hashed(b" ".join(words[middle:]), 2 * count + 1)]
    if count < MIN_WORDS:
        return own
    return own + [hashed(b" ".join(words[:lower]), 2 * count - 2), hashed(b" ".join(words[lower + 1:]), 2 * count - 1)]


def hash_lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: its document and ``place``, a 128-bit hash as ``key``, and its ``halves``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for start, end in groups(texts):
                rows, places, keys, halves, ends = [], [], [], [], [0]
                for row in range(start, end):
                    for place, line in enumerate((texts[row] or b"").split(b"\n")):
                        if words := line.split():
                            rows.append(row)
                            places.append(place)
                            keys.append(xxh3_128_digest(line))
                            halves += _halves(words)
                            ends.append(len(halves))
                one, two = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2).T
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(halves, np.uint64).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), batch.column(1).take(pa.array(rows, pa.int64())),
                     pa.array(places, pa.int32()), pa.array(one.copy()), pa.array(two.copy()), found],
                    ["doc_id", "text_key", "place", "one", "two", "halves"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = T.StructType([texts.schema["doc_id"]]).add("text_key", "long").add("place", "integer").add("one", "long").add("two", "long")
    schema.add("halves", T.ArrayType(T.LongType()))
    return texts.mapInArrow(hashed, schema).select("doc_id", "text_key", "place", F.struct("one", "two").alias("key"), "halves")


def variants(lines: DataFrame) -> DataFrame:
    """The hash of each line (``left_out`` -1) and, from ``MIN_WORDS`` words on, of the line without each of its words.

    The hash of a list of words is a sum of word hashes times powers of a
    constant, so that leaving out a word takes one step.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        def table(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["number", "hash", "size", "left_out"])

        for batch in batches:
            rows, made = [], 0
            for number, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                count = len(words)
                values = np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in words), np.uint64, count)
                powers = np.cumprod(np.append(np.uint64(1), np.full(count, _FACTOR, np.uint64)))
                before = np.append(np.uint64(0), np.cumsum(values * powers[:-1]))
                # Words after the one left out move up by one place.
                after = np.append(np.cumsum((values[1:] * powers[:-2])[::-1])[::-1], np.uint64(0))
                found = np.append(before[-1:], before[:-1] + after).view(np.int64)
                if count < MIN_WORDS:
                    found, count = found[:1], 0
                rows.append((np.full(count + 1, number), found, np.append(len(words), np.full(count, count - 1)), np.arange(-1, count)))
                made += count + 1
                if made > 200_000:
                    yield table(rows)
                    rows, made = [], 0
            if rows:
                yield table(rows)

    return lines.select("number", "words").mapInArrow(hashed, "number long, hash long, size long, left_out long")


def _without(words: Column, place: Column) -> Column:
    """``words`` without the one at ``place``; -1 leaves out none."""
    return F.when(place < 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), F.greatest(place, F.lit(0)).cast("int")), F.slice(words, (place + 2).cast("int"), F.size(words))))


def _verified(keyed: DataFrame, lines: DataFrame) -> DataFrame:
    """``keyed`` without variants whose words differ from those of the first variant with the same hash."""
    change = F.struct("hash", "size")
    first = keyed.groupBy(change.alias("key")).agg(F.min(F.struct("number", "left_out")).alias("first")).select(
        F.struct("key").alias("wrapped"), "first")
    own, other = lines.select("number", "words"), lines.select(F.col("number").alias("other"), F.col("words").alias("other_words"))
    pairs = keyed.join(first, F.struct(change) == F.col("wrapped")).join(own, "number").join(other, F.col("first.number") == F.col("other"))
    same = _without(F.col("words"), F.col("left_out")) == _without(F.col("other_words"), F.col("first.left_out"))
    return pairs.filter(same).select("number", change.alias("rest"), "left_out")


def _least_near(members: DataFrame, value: Column) -> DataFrame:
    """Per line, the least ``value`` of the lines within one word of it; it may be its own.

    Lines that leave the same ``rest`` are within one word of each other if they
    leave out the same place, or if one of them leaves out none.
    """
    places = members.groupBy("rest", "left_out").agg(F.min(value).alias("same"))
    rests = places.groupBy("rest").agg(F.min(F.when(F.col("left_out") < 0, F.col("same"))).alias("whole"),
                                       F.min(F.when(F.col("left_out") >= 0, F.col("same"))).alias("longer"))
    least = F.when(F.col("left_out") < 0, F.col("longer")).otherwise(F.least("same", "whole"))
    near = places.join(rests, "rest").select(F.struct("rest", "left_out").alias("key"), least.alias("least"))
    return members.join(near, F.struct("rest", "left_out") == F.col("key")).groupBy("number").agg(F.min("least").alias("least"))


def near_repeats(lines: DataFrame) -> DataFrame:
    """The ``number`` of each line within one word of an earlier one that stays.

    ``lines`` has distinct lines: ``number`` by order and ``words``.  In each
    round, lines without an earlier near line stay, and those near them go;
    what is left has only lost neighbours and is looked at again.
    """
    keyed = materialize(variants(lines))
    # Nearly all variants belong to one line only; the others are few enough to be joined.
    shared = (keyed.groupBy("hash").agg(F.min("number").alias("low"), F.max("number").alias("high"))
              .filter("low <> high").select(F.col("hash").alias("shared")))
    keyed = materialize(join_by_size(keyed, shared, F.col("hash") == F.col("shared"), row_bytes=40, how="left_semi"))
    members, gone = materialize(_verified(keyed, lines)), lines.select("number").limit(0)
    while not members.isEmpty():
        staying = (_least_near(members, F.col("number")).filter("coalesce(least >= number, true)")
                   .select("number", F.col("number").alias("stays")))
        members = materialize(members.join(staying, "number", "left"))
        near = materialize(_least_near(members, F.col("stays")).filter("least < number").select("number"))
        gone = gone.union(near)
        members = materialize(members.filter("stays is null").drop("stays").join(near, "number", "left_anti"))
    return gone


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The places of repeated lines per document: ``doc_id``, ``text_key``, ``places``."""
    hashed = materialize(hash_lines(docs))
    first = materialize(hashed.groupBy("key").agg(F.min(_order()).alias("first"), F.count("*").alias("times"), F.max("halves").alias("halves")))
    halves = first.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key.one").alias("low"), F.max("key.one").alias("high")).filter("low <> high")
    shared = shared.select(F.struct("half").alias("wrapped"))
    suspects = join_by_size(halves, shared, F.struct("half") == F.col("wrapped"), row_bytes=60, how="left_semi").select("key").distinct()
    suspects = first.select("key", "first").join(suspects, "key").select(F.col("key").alias("line_key"), "first")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    found = join_by_size(lines, suspects, _order() == F.col("first"), row_bytes=100, how="inner")
    # A row that is there several times brings its lines as often; each line counts once.
    found = materialize(found.select("first", "line_key", _words(F.col("line")).alias("words")).dropDuplicates(["line_key"]))
    # Numbers in the order of lines, dense enough for a long: ranges of the order are numbered one after the other.
    found = materialize(found.repartitionByRange("first").sortWithinPartitions("first")
                        .select(F.monotonically_increasing_id().alias("number"), "line_key", "words"))
    near = near_repeats(found.select("number", "words"))
    near = found.join(near, "number").select(F.col("line_key").alias("key"), F.lit(True).alias("near"))
    # Lines that occur once and are near no other stay as they are.
    decided = (first.select("key", "first", "times").join(near, "key", "left").filter("near or times > 1")
               .select(F.struct("key").alias("wrapped"), "first", F.coalesce("near", F.lit(False)).alias("near")))
    again = join_by_size(hashed.drop("halves"), decided, F.struct("key") == F.col("wrapped"), row_bytes=100, how="inner")
    again = again.filter(F.col("near") | (_order() != F.col("first")))
    return again.groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines in ``text``."""
    repeated = repeated_lines(docs).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("places").alias("__places"))
    joined = join_by_size(docs, repeated, docs["doc_id"].eqNullSafe(repeated["__id"]) & (F.xxhash64(docs["text"]) == repeated["__key"]),
                          row_bytes=150 + 4 * F.size("__places"))
    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places"))
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    text = F.when(F.col("__places").isNull(), docs["text"]).otherwise(_with(F.split(docs["text"], "\n"), without))
    cleaned = joined.select(*[(text if c == "text" else docs[c]).alias(c) for c in docs.columns], "__places")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("__places").isNull(), F.col("n_chars")).otherwise(length))
    return cleaned.drop("__places")
