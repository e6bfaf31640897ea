"""Packing documents into fixed training windows: concatenate and cut.

Token ids of all documents, each closed by an end id, form one long stream
that is cut every ``window`` ids.  Only the last window can be short, so there
is next to no padding.

The stream is never put together.  A first pass turns every document into ids,
notes how many ids its task has seen before it, and stores both.  The tasks'
totals, one small row each, are summed up to give every task its place in the
stream.  The second pass cuts each document where windows end, so documents
that cross a boundary leave one record per window.

Defined cases: a null text is empty and consists of the end id.  Repeated rows
and repeated document ids are packed each for itself.  An empty table gives
no pieces.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.tables import join_by_size
from forkline.llm.words import WordTable, groups, shared_table
from forkline.session import job_folder

WINDOW = 4096
END_ID = 2

_TOKENS = "doc_id long, slice long, before long, doc_tokens long, ids binary"

#: A full stop or comma that closes a word and follows a letter or digit (ASCII or Latin-1).
_CLOSING = re.compile(rb"[.,](?![^\x20\x09-\x0D])(?:(?<=[a-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))", re.DOTALL)


def stems(text: bytes) -> list[bytes]:
    """The words of ``text`` in lower case, with closing full stops and commas apart.

    A tokenizer that lower-cases texts and merges letters only with letters
    gives them the same ids as the text.  Special tokens are written as they
    are, so a text that may hold one isn't changed.
    """
    return text.split() if b"<|" in text else _CLOSING.sub(rb" \g<0>", text.lower()).split()


def stem_tokens(tokenizer_file: str) -> WordTable:
    """Token ids per stem.

    Lower-case Latin letters pass the tokenizer's normalisation and split
    patterns unchanged, so these words go to its merges directly.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    whole = Tokenizer.from_file(tokenizer_file)
    merges = Tokenizer(whole.model)
    merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [w.decode("utf-8", "replace") for w in found]
        lowered = [w.lower() for w in words]
        plain = [w.isalpha() and max(w) < "\u0250" for w in lowered]
        own = iter([x.ids for x in merges.encode_batch_fast([w for w, p in zip(lowered, plain) if p], add_special_tokens=False)])
        rest = iter([x.ids for x in whole.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)])
        ids = [next(own) if p else next(rest) for p in plain]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return lengths, np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))

    return WordTable(encode)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids as little-endian 32-bit numbers, with the ids that its task saw before it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(tokenizer_file, lambda: stem_tokens(tokenizer_file))
        piece, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, stop in groups(texts):
                words = [stems(text or b"") for text in texts[start:stop]]
                ids, lengths = table.rows(table.number(list(chain.from_iterable(words))))
                word_ends = np.cumsum([len(own) for own in words])
                ends = np.concatenate(([0], np.cumsum(lengths)))[word_ends]
                ids = np.insert(ids, ends, end_id).astype("<i4")
                ends = ends + np.arange(1, len(ends) + 1)
                counts = np.diff(ends, prepend=0)
                offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.slice(start, stop - start), pa.array(np.full(len(counts), piece)),
                    pa.array(before + ends - counts), pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ], ["doc_id", "slice", "before", "doc_tokens", "ids"])
                before += int(ends[-1])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(encode, _TOKENS))


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a window.

    ``start``, ``length`` and ``ids`` are the piece within its document of
    ``doc_tokens`` ids, ``sequence_id`` and ``offset`` its place.  The ids are
    stored in this run's folder below ``spark.checkpoint.dir``, from which the
    result is read.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "packing")
    tokenize(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(_TOKENS).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = (stored.groupBy(F.col("slice").alias("part")).agg(F.sum("doc_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")))
    placed = (join_by_size(stored, places, F.col("slice") == F.col("part"), row_bytes=24, how="inner")
              .withColumn("first", F.col("offset") + F.col("before"))
              .withColumn("last", F.col("first") + F.col("doc_tokens") - 1))

    def piece(sequence):
        begin = F.greatest(F.col("first"), sequence * window)
        length = F.least(F.col("last") + 1, (sequence + 1) * window) - begin
        start = begin - F.col("first")
        return F.struct(
            start.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
            (begin - sequence * window).alias("offset"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    windows = F.sequence(F.floor(F.col("first") / window), F.floor(F.col("last") / window))
    return (placed.select("doc_id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("piece"))
            .select("doc_id", "doc_tokens", "piece.*"))
