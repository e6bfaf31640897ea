"""Quality classifier: supervised subword embeddings.

Every word, its character n-grams and every pair of neighbouring words are
hashed to learned vectors.  A document is their mean, and a softmax over it
gives the probability of good quality.  Vectors and output weights are trained
by stochastic gradient descent in numpy on a bounded sample of labelled
documents.  A pair of equal words has one vector whatever the word is, so
texts that stutter look alike.

The output is linear in the mean, so for scoring each vector is reduced to what
it adds to the log odds, and each word's n-grams to their sum.

Defined cases: a null or empty text is scored by the bias, that is by how common
good quality is.  Null labels and labels other than 0 and 1 aren't learned
from.  Without labels every score is 0.5.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.ngrams import hashed_ngrams
from forkline.llm.tables import unit_hash
from forkline.llm.words import WordTable, groups

NGRAM_SIZES = (3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 8
SAMPLE_DOCS = 4000
CHUNK_WORDS = 50_000
_REPEATED = 1


def _pairs(keys: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words by their hashes."""
    before, after = keys[:-1].astype(np.uint64), keys[1:].astype(np.uint64)
    mixed = (before * np.uint64(0x9E3779B97F4A7C15) + after) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(before == after, _REPEATED, (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)


def _counts(text: bytes, table: WordTable) -> np.ndarray:
    """How often each bucket occurs in a text."""
    words, total = text.split(), np.zeros(BUCKETS, np.int64)
    for start in range(0, len(words), CHUNK_WORDS):
        hashes, lengths = table.rows(table.number(words[max(start - 1, 0):start + CHUNK_WORDS]))
        first = np.cumsum(lengths) - lengths
        total += np.bincount(_pairs(hashes[first]), minlength=BUCKETS)
        total += np.bincount(hashes[lengths[0] if start else 0:] % BUCKETS, minlength=BUCKETS)
    return total


def sample_features(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE_DOCS) -> pd.DataFrame:
    """Buckets and shares of about ``most`` labelled documents, chosen by a hash of their ids."""
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    share = most / max(known.count(), 1)
    chosen = known.filter(unit_hash(F.lit(7), F.col("id")) < share).dropDuplicates(["id"])

    def features(batches):
        table = WordTable(lambda words: hashed_ngrams(words, NGRAM_SIZES), np.int64)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                counts = _counts(text.as_py() or b"", table)
                used = np.flatnonzero(counts)
                rows.append((used.astype("<i4").tobytes(), (counts[used] / max(counts.sum(), 1)).astype("<f4").tobytes()))
            buckets, shares = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
                                             ["label", "buckets", "shares"])

    return (docs.join(chosen, docs["doc_id"] == chosen["id"]).select("label", docs["text"].cast("binary"))
            .mapInArrow(features, "label int, buckets binary, shares binary").toPandas())


def train(sample: pd.DataFrame, epochs: int = 8, rate: float = 0.5, seed: int = 3) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log odds of label 1, and the bias."""
    if sample.empty:
        return np.zeros(BUCKETS, np.float32), 0.0
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    texts = [(np.frombuffer(b, "<i4"), np.frombuffer(s, "<f4")) for b, s in zip(sample["buckets"], sample["shares"])]
    truth = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for number in random.permutation(len(texts)):
            buckets, shares = texts[number]
            own = vectors[buckets]
            mean = shares @ own
            odds = np.exp((logits := mean @ output + bias) - logits.max())
            error = (odds / odds.sum() - truth[number]) * (rate * (1 - done / steps))
            # Shares are tiny in long texts; their root keeps the steps of rare and common buckets alike.
            vectors[buckets] = own - np.sqrt(shares)[:, None] * (output @ error)
            output -= np.outer(mean, error)
            bias -= error * 0.1
            done += 1
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The probability of label 1 for every text."""
    weights, bias = model

    def describe(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths, hashes = hashed_ngrams(words, NGRAM_SIZES)
        first = np.cumsum(lengths) - lengths
        sums = np.add.reduceat(weights[hashes % BUCKETS].astype(np.float64), first)
        return np.full(len(words), 3), np.column_stack((sums, lengths, hashes[first])).ravel()

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        table, found, texts = WordTable(describe, np.float64), [], texts.to_pylist()
        for start, stop in groups(texts):
            words = [text.split() for text in texts[start:stop]]
            numbers, at = table.number(list(chain.from_iterable(words))), 0
            for own in words:
                sums, counts, keys = table.values.values[:table.values.used].reshape(-1, 3)[numbers[at:at + len(own)]].T
                at += len(own)
                pairs = weights[_pairs(keys)]
                total = counts.sum() + len(pairs)
                found.append(bias + (sums.sum() + pairs.sum(dtype=np.float64)) / max(total, 1))
        return pa.array(1 / (1 + np.exp(-np.array(found, np.float64))))

    return scores(F.coalesce(text.cast("binary"), F.lit(b"")))
