"""Language identification by the nearest of several centroids per language.

A text is the vector of its hashed character n-grams: logarithms of their
counts, weighted by how few texts have them, at length one.  The texts of each
language are clustered, and a text gets the language of the centroid with the
largest cosine.  If it is farther from it than nearly all texts that the
language was learned from, it is marked as rejected.

Weights count all texts that may be learned from.  Centroids are fitted on a
bounded sample of each language.

Defined cases: null texts and texts without a letter are ``und`` with score 0.
Texts without a language aren't learned from.  If nothing can be learned, every
text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.ngrams import hashed_ngrams
from forkline.llm.tables import unit_hash
from forkline.llm.words import WordTable, shared_table

NGRAM_SIZES = (1, 2, 3)
FEATURES = 1 << 12
CENTROIDS = 4
SAMPLE_TEXTS = 500
CHUNK_WORDS = 50_000
UNKNOWN = "und"
#: Parts words at every ASCII character that isn't a letter.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class Centroids:
    """Unit vectors by row, their languages, the least cosine each accepts, and the n-grams' weights."""

    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray
    weights: np.ndarray


def _table() -> WordTable:
    """One table per worker, for all batches and tasks that it gets."""
    return shared_table(NGRAM_SIZES, lambda: WordTable(lambda words: hashed_ngrams(words, NGRAM_SIZES), np.int64))


def counts(text: bytes, table: WordTable) -> np.ndarray:
    """How often each hashed n-gram occurs in the letters of a text, in lower case."""
    words, total = text.decode("utf-8", "replace").lower().encode().translate(_LETTERS).split(), np.zeros(FEATURES, np.int64)
    for start in range(0, len(words), CHUNK_WORDS):
        distinct, often = np.unique(table.number(words[start:start + CHUNK_WORDS]), return_counts=True)
        hashes, lengths = table.rows(distinct)
        total += np.bincount(hashes % FEATURES, np.repeat(often, lengths), FEATURES).astype(np.int64)
    return total


def unit_vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * weights
    return vector / max(np.sqrt(vector @ vector), 1e-12)


def rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each n-gram by the number of texts that have it, over all of ``docs``."""
    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found, texts = _table(), np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found[:FEATURES] += counts(text.as_py() or b"", table) > 0
                texts += 1
        found[FEATURES] = texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(found)], ["feature", "texts"])

    summed = (docs.select(F.col("text").cast("binary")).mapInArrow(having, "feature long, texts long")
              .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    texts = np.zeros(FEATURES + 1)
    texts[summed["feature"]] = summed["texts"]
    return np.log((1 + texts[FEATURES]) / (1 + texts[:FEATURES])) + 1


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Up to ``count`` unit centroids; each new one begins at the vector farthest from the others."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == n].mean(axis=0) if (nearest == n).any() else centres[n] for n in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> Centroids:
    """Learn from ``text`` and ``lang``; about ``sample_texts`` of each language are clustered.

    They are chosen by a hash of ``doc_id`` and text, so that copies of a text are drawn one by one.
    """
    docs = docs.filter("lang is not null and text is not null")
    weights = rarity(docs)
    shares = docs.groupBy("lang").agg((F.lit(float(sample_texts)) / F.count("*")).alias("share"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table()
        for batch in batches:
            rows = [unit_vector(counts(text.as_py(), table), weights).astype("<f4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "vector"])

    sample = (docs.join(F.broadcast(shares), "lang").filter(unit_hash(F.lit(11), "doc_id", "text") < F.col("share"))
              .select("lang", F.col("text").cast("binary")).mapInArrow(vectors, "lang string, vector binary").toPandas())
    found, languages, least = [np.zeros((0, FEATURES), np.float32)], [], []
    for language, own in sorted(sample.groupby("lang")["vector"]):
        own = np.array([np.frombuffer(v, "<f4") for v in own])
        centres = cluster(own, centroids)
        found.append(centres)
        languages += [language] * len(centres)
        least += [0.8 * np.quantile((own @ centres.T).max(axis=1), 0.01)] * len(centres)
    return Centroids(np.vstack(found).astype(np.float32), languages, np.array(least), weights)


def predict(text: Column, model: Centroids) -> Column:
    """``lang``, ``score`` (the cosine) and ``rejected`` for every text."""
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        table, languages, scores, rejected = _table(), [], [], []
        for text in texts:
            data = text.as_py() or b""
            if not model.languages or not any(map(str.isalpha, data.decode("utf-8", "replace"))):
                best, cosine = None, 0.0
            else:
                cosines = model.vectors @ unit_vector(counts(data, table), model.weights).astype(np.float32)
                best = int(cosines.argmax())
                cosine = float(np.clip(cosines[best], 0, 1))
            languages.append(UNKNOWN if best is None else model.languages[best])
            scores.append(cosine)
            rejected.append(best is None or cosine < model.least[best])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                                          ["lang", "score", "rejected"])

    return nearest(F.coalesce(text.cast("binary"), F.lit(b"")))
