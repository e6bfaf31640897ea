"""Corpus jobs over the landed tables: each applies one operator to a whole table.

Every job takes ``(spark, folder)``.  Jobs that tokenise read public vocabulary
files from the folder ``tokenizers``, by default the one that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm import (decontamination, fertility, language, lines, merkle, mixing, neighbours, packing, phrases, pii, quality,
                          secrets, simhash)
from forkline.llm.ngrams import held_out
from forkline.llm.tables import read


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document, with its source's size and target in words."""
    return mixing.plan_mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the ids of every document lie in training sequences, with a checksum of each piece."""
    pieces = packing.pack(read(spark, folder, "documents"), _vocabulary("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    return simhash.group_documents(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those that the base rules find, and all spans."""
    base = [rule.kind for rule in secrets.BASE_RULES]
    found = read(spark, folder, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    spans = F.col("found")
    return found.select(
        "doc_id", *[_count(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_written(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _written(spans).alias("spans"))


def tokenizer_fertility(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Which documents the quality rules keep, with the counts and token measures behind it."""
    measured = read(spark, folder, "documents").select(
        "doc_id", fertility.measure(F.col("text"), _vocabulary("piece_bpe_32k.model", tokenizers)).alias("m"))
    m, failed = F.col("m"), fertility.base_failed(F.col("m"))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", failed.alias("base_failed"),
        (~failed & fertility.fits(m)).alias("kept"), "m.script", "m.n_tokens", "m.byte_tokens", "m.entropy")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels of documents that aren't held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.train(quality.sample_features(docs, labels.filter(~held_out(F.col("doc_id"))), "quality"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from documents that aren't held out."""
    docs = read(spark, folder, "documents")
    model = language.fit(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what has a fixed format, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("spans")
    return pii.find_personal_data(docs, pii.fit(docs)).select(
        "doc_id", *[_count(spans, kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(_written(F.filter(spans, lambda s: s["kind"].isin(*pii.KINDS))), 256).alias("base_sha256"),
        _written(spans).alias("spans"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that an earlier document or line has, exactly or but for one word."""
    return lines.remove_repeated_lines(read(spark, folder, "documents"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, checked against its text; for every other document (by a checksum of
    its id) against the text without line ends, as if it had been damaged."""
    docs, text = read(spark, folder, "documents"), F.col("text")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate(text, "\n", "")).otherwise(text)
    leaf = lambda text: merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = docs.select("doc_id", "source", leaf(text).alias("leaf"), leaf(damaged).alias("found"))
    proven = merkle.prove(leaves, tree="source", key="doc_id").withColumn("folded", merkle.fold(F.col("found"), F.col("proof")))
    return proven.select(
        "doc_id", *[merkle.as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(merkle.as_text(merkle.siblings(F.col("proof"))), 256).alias("proof_sha256"),
        merkle.as_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language with their counts."""
    return phrases.mine(read(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in benchmark items, and in which."""
    found = decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
