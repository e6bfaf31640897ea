"""Mixing sources to target weights.

The words of every source are counted, the sources share the corpus size by
weight, and the share over the source's own size is the rate at which its
documents are repeated.  A document is taken ``floor(rate)`` times, plus once
more with the probability of the rate's fraction.  That draw depends only on a
seed and the document, so a rerun takes the same documents.

Defined cases: a null text has no words.  Null is a source of its own and
comes last in the order of sources.  A source without words gets the target 0
and its documents are not taken.  Equal rows share one draw.  An empty table
gives an empty result.  Input columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.tables import WORD_PATTERN, join_by_size, unit_hash

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Weights
    repeat over the sources in code-point order.  A target stops at
    ``max_repeats`` times the source's size; what is cut off is shared by
    weight among the others until none is above its limit.  In the end there
    is one level of words per unit of weight, and every source gets that
    level times its weight or its limit.  Sources are visited by limit per
    weight: the first one above the level that is left over sets it.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fill", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (sizes.withColumn("place", F.row_number().over(named))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.col("place") - 1) % len(weights) + 1))
              .withColumn("most", F.col("source_size") * float(max_repeats))
              .withColumn("fill", F.col("most") / F.col("weight")))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levelled = ranked.withColumn("own_level", left / F.sum("weight").over(onward))
    level = F.min_by("own_level", F.when(F.col("fill") > F.col("own_level"), F.struct("fill", "place"))).over(everyone)
    return levelled.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             seed: int = 20_250_101) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it."""
    sizes = (docs.select("source", word_count(F.col("text")).alias("words"))
             .groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = source_targets(sizes, weights, max_repeats).select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"))
    joined = join_by_size(docs, targets, docs["source"].eqNullSafe(targets["__source"]), row_bytes=200)
    rate = F.when(F.col("__source_size") > 0, F.col("__target") / F.col("__source_size")).otherwise(0.0)
    drawn = unit_hash(F.lit(seed), F.col("doc_id"), F.col("text")) < rate - F.floor(rate)
    results = {
        "size": word_count(F.col("text")),
        "source_size": F.col("__source_size"),
        "target": F.col("__target"),
        "copies": F.floor(rate) + drawn.cast("long"),
    }
    kept = [joined[c] for c in docs.columns if c not in results]
    return joined.select(*kept, *[column.alias(name) for name, column in results.items()])


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` takes it, with the columns of ``docs``."""
    planned = plan_mix(docs.select("*", F.struct("*").alias("__document")), **options)
    return (planned.filter("copies > 0")
            .select("__document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("__document.*"))
