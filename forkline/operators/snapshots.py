"""Snapshot headers: de-duplication, consecutive pairs and the newest
snapshot of each catalog.

Headers are tiny next to plugins and forks (one row per published
snapshot), so ordering them per catalog with a window is cheap; the
resulting id lists are then used to semi-join the large tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Model version the diff understands.
EXPECTED_MODEL_VERSION = "1"


def distinct_headers(snapshots: DataFrame) -> DataFrame:
    """One header per snapshot_id (repeated arrivals are exact copies)."""
    return snapshots.dropDuplicates(["snapshot_id"])


def consecutive_pairs(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with its predecessor in its catalog, ordered by
    (updated, snapshot_id).  The first snapshot of a catalog has no pair."""
    order = Window.partitionBy("catalog_id").orderBy("updated", "snapshot_id")
    return (distinct_headers(snapshots)
            .select("catalog_id", "snapshot_id", "updated", "model_version",
                    F.lag("snapshot_id").over(order).alias("old_snapshot_id"),
                    F.lag("model_version").over(order).alias("old_model_version"),
                    F.lag("updated").over(order).alias("old_updated"))
            .where(F.col("old_snapshot_id").isNotNull()))


def gated_pairs(snapshots: DataFrame) -> DataFrame:
    """Consecutive pairs with ``passes``: both versions are exactly "1"."""
    passes = ((F.col("model_version") == EXPECTED_MODEL_VERSION)
              & (F.col("old_model_version") == EXPECTED_MODEL_VERSION))
    return consecutive_pairs(snapshots).withColumn("passes", F.coalesce(passes, F.lit(False)))


def version_gate(snapshots: DataFrame) -> DataFrame:
    """Consecutive pairs with ``passes``: both versions are exactly "1".

    A failed pair is not an error; it simply contributes nothing to a diff.
    """
    return gated_pairs(snapshots).select("catalog_id", "snapshot_id", "old_snapshot_id", "passes")


def latest_pairs(snapshots: DataFrame) -> DataFrame:
    """Per catalog, its newest consecutive pair, with ``passes``."""
    newest = F.max_by(F.struct("snapshot_id", "old_snapshot_id", "passes"), F.struct("updated", "snapshot_id"))
    return (gated_pairs(snapshots).groupBy("catalog_id").agg(newest.alias("p"))
            .select("catalog_id", "p.snapshot_id", "p.old_snapshot_id", "p.passes"))


def pairs_apart(snapshots: DataFrame, distance: int) -> DataFrame:
    """Per catalog, its newest snapshot and the one ``distance`` before it;
    catalogs with too few snapshots have no pair."""
    order = Window.partitionBy("catalog_id").orderBy(F.col("updated").desc(), F.col("snapshot_id").desc())
    return (snapshots.select("snapshot_id", F.row_number().over(order).alias("age"),
                             F.lead("snapshot_id", distance).over(order).alias("old_snapshot_id"))
            .where("age = 1 and old_snapshot_id is not null").select("snapshot_id", "old_snapshot_id"))


def gate_named_pairs(pairs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pairs (``snapshot_id``, ``old_snapshot_id``) with the new snapshot's
    catalog, ``passes`` and, for those that don't pass, the ``reason``."""
    new = snapshots.select("catalog_id", "snapshot_id", F.struct("model_version").alias("new"))
    old = snapshots.select(F.col("snapshot_id").alias("old_snapshot_id"), F.struct("model_version").alias("old"))
    reason = (F.when(F.col("new").isNull() | F.col("old").isNull(), F.lit("no document"))
              .when((F.col("new.model_version") == EXPECTED_MODEL_VERSION)
                    & (F.col("old.model_version") == EXPECTED_MODEL_VERSION), F.lit(None))
              .otherwise(F.lit("model version")))
    return (pairs.distinct().join(new, "snapshot_id", "left").join(old, "old_snapshot_id", "left")
            .select("catalog_id", "snapshot_id", "old_snapshot_id", reason.isNull().alias("passes"), reason.alias("reason")))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot per catalog: greatest updated, then greatest id.
    The model version is not checked."""
    newest = F.max_by(F.struct("snapshot_id", "updated", "model_version"),
                      F.struct("updated", "snapshot_id"))
    return (snapshots.groupBy("catalog_id").agg(newest.alias("s"))
            .select("catalog_id", "s.snapshot_id", "s.updated", "s.model_version"))


def only_snapshots(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose snapshot_id is one of ``headers``' ids."""
    return df.join(headers.select("snapshot_id"), "snapshot_id", "left_semi")


def restrict_to(headers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function keeping the rows of a table whose snapshot_id is one of
    ``headers``' ids.

    A table partitioned by snapshot_id reads only the partitions of these
    snapshots.  Spark prunes partitions at run time when the other side of a
    join carries a filter that it takes to be selective; numbering the copies
    of each id and keeping the first is one, at every number of snapshots.
    """
    copies = Window.partitionBy("snapshot_id").orderBy("snapshot_id")
    ids = (headers.select("snapshot_id").withColumn("copy", F.row_number().over(copies))
           .where("copy = 1").select("snapshot_id"))
    return lambda df: only_snapshots(df, ids).select(*df.columns)


def snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """Distinct headers numbered per catalog from 0 in (updated, snapshot_id) order."""
    order = Window.partitionBy("catalog_id").orderBy("updated", "snapshot_id")
    return distinct_headers(snapshots).withColumn("seq", F.row_number().over(order) - 1)
