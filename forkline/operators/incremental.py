"""Incremental snapshot builds.

Rebuilding every catalog on every run rewrites snapshots that did not
change.  An incremental build resolves the manifests against the current
upstream tables, compares each catalog's result with its newest stored
snapshot and emits a new snapshot only for catalogs whose plugins or forks
differ.  The comparison is a keyed full outer join on list positions, so it
is distributed like any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.snapshots import latest_snapshots, restrict_to

_FORK_VALUES = ["author", "location", "name", "commit", "releases"]
_PLUGIN_VALUES = ["name", "original_author", "description", "endorsed_author"]


def _differing_catalogs(new: DataFrame, old: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    n = new.select("catalog_id", *key, F.struct(*values).alias("v"))
    o = old.select("catalog_id", *key, F.struct(*values).alias("v_old"))
    j = n.join(o, ["catalog_id", *key], "full_outer")
    return j.where(~F.col("v").eqNullSafe(F.col("v_old"))).select("catalog_id").distinct()


def changed_catalogs(built_plugins: DataFrame, built_forks: DataFrame, snapshots: DataFrame,
                     plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """Per built catalog: its newest stored snapshot and whether the fresh
    build differs from it (or it has none)."""
    latest = latest_snapshots(snapshots)
    keep = restrict_to(latest)
    cur_p = keep(plugins)
    cur_f = keep(forks)
    built_cats = built_plugins.select("catalog_id").distinct()
    diff = (_differing_catalogs(built_plugins, cur_p.join(built_cats, "catalog_id", "left_semi"),
                                ["plugin_pos"], _PLUGIN_VALUES)
            .unionByName(_differing_catalogs(built_forks, cur_f.join(built_cats, "catalog_id", "left_semi"),
                                             ["plugin_pos", "fork_pos"], _FORK_VALUES))
            .distinct().withColumn("differs", F.lit(True)))
    out = (built_cats.join(latest.select("catalog_id", F.col("snapshot_id").alias("previous_snapshot_id")),
                           "catalog_id", "left")
           .join(diff, "catalog_id", "left"))
    changed = F.col("previous_snapshot_id").isNull() | F.coalesce(F.col("differs"), F.lit(False))
    return out.select("catalog_id", "previous_snapshot_id", changed.alias("changed"))


def keep_changed(df: DataFrame, changed: DataFrame) -> DataFrame:
    return df.join(changed.where("changed").select("catalog_id"), "catalog_id", "left_semi")


DRIFT_ADDED = "added"
DRIFT_DROPPED = "dropped"
DRIFT_MOVED = "moved"
DRIFT_HEAD = "head"
DRIFT_RELEASES = "releases"
DRIFT_HEAD_AND_RELEASES = "head_and_releases"


def _numbered_copies(forks: DataFrame) -> DataFrame:
    """``forks`` with ``who``: catalog, author, name and which copy of these it is, in list order."""
    copies = Window.partitionBy("catalog_id", "author", "name").orderBy("plugin_pos", "fork_pos")
    return forks.withColumn("copy", F.row_number().over(copies)).withColumn("who", F.struct("catalog_id", "author", "name", "copy"))


def upstream_drift(manifest_plugins: DataFrame, built_forks: DataFrame, snapshots: DataFrame,
                   forks: DataFrame) -> DataFrame:
    """Forks whose fresh resolution differs from the newest snapshot of their
    catalog: ``added`` (resolves now, absent from the snapshot), ``dropped`` (in
    the snapshot, no longer resolves), ``moved`` (the location differs), else
    ``head``, ``releases`` or ``head_and_releases``.  Unchanged forks give no row.

    Forks match on author and name, wherever they are listed; copies of a key
    match in list order.  Positions are those of the fresh resolution, or of the
    snapshot for dropped forks.  This is one keyed full outer join; the snapshot
    side is cut to the newest snapshots before it.
    """
    catalogs = manifest_plugins.select("catalog_id").distinct()
    latest = latest_snapshots(snapshots).join(catalogs, "catalog_id", "left_semi")
    place = F.struct("catalog_id", "plugin_pos", "fork_pos")
    new = _numbered_copies(built_forks).select("who", place.alias("place"), "location", F.col("commit").alias("head"),
                                               F.col("releases").alias("rels"))
    old = _numbered_copies(restrict_to(latest)(forks)).select(
        F.col("who").alias("old_who"), place.alias("old_place"), F.col("location").alias("old_location"),
        F.col("commit").alias("old_head"), F.col("releases").alias("old_rels"))
    j = new.join(old, F.col("who") == F.col("old_who"), "full_outer")
    head = ~F.col("head").eqNullSafe(F.col("old_head"))
    rels = ~F.col("rels").eqNullSafe(F.col("old_rels"))
    status = (F.when(F.col("old_who").isNull(), F.lit(DRIFT_ADDED))
              .when(F.col("who").isNull(), F.lit(DRIFT_DROPPED))
              .when(~F.col("location").eqNullSafe(F.col("old_location")), F.lit(DRIFT_MOVED))
              .when(head & rels, F.lit(DRIFT_HEAD_AND_RELEASES))
              .when(head, F.lit(DRIFT_HEAD))
              .when(rels, F.lit(DRIFT_RELEASES)))
    changed = j.select(F.coalesce("place", "old_place").alias("place"), status.alias("status")).where(F.col("status").isNotNull())
    return (changed.select("place.*", "status").join(latest.select("catalog_id", "snapshot_id"), "catalog_id", "left")
            .select("catalog_id", "snapshot_id", "plugin_pos", "fork_pos", "status"))
