"""Questions across a catalog's snapshot history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators import diff as D
from forkline.operators.digest import EMBEDS_PER_MESSAGE
from forkline.operators.snapshots import consecutive_pairs, latest_pairs, restrict_to, snapshot_sequence


def reappearing_forks(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Fork keys present in a snapshot, absent from the one before and present
    in some earlier one; ``gap_from`` is the first snapshot of the absence.

    Each (catalog, key) group holds at most one row per snapshot of the
    catalog, so the window is bounded by history length, not by data size.
    """
    seq = snapshot_sequence(snapshots).select("catalog_id", "snapshot_id", "seq")
    present = (forks.select("snapshot_id", "author", "name").distinct()
               .join(seq, "snapshot_id", "inner"))
    key = ["catalog_id", "author", "name"]
    w = Window.partitionBy(*key).orderBy("seq")
    gaps = (present.withColumn("prev_seq", F.lag("seq").over(w))
            .where(F.col("prev_seq").isNotNull() & (F.col("prev_seq") < F.col("seq") - 1)))
    starts = seq.select("catalog_id", F.col("seq").alias("gap_seq"), F.col("snapshot_id").alias("gap_from"))
    return (gaps.withColumn("gap_seq", F.col("prev_seq") + 1)
            .join(starts, ["catalog_id", "gap_seq"], "inner")
            .select("catalog_id", "author", "name", "snapshot_id", "gap_from"))


def fork_lifecycle(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Per catalog and fork key (author, name): the first and last snapshot
    listing it, how many snapshots list it, how many times it came back
    after vanishing, and whether the catalog's newest snapshot lists it.

    The window and the aggregation share one partitioning by (catalog, key);
    each group holds at most one row per snapshot of the catalog.
    """
    seq = snapshot_sequence(snapshots).select("catalog_id", "snapshot_id", "seq")
    newest = seq.groupBy("catalog_id").agg(F.max("seq").alias("newest_seq"))
    present = (forks.select("snapshot_id", "author", "name").distinct()
               .join(seq, "snapshot_id", "inner"))
    key = ["catalog_id", "author", "name"]
    w = Window.partitionBy(*key).orderBy("seq")
    marked = present.withColumn("returned", (F.lag("seq").over(w) < F.col("seq") - 1).cast("long"))
    per_key = marked.groupBy(*key).agg(
        F.min_by("snapshot_id", "seq").alias("first_snapshot_id"),
        F.max_by("snapshot_id", "seq").alias("last_snapshot_id"),
        F.count(F.lit(1)).alias("snapshots_listed"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returns"),
        F.max("seq").alias("last_seq"))
    return per_key.join(newest, "catalog_id", "inner").select(
        *key, "first_snapshot_id", "last_snapshot_id", "snapshots_listed", "returns",
        (F.col("last_seq") == F.col("newest_seq")).alias("listed_in_newest"))


def fork_history(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Periods during which a fork stayed the same: runs of consecutive
    snapshots of a catalog that list it with equal location, head commit hash
    and releases.  ``valid_to`` is null while the period lasts.

    If a snapshot repeats a fork key, its first row counts.  Each row is
    reduced to a digest of these fields before the shuffle, and a window holds
    one row per snapshot of the catalog at most.
    """
    after = Window.partitionBy("catalog_id").orderBy("seq")
    seq = snapshot_sequence(snapshots).select("catalog_id", "snapshot_id", "updated", "seq",
                                              F.lead("updated").over(after).alias("next_updated"))
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    state = F.struct("location", F.col("commit.hash").alias("commit_hash"), F.size("releases").alias("release_count"),
                     F.sha2(F.to_json(F.struct("releases"), exact), 256).alias("releases_digest"))
    listed = (forks.select("snapshot_id", "author", "name", F.struct("plugin_pos", "fork_pos").alias("place"), state.alias("state"))
              .groupBy("snapshot_id", "author", "name").agg(F.min_by("state", "place").alias("state"))
              .join(seq, "snapshot_id"))
    key = ["catalog_id", "author", "name"]
    w = Window.partitionBy(*key).orderBy("seq")
    same = (F.lag("seq").over(w) == F.col("seq") - 1) & F.lag("state").over(w).eqNullSafe(F.col("state"))
    runs = (listed.withColumn("starts", F.when(same, 0).otherwise(1))
            .withColumn("period", F.sum("starts").over(w)))
    first = F.min_by(F.struct("snapshot_id", "updated", "state"), "seq")
    return (runs.groupBy(*key, "period")
            .agg(first.alias("first"), F.max_by("next_updated", "seq").alias("valid_to"), F.count("*").alias("snapshots"))
            .select(*key, F.col("first.snapshot_id").alias("first_snapshot_id"), F.col("first.updated").alias("valid_from"),
                    "valid_to", "snapshots", "first.state.location", "first.state.commit_hash", "first.state.release_count"))


def plugin_description_changes(snapshots: DataFrame, plugins: DataFrame) -> DataFrame:
    """Plugins whose description differs (null-safely) from the previous
    snapshot of their catalog, matched by exact name; when a name repeats
    inside a snapshot its first plugin (lowest plugin_pos) stands for it.

    Plugin edits are never part of a digest, so this audits them apart.
    The first-per-name pick is a partial aggregation and the match is one
    keyed join per snapshot pair.
    """
    pairs = consecutive_pairs(snapshots).select("catalog_id", "snapshot_id", "old_snapshot_id")
    keep = restrict_to(pairs.select("snapshot_id").union(pairs.select(F.col("old_snapshot_id").alias("snapshot_id"))))
    first = (keep(plugins).groupBy("snapshot_id", "name")
             .agg(F.min_by(F.struct("plugin_pos", "description"), F.col("plugin_pos")).alias("p"))
             .select("snapshot_id", "name", "p.plugin_pos", "p.description"))
    new = first.join(pairs, "snapshot_id", "inner")
    old = first.select(F.col("snapshot_id").alias("old_snapshot_id"), F.col("name").alias("old_name"),
                       F.col("plugin_pos").alias("old_plugin_pos"), F.col("description").alias("old_description"))
    matched = new.join(old, (new["old_snapshot_id"] == old["old_snapshot_id"])
                       & new["name"].eqNullSafe(old["old_name"]), "inner").drop(old["old_snapshot_id"])
    return (matched.where(~F.col("description").eqNullSafe(F.col("old_description")))
            .select("catalog_id", "snapshot_id", "old_snapshot_id", "name", "plugin_pos", "old_plugin_pos",
                    "old_description", "description"))


def selection_changes(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame,
                      use_endorsed: bool = True) -> DataFrame:
    """Plugins whose selected fork (the one the catalog shows) differs from
    the previous snapshot of their catalog, matched by exact plugin name
    (first plugin per name).  A pick appearing or vanishing counts; forks
    compare by (author, name).  ``endorsed`` tells whether the new pick came
    from the endorsement rule rather than freshness.
    """
    from forkline.operators.views import select_fork_detail

    pairs = consecutive_pairs(snapshots).select("catalog_id", "snapshot_id", "old_snapshot_id")
    keep = restrict_to(pairs.select("snapshot_id").union(pairs.select(F.col("old_snapshot_id").alias("snapshot_id"))))
    picked = select_fork_detail(keep(plugins), keep(forks), use_endorsed).select(
        "snapshot_id", "plugin_pos", "name", F.col("pick").isNotNull().alias("has_pick"),
        F.col("pick.author").alias("fork_author"), F.col("pick.name").alias("fork_name"), "endorsed")
    item = F.struct("plugin_pos", "has_pick", "fork_author", "fork_name", "endorsed")
    first = (picked.groupBy("snapshot_id", "name").agg(F.min_by(item, F.col("plugin_pos")).alias("p"))
             .select("snapshot_id", "name", "p.*"))
    new = first.join(pairs, "snapshot_id", "inner")
    old = first.select(F.col("snapshot_id").alias("old_snapshot_id"), F.col("name").alias("old_name"),
                       F.col("has_pick").alias("old_has_pick"), F.col("fork_author").alias("old_fork_author"),
                       F.col("fork_name").alias("old_fork_name"))
    matched = new.join(old, (new["old_snapshot_id"] == old["old_snapshot_id"])
                       & new["name"].eqNullSafe(old["old_name"]), "inner").drop(old["old_snapshot_id"])
    same = F.struct("has_pick", "fork_author", "fork_name").eqNullSafe(
        F.struct(F.col("old_has_pick"), F.col("old_fork_author"), F.col("old_fork_name")))
    return matched.where(~same).select("catalog_id", "snapshot_id", "old_snapshot_id", "name", "plugin_pos",
                                       "old_fork_author", "old_fork_name", "fork_author", "fork_name", "endorsed")


def latest_digest_counts(snapshots: DataFrame, forks: DataFrame, now: dt.datetime,
                         max_age: dt.timedelta = D.MAX_AGE) -> DataFrame:
    """Per catalog, reported forks by kind and resulting messages for its
    newest pair; a pair that fails the gate appears with zero counts and
    ``comparable`` false.  Only the newest pairs are diffed."""
    last = latest_pairs(snapshots)
    ok = D.accept_pairs(last, forks)
    reported = D.diff_pairs(ok, forks, now, max_age)
    kinds = [D.NEW_FORK, D.COMMIT, D.RELEASE, D.COMMIT_AND_RELEASE]
    counts = reported.groupBy("snapshot_id").agg(
        *[F.sum((F.col("kind") == k).cast("long")).alias(k) for k in kinds])
    out = (last.drop("passes").join(ok.select("snapshot_id", F.lit(True).alias("comparable")), "snapshot_id", "left")
           .join(counts, "snapshot_id", "left"))
    n = sum((F.coalesce(F.col(k), F.lit(0)) for k in kinds), F.lit(0))
    messages = F.when(n > 0, F.floor((n + 1 + EMBEDS_PER_MESSAGE - 1) / EMBEDS_PER_MESSAGE)).otherwise(0)
    return out.select("catalog_id", "snapshot_id", F.coalesce(F.col("comparable"), F.lit(False)).alias("comparable"),
                      *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in kinds],
                      messages.cast("long").alias("messages"))
