"""Snapshot comparison and change-digest jobs over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline import schemas
from forkline.operators import diff as D
from forkline.operators import digest as G
from forkline.operators import history as H
from forkline.operators.snapshots import consecutive_pairs
from forkline.operators.snapshots import version_gate as gate
from forkline.plans import AS_OF, MAX_AGE
from forkline.session import job_folder
from forkline.sources import writers as W
from forkline.sources.tables import Tables


def version_gate(spark: SparkSession, root: str) -> DataFrame:
    return gate(Tables(spark, root).snapshots)


def pair_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.pair_forks(t.snapshots, t.forks)


def changed_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.changed_forks(t.snapshots, t.forks)


def new_commits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.new_commits(t.snapshots, t.forks)


def latest_release_changed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.latest_release_changed(t.snapshots, t.forks)


def added_releases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.added_releases(t.snapshots, t.forks)


def recent_releases(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                    max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    t = Tables(spark, root)
    return D.recent_releases(t.snapshots, t.forks, now, max_age)


def new_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.new_forks(t.snapshots, t.forks)


def _write_rejected(spark: SparkSession, root: str, path: str) -> None:
    rejected_pairs(spark, root).write.mode("overwrite").parquet(path)


def merge_changes(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                  max_age: dt.timedelta = MAX_AGE, out: str | None = None) -> DataFrame:
    """Commit and release changes per fork key.  Pairs that repeat a key can't
    be merged; they are reported under ``out/errors``."""
    _write_rejected(spark, root, f"{out or job_folder(spark, 'merge_changes')}/errors")
    t = Tables(spark, root)
    return D.merge_changes(t.snapshots, t.forks, now, max_age)


def changed_keys(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                 max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    t = Tables(spark, root)
    return D.changed_keys(t.snapshots, t.forks, now, max_age)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_keys(Tables(spark, root).forks)


def rejected_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Version-gated pairs the diff skips because a side repeats a fork key,
    so a silent gap in the digests can be traced to its snapshots."""
    t = Tables(spark, root)
    return D.rejected_pairs(t.snapshots, t.forks)


def diff_snapshots(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                   max_age: dt.timedelta = MAX_AGE, out: str | None = None) -> DataFrame:
    """What changed in every snapshot since the one before.  Pairs that repeat a
    fork key aren't compared; they are listed under ``out/rejected``."""
    _write_rejected(spark, root, f"{out or job_folder(spark, 'diff_snapshots')}/rejected")
    t = Tables(spark, root)
    return D.diff_snapshots(t.snapshots, t.forks, now, max_age)


def _reported(spark: SparkSession, root: str, now: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    t = Tables(spark, root)
    return D.reported_changes(t.snapshots, t.forks, now, max_age)


def _ordered(spark: SparkSession, root: str, now: dt.datetime, max_age: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    reported = _reported(spark, root, now, max_age)
    with_plugin = G.attach_plugin(reported, Tables(spark, root).plugins)
    return G.order_digest(with_plugin), reported


def attach_plugin(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                  max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    a = G.attach_plugin(_reported(spark, root, now, max_age), Tables(spark, root).plugins)
    return a.select("snapshot_id", "plugin_pos", "fork_pos", "kind", "plugin_name",
                    F.col("plugin_author").alias("original_author"))


def group_changes_by_plugin(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                            max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    return G.group_changes_by_plugin(_reported(spark, root, now, max_age))


def merge_plugin_changes(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                         max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    return G.merge_plugin_changes(_reported(spark, root, now, max_age))


def newest_added_release(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                         max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    return G.newest_added_release(_reported(spark, root, now, max_age))


def has_updates(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    t = Tables(spark, root)
    pairs = D.comparable_pairs(t.snapshots, t.forks)
    return G.has_updates(pairs, D.diff_pairs(pairs, t.forks, now, max_age))


def order_digest(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                 max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    ordered, _ = _ordered(spark, root, now, max_age)
    return ordered.select("snapshot_id", "plugin_pos", "fork_pos", "plugin_name", "kind", "rank")


def index_rows(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
               max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    ordered, _ = _ordered(spark, root, now, max_age)
    return G.index_rows(ordered)


def append_footer(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                  max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    return G.append_footer(_reported(spark, root, now, max_age))


def batch_embeds(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                 max_age: dt.timedelta = MAX_AGE, out: str | None = None) -> DataFrame:
    """Pack every digest into messages, store them in the outbox ``out`` and
    return what each message holds."""
    ordered, reported = _ordered(spark, root, now, max_age)
    W.write_outbox(G.digest_messages(G.change_digest(ordered)), out or job_folder(spark, "batch_embeds"))
    return G.batch_embeds(reported)


def change_digest(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                  max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    ordered, _ = _ordered(spark, root, now, max_age)
    cards = G.change_digest(ordered)
    return cards.select("catalog_id", "snapshot_id", "plugin_pos", "fork_pos", "plugin_name", "kind", "rank",
                        F.to_json("card").alias("card"))


def digest_messages(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                    max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    ordered, _ = _ordered(spark, root, now, max_age)
    return G.digest_messages(G.change_digest(ordered))


def write_outbox(spark: SparkSession, root: str, out: str | None = None, now: dt.datetime = AS_OF,
                 max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Store every digest's payloads in the outbox and return the stored rows."""
    path = out or job_folder(spark, "outbox")
    W.write_outbox(digest_messages(spark, root, now, max_age), path, consecutive_pairs(Tables(spark, root).snapshots))
    return W.read_outbox(spark, path)


def latest_digest_counts(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                         max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    t = Tables(spark, root)
    return H.latest_digest_counts(t.snapshots, t.forks, now, max_age)


def reappearing_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.reappearing_forks(t.snapshots, t.forks)


def fork_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Churn of each fork key across its catalog's snapshot history."""
    t = Tables(spark, root)
    return H.fork_lifecycle(t.snapshots, t.forks)


def fork_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods during which each fork stayed the same, to look up any past date."""
    t = Tables(spark, root)
    return H.fork_history(t.snapshots, t.forks)


def plugin_description_changes(spark: SparkSession, root: str) -> DataFrame:
    """Plugin descriptions edited between consecutive snapshots of a catalog."""
    t = Tables(spark, root)
    return H.plugin_description_changes(t.snapshots, t.plugins)


def selection_changes(spark: SparkSession, root: str, use_endorsed: bool = True) -> DataFrame:
    """Plugins whose shown fork changed between consecutive snapshots, and whether endorsement chose it."""
    t = Tables(spark, root)
    return H.selection_changes(t.snapshots, t.plugins, t.forks, use_endorsed)
