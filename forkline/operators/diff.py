"""Snapshot comparison.

Each snapshot is compared with its catalog's previous one.  Forks are
matched on (author, name), exactly and null-safely; plugin and location are
not part of the key.  A matched fork is reported when its head commit
changed in any field, or when its latest release changed and it gained a
release (by id) younger than ``max_age`` at the clock ``now``.  A fork whose
key the previous snapshot lacks is reported as new.  Removed forks are never
reported.

The comparison is one keyed left join of the new snapshot's forks to the old
snapshot's forks; everything else is array arithmetic inside the joined row,
so there is no second shuffle and no per-fork Python.  Both sides are
narrowed before that join to what the rules read (:func:`narrow_sides`), so
release descriptions and file lists are not shuffled.  Pairs whose model
version is not "1" are skipped.  Pairs whose snapshots repeat a key are
skipped too (listed by :func:`rejected_pairs`) instead of multiplying rows,
unless the caller asks to raise or to keep the first fork per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.functions import releases as R
from forkline.operators.joins import outer_join_unique
from forkline.operators.snapshots import consecutive_pairs, restrict_to, version_gate
from forkline.session import materialize

MAX_AGE = dt.timedelta(days=30)

NEW_FORK = "new_fork"
COMMIT = "commit"
RELEASE = "release"
COMMIT_AND_RELEASE = "commit_and_release"

_FORK_COLS = ["plugin_pos", "fork_pos", "author", "location", "name", "commit", "releases"]
PAIR_KEY = ["snapshot_id", "plugin_pos", "fork_pos", "old_plugin_pos", "old_fork_pos"]


def duplicate_keys(forks: DataFrame) -> DataFrame:
    """(author, name) keys repeated inside a snapshot, with their count."""
    return (forks.groupBy("snapshot_id", "author", "name")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def _snapshots_with_duplicates(forks: DataFrame) -> DataFrame:
    return duplicate_keys(forks).select("snapshot_id").distinct()


def _pair_ids(pairs: DataFrame) -> DataFrame:
    return (pairs.select("snapshot_id")
            .union(pairs.select(F.col("old_snapshot_id").alias("snapshot_id"))).distinct())


def _duplicated_in(pairs: DataFrame, forks: DataFrame) -> DataFrame:
    return _snapshots_with_duplicates(restrict_to(_pair_ids(pairs))(forks))


def rejected_pairs(snapshots: DataFrame, forks: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Pairs that pass the version gate but repeat a fork key on either side."""
    pairs = (version_gate(snapshots) if pairs is None else pairs).where("passes")
    dup = _duplicated_in(pairs, forks)
    new_dup = pairs.join(dup, "snapshot_id", "left_semi").withColumn("side", F.lit("new"))
    old_dup = (pairs.join(dup.withColumnRenamed("snapshot_id", "old_snapshot_id"), "old_snapshot_id", "left_semi")
               .withColumn("side", F.lit("old")))
    both = new_dup.unionByName(old_dup)
    return (both.groupBy("catalog_id", "snapshot_id", "old_snapshot_id")
            .agg(F.array_sort(F.collect_set("side")).alias("sides_with_repeated_keys")))


def accept_pairs(pairs: DataFrame, forks: DataFrame) -> DataFrame:
    """Of gated pairs (with ``passes``), those that pass and repeat no key.

    Only the forks of the given pairs are scanned for repeated keys, in one
    aggregation.  The result has one row per snapshot at most and is
    materialised, because the diff joins it to both sides of the comparison.
    """
    pairs = materialize(pairs.where("passes").select("catalog_id", "snapshot_id", "old_snapshot_id"))
    dup = materialize(_duplicated_in(pairs, forks))
    return materialize(pairs.join(dup, "snapshot_id", "left_anti")
                       .join(dup.withColumnRenamed("snapshot_id", "old_snapshot_id"), "old_snapshot_id", "left_anti")
                       .select("catalog_id", "snapshot_id", "old_snapshot_id"))


def comparable_pairs(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Consecutive pairs that pass the version gate and repeat no key."""
    return accept_pairs(version_gate(snapshots), forks)


def _sides(pairs: DataFrame, forks: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = pairs.select("catalog_id", "snapshot_id", "old_snapshot_id")
    new = restrict_to(p)(forks).select("snapshot_id", *_FORK_COLS).join(p, "snapshot_id", "inner")
    old = restrict_to(p.select(F.col("old_snapshot_id").alias("snapshot_id")))(forks)
    old = old.select(*[F.col(c).alias(f"old_{c}") for c in ["snapshot_id", *_FORK_COLS]])
    return new, old


def _key_match(new: DataFrame, old: DataFrame) -> Column:
    return ((new["old_snapshot_id"] == old["old_snapshot_id"])
            & new["author"].eqNullSafe(old["old_author"])
            & new["name"].eqNullSafe(old["old_name"]))


def join_pairs(pairs: DataFrame, forks: DataFrame, how: str = "inner") -> DataFrame:
    """New forks of each pair joined to the old snapshot's forks on (author, name).

    ``how="inner"`` keeps matched pairs (every combination when keys repeat);
    ``how="left"`` also keeps unmatched new forks with null ``old_*`` columns.
    """
    new, old = _sides(pairs, forks)
    return new.join(old, _key_match(new, old), how).drop(old["old_snapshot_id"])


def _shown(release: Column) -> Column:
    """The release fields a digest shows: id, title and date."""
    return F.struct(release["id"].alias("id"), release["title"].alias("title"), release["date"].alias("date"))


def narrow_sides(pairs: DataFrame, forks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the comparison, reduced before the shuffle to what the
    rules read.  Each side keeps its whole latest release (a change in any
    of its fields counts); the old side keeps only its release ids; the new
    side keeps its releases as (id, title, date).  Descriptions and file
    lists of the other releases never cross the network.
    """
    p = pairs.select("catalog_id", "snapshot_id", "old_snapshot_id")
    new = (restrict_to(p)(forks)
           .select("snapshot_id", "plugin_pos", "fork_pos", "author", "location", "name", "commit",
                   R.latest_release("releases").alias("new_latest"),
                   F.transform("releases", _shown).alias("shown_releases"))
           .join(p, "snapshot_id", "inner"))
    old = restrict_to(p.select(F.col("old_snapshot_id").alias("snapshot_id")))(forks).select(
        F.col("snapshot_id").alias("old_snapshot_id"), F.col("plugin_pos").alias("old_plugin_pos"),
        F.col("fork_pos").alias("old_fork_pos"), F.col("author").alias("old_author"),
        F.col("name").alias("old_name"), F.col("commit").alias("old_commit"),
        R.latest_release("releases").alias("old_latest"), R.ids("releases").alias("old_release_ids"))
    return new, old


def join_for_diff(pairs: DataFrame, forks: DataFrame, how: str = "left") -> DataFrame:
    """:func:`narrow_sides` joined on (author, name) within each pair."""
    new, old = narrow_sides(pairs, forks)
    return new.join(old, _key_match(new, old), how).drop(old["old_snapshot_id"])


def _added() -> Column:
    """Of :func:`join_for_diff` rows, the new fork's releases whose id the old one lacks, first copy each."""
    old_ids = F.coalesce(F.col("old_release_ids"), F.array().cast("array<string>"))
    return R.first_per_id(F.filter("shown_releases", lambda r: ~F.exists(old_ids, lambda o: o.eqNullSafe(r["id"]))))


def diff_flags(matched: DataFrame, now: dt.datetime, max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """The per-pair comparisons on :func:`join_for_diff` rows: ``commit_changed``,
    ``latest_changed``, ``added`` (new ids, first copy each), ``recent`` (added
    and younger than ``max_age``) and ``release_reported``."""
    return (matched
            .withColumn("commit_changed", ~F.col("commit").eqNullSafe(F.col("old_commit")))
            .withColumn("latest_changed", F.col("new_latest").isNull()
                        | ~F.col("new_latest").eqNullSafe(F.col("old_latest")))
            .withColumn("added", _added())
            .withColumn("recent", R.younger_than("added", now, max_age))
            .withColumn("release_reported", F.col("latest_changed") & (F.size("recent") > 0)))


def pair_forks(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Matched forks of every consecutive pair (version not checked)."""
    j = join_pairs(consecutive_pairs(snapshots), forks, "inner")
    return j.select("snapshot_id", "plugin_pos", "fork_pos", "old_snapshot_id", "old_plugin_pos",
                    "old_fork_pos", "author", "name")


def _matched(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    return join_pairs(consecutive_pairs(snapshots), forks, "inner")


def state_digest(*columns: str) -> Column:
    """A digest of column values at any depth; null differs from every value, and times count in full."""
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*columns), exact), 256)


def changed_forks(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Matched pairs that differ in location, commit or releases, at any depth.

    Each fork's state is reduced to a digest before the join, so that release
    lists and descriptions aren't shuffled.
    """
    states = forks.select("snapshot_id", "plugin_pos", "fork_pos", "author", "name", state_digest("location", "commit", "releases").alias("state"))
    pairs = consecutive_pairs(snapshots).select("snapshot_id", "old_snapshot_id")
    new = restrict_to(pairs)(states).join(pairs, "snapshot_id")
    old = restrict_to(pairs.select(F.col("old_snapshot_id").alias("snapshot_id")))(states)
    old = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
    matched = new.join(old, _key_match(new, old)).drop(old["old_snapshot_id"])
    return matched.where("state <> old_state").select(*PAIR_KEY)


def new_commits(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Matched pairs whose head commit differs in any field, even backwards in time."""
    m = _matched(snapshots, forks)
    return (m.where(~F.col("commit").eqNullSafe(F.col("old_commit")))
            .select(*PAIR_KEY, F.col("commit.hash").alias("hash"), F.col("commit.date").alias("date"),
                    F.col("old_commit.hash").alias("old_hash")))


def _matched_narrow(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    return join_for_diff(consecutive_pairs(snapshots), forks, "inner")


def latest_release_changed(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Per matched pair: both latest releases and whether the latest changed
    (or is absent in the new fork)."""
    new, old = F.col("new_latest"), F.col("old_latest")
    return _matched_narrow(snapshots, forks).select(
        *PAIR_KEY, new["id"].alias("new_latest_id"), old["id"].alias("old_latest_id"),
        (new.isNull() | ~new.eqNullSafe(old)).alias("changed"))


def added_releases(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Per matched pair, ids of releases the old fork lacks (first copy per id),
    before any age filter; pairs with none are left out."""
    m = _matched_narrow(snapshots, forks).withColumn("a", _added())
    return m.where(F.size("a") > 0).select(*PAIR_KEY, R.ids("a").alias("added_ids"))


def recent_releases(snapshots: DataFrame, forks: DataFrame, now: dt.datetime,
                    max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Per matched pair, added releases younger than ``max_age`` at ``now``."""
    m = _matched_narrow(snapshots, forks).withColumn("r", R.younger_than(_added(), now, max_age))
    return m.where(F.size("r") > 0).select(*PAIR_KEY, R.ids("r").alias("recent_ids"))


def new_forks(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Forks whose (author, name) the previous snapshot lacks; the first fork
    (lowest plugin_pos, fork_pos) per repeated key is kept."""
    new, old = _sides(consecutive_pairs(snapshots), forks)
    unmatched = new.join(old, _key_match(new, old), "left_anti")
    first = F.min(F.struct("plugin_pos", "fork_pos")).alias("first")
    return (unmatched.groupBy("snapshot_id", "old_snapshot_id", "author", "name").agg(first)
            .select("snapshot_id", "old_snapshot_id", "first.plugin_pos", "first.fork_pos", "author", "name"))


def _change_sides(snapshots: DataFrame, forks: DataFrame, now: dt.datetime, max_age: dt.timedelta,
                  pairs: DataFrame) -> DataFrame:
    m = diff_flags(join_for_diff(pairs, forks, "inner"), now, max_age)
    return m.where(F.col("commit_changed") | F.col("release_reported"))


def merge_changes(snapshots: DataFrame, forks: DataFrame, now: dt.datetime,
                  max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Commit changes outer-merged with recent release changes per fork key,
    for comparable pairs.  A key that repeats on either side fails the job;
    pairs that would cause this are left out (:func:`rejected_pairs` lists them)."""
    key = ["snapshot_id", "author", "name"]
    c = materialize(_change_sides(snapshots, forks, now, max_age, comparable_pairs(snapshots, forks))
                    .select(*key, "commit_changed", "release_reported"))
    return outer_join_unique(c.where("commit_changed").select(*key), c.where("release_reported").select(*key), key,
                             "has_commit", "has_release")


def changed_keys(snapshots: DataFrame, forks: DataFrame, now: dt.datetime,
                 max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Distinct keys with a commit change or a recent release change, over
    every consecutive pair (no version or duplicate rejection)."""
    c = _change_sides(snapshots, forks, now, max_age, consecutive_pairs(snapshots))
    return c.select("snapshot_id", "author", "name").distinct()


def diff_pairs(pairs: DataFrame, forks: DataFrame, now: dt.datetime,
               max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Reported forks for the given (catalog_id, snapshot_id, old_snapshot_id)
    pairs, which must repeat no key.

    Columns: the pair, the new fork's key and fields, ``kind``, ``commit``
    (the new head commit struct), ``card_release`` (the release a card
    shows: the latest of a new fork, or the newest recent added release)
    and ``recent_release_ids``.
    """
    j = diff_flags(join_for_diff(pairs, forks, "left"), now, max_age)
    is_new = F.col("old_fork_pos").isNull()
    kind = (F.when(is_new, F.lit(NEW_FORK))
            .when(F.col("commit_changed") & F.col("release_reported"), F.lit(COMMIT_AND_RELEASE))
            .when(F.col("commit_changed"), F.lit(COMMIT))
            .when(F.col("release_reported"), F.lit(RELEASE)))
    card_release = (F.when(is_new & F.col("new_latest").isNotNull(), _shown(F.col("new_latest")))
                    .when(~is_new & F.col("release_reported"), R.latest_release("recent")))
    recent_ids = F.when(~is_new & F.col("release_reported"), R.ids("recent")).otherwise(F.array().cast("array<string>"))
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("catalog_id", "snapshot_id", "old_snapshot_id", "plugin_pos", "fork_pos", "author",
                    "location", "name", "kind", "commit", card_release.alias("card_release"),
                    recent_ids.alias("recent_release_ids")))


# What to do with a snapshot pair in which a fork key repeats.
ON_DUPLICATE = ("skip", "error", "first")


def first_forks(forks: DataFrame) -> DataFrame:
    """One fork per (snapshot, author, name): the lowest (plugin_pos, fork_pos).

    Null key parts group together, as they match in the comparison.  A group
    holds only the copies of one key inside one snapshot.
    """
    order = Window.partitionBy("snapshot_id", "author", "name").orderBy("plugin_pos", "fork_pos")
    return forks.withColumn("__n", F.row_number().over(order)).where(F.col("__n") == 1).drop("__n")


def _raise_on_repeated_keys(snapshots: DataFrame, forks: DataFrame) -> None:
    sample = rejected_pairs(snapshots, forks).limit(5).collect()
    if sample:
        listed = ", ".join(f"{r.snapshot_id} ({'/'.join(r.sides_with_repeated_keys)})" for r in sample)
        raise ValueError(f"fork keys repeat inside compared snapshots: {listed}")


def reported_changes(snapshots: DataFrame, forks: DataFrame, now: dt.datetime,
                     max_age: dt.timedelta = MAX_AGE, on_duplicate: str = "skip") -> DataFrame:
    """:func:`diff_pairs` over every comparable consecutive pair.

    ``on_duplicate`` decides about pairs in which an (author, name) key
    repeats: ``"skip"`` leaves them out (see :func:`rejected_pairs`),
    ``"error"`` raises before anything is compared, and ``"first"`` keeps
    the first fork per key on both sides and compares the rest.
    """
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}")
    if on_duplicate == "error":
        _raise_on_repeated_keys(snapshots, forks)
    if on_duplicate == "first":
        forks = first_forks(forks)
    return diff_pairs(comparable_pairs(snapshots, forks), forks, now, max_age)


DIFF_COLUMNS = ["catalog_id", "snapshot_id", "old_snapshot_id", "plugin_pos", "fork_pos", "author", "name",
                "kind", "commit_hash", "latest_release_id", "recent_release_ids"]


DIFF_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DIFF_COLUMNS[:3]]
    + [T.StructField("plugin_pos", T.IntegerType()), T.StructField("fork_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in DIFF_COLUMNS[5:10]]
    + [T.StructField("recent_release_ids", T.ArrayType(T.StringType()))])


def as_diff_rows(reported: DataFrame, *more: Column) -> DataFrame:
    """Public diff columns from :func:`diff_pairs` output, and ``more`` columns of it."""
    return reported.select(
        "catalog_id", "snapshot_id", "old_snapshot_id", "plugin_pos", "fork_pos", "author", "name", "kind",
        F.when(F.col("kind") != RELEASE, F.col("commit.hash")).alias("commit_hash"),
        F.col("card_release.id").alias("latest_release_id"),
        "recent_release_ids", *more)


def diff_snapshots(snapshots: DataFrame, forks: DataFrame, now: dt.datetime,
                   max_age: dt.timedelta = MAX_AGE, on_duplicate: str = "skip") -> DataFrame:
    """New forks, changed head commits and recent new releases of every
    comparable consecutive snapshot pair (see :func:`reported_changes` for
    ``on_duplicate``)."""
    return as_diff_rows(reported_changes(snapshots, forks, now, max_age, on_duplicate))
