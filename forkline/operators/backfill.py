"""Snapshots of past dates, from dated commits and releases.

No history says where a branch stood, so a fork shows its repository's newest
commit of the time.  Commits are reduced to the newest per repository and date
before they are shuffled, once, by repository.  What is joined to the forks is
one row per repository, with its releases and the periods in which its newest
commit stayed the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators import build as B


def _dates(dates: Sequence[dt.datetime]) -> Column:
    return F.array(*[F.lit(date).cast("timestamp") for date in sorted(set(dates))])


def newest_commits(commits: DataFrame, dates: Sequence[dt.datetime]) -> DataFrame:
    """Per repository, its newest ``commit`` and the ``dates`` on which it was that.
    Repositories have no row for dates before their first commit."""
    asked, count = _dates(dates), len(set(dates))
    place = F.size(F.filter(asked, lambda date: date < F.col("committed_at")))
    commit = F.struct("committed_at", "sha", "message", F.coalesce("author_login", "author_name").alias("author"))
    placed = commits.where(F.col("committed_at") <= F.array_max(asked)).select("repo_id", place.alias("place"), commit.alias("commit"))
    # One maximum per place, not one group: grouped by place, the rows would have to be shuffled again by repository.
    newest = F.array(*[F.max(F.when(F.col("place") == n, F.col("commit"))) for n in range(count)])
    filled = F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda n: F.get("newest", n).isNotNull())
    moved = placed.groupBy("repo_id").agg(newest.alias("newest")).withColumn("places", filled).select("*", F.posexplode("places").alias("nth", "place"))
    until = F.coalesce(F.get("places", F.col("nth") + 1), F.lit(count))
    shown = F.get("newest", F.col("place"))
    commit = F.struct(shown["message"].alias("message"), shown["sha"].alias("hash"),
                      shown["author"].alias("author"), shown["committed_at"].alias("date"))
    return moved.select("repo_id", F.slice(asked, F.col("place") + 1, until - F.col("place")).alias("dates"), commit.alias("commit"))


def past_releases(releases: DataFrame) -> DataFrame:
    """Per repository, all its published releases in source order, each with the time it was published."""
    # Copies and lists are both found within a repository, so its rows are brought together first.
    published = releases.where(F.col("published_at").isNotNull()).repartition("repo_id").dropDuplicates(["repo_id", "source_pos"])
    item = F.struct("source_pos", "published_at", F.struct(*B.release_fields()).alias("release"))
    return published.groupBy("repo_id").agg(F.array_sort(F.collect_list(item)).alias("published"))


def past_forks(manifest_repos: DataFrame, repos: DataFrame, commits: DataFrame, releases: DataFrame,
               dates: Sequence[dt.datetime]) -> DataFrame:
    """Every listed fork as it stood at each of ``dates`` (column ``updated``), in snapshot shape."""
    resolved = B.resolve_defaults(manifest_repos, repos).where(F.col("repo_id").isNotNull())
    periods = newest_commits(commits, dates).groupBy("repo_id").agg(F.collect_list(F.struct("dates", "commit")).alias("periods"))
    history = periods.join(past_releases(releases), "repo_id", "left")
    # Joined on a struct, so that Spark can split the rows of a popular repository over tasks.
    history = history.select(F.struct("repo_id").alias("repository"), "periods", "published")
    forks = (resolved.join(history, F.struct("repo_id") == F.col("repository")).select("*", F.inline("periods"))
             .withColumn("updated", F.explode("dates")))
    by_then = F.filter("published", lambda r: r["published_at"] <= F.col("updated"))
    shown = F.coalesce(F.transform(by_then, lambda r: r["release"]), F.array())
    return forks.select("updated", *B.REPO_KEY, "author", F.col("owner").alias("location"), "name", "commit", shown.alias("releases"))


def past_snapshots(manifest_plugins: DataFrame, forks: DataFrame, dates: Sequence[dt.datetime],
                   version: str = B.EXPECTED_MODEL_VERSION) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Header, plugin and fork tables of one snapshot per catalog and date.

    The landed manifest holds for all dates.  Plugins with a null repository
    list are left out; plugins without forks at a date stay, without forks.
    """
    snapshot = B.snapshot_id_at(F.col("catalog_id"), F.col("updated"))
    at = F.explode(_dates(dates)).alias("updated")
    headers = manifest_plugins.select("catalog_id").distinct().select("catalog_id", at).select(
        "catalog_id", snapshot.alias("snapshot_id"), "updated", F.lit(version).alias("model_version"))
    listed = manifest_plugins.where("has_repo_list")
    plugins = listed.select("*", at).select("catalog_id", snapshot.alias("snapshot_id"), "plugin_pos", "name", "original_author",
                                            "description", "endorsed_author")
    kept = forks.join(listed.select("catalog_id", "plugin_pos"), ["catalog_id", "plugin_pos"], "left_semi")
    return headers, plugins, kept.select("catalog_id", snapshot.alias("snapshot_id"), "plugin_pos", "fork_pos", "author", "location",
                                         "name", "commit", "releases")
