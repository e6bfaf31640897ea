"""Change logs: which commits of a repository each of its releases covers.

A release covers what was committed after the release before it and up to its
own date.  A repository's events are put in order within one day at a time, and
each day is told the releases next to it.  So the busiest repository is spread
over as many tasks as it has days, and no release is joined to all its commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions import text as X


def dated_releases(releases: DataFrame) -> DataFrame:
    """Published releases, one per (repo_id, source_pos).  ``release`` sorts by date
    and, on one date, puts the greater source position first, as sources list the newest first."""
    published = releases.where(F.col("published_at").isNotNull()).dropDuplicates(["repo_id", "source_pos"])
    release = F.struct(F.col("created_at").alias("at"), (-F.col("source_pos")).alias("turn"), "tag")
    return published.select("repo_id", F.to_date("created_at").alias("day"), release.alias("release"))


def neighbouring_releases(dated: DataFrame, commits: DataFrame) -> DataFrame:
    """Per repository and day with a release or commit, the last release of
    ``earlier`` days and the first of ``later`` ones."""
    kind = dated.schema["release"].dataType
    days = dated.unionByName(commits.select("repo_id", "day", F.lit(None).cast(kind).alias("release")))
    days = days.groupBy("repo_id", "day").agg(F.min("release").alias("first"), F.max("release").alias("last"))
    before = Window.partitionBy("repo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("repo_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select("repo_id", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"),
                       F.last("first", ignorenulls=True).over(after).alias("later"))


def release_changelog(releases: DataFrame, commits: DataFrame) -> DataFrame:
    """Every published release with the one before it, how many commits it covers,
    by how many people, and their subjects from the oldest to the newest.

    Repeated commits count once.  Commits after a repository's last release are
    in no change log.  A release that covers nothing has an empty one.
    """
    dated = dated_releases(releases)
    made = commits.dropDuplicates(["repo_id", "sha"]).select(
        "repo_id", F.to_date("committed_at").alias("day"),
        F.struct("committed_at", "sha", X.strip_backticks(X.first_line("message")).alias("subject")).alias("commit"),
        F.coalesce("author_login", "author_name").alias("author"))
    days = neighbouring_releases(dated, commits.select("repo_id", F.to_date("committed_at").alias("day")))

    # Within a day, from its end to its start: the release last seen is the one that covers a commit.
    events = dated.unionByName(made, allowMissingColumns=True).withColumn("at", F.coalesce("release.at", "commit.committed_at"))
    backwards = Window.partitionBy("repo_id", "day").orderBy(F.desc("at"), F.col("release").desc_nulls_last())
    covering = F.last("release", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    previous = F.lead(F.when(F.col("commit").isNull(), F.col("release"))).over(
        Window.partitionBy("repo_id", "day", F.col("commit").isNull()).orderBy(F.desc("release")))
    placed = (events.select("*", covering.alias("covering"), previous.alias("previous")).join(days, ["repo_id", "day"])
              .select("repo_id", F.coalesce("covering", "later").alias("release"), "commit", "author",
                      F.when(F.col("commit").isNull(), F.coalesce("previous", "earlier")).alias("previous")))
    logs = placed.where(F.col("release").isNotNull()).groupBy("repo_id", "release").agg(
        F.max("previous").alias("previous"), F.count("commit").alias("commits"),
        F.size(F.collect_set("author")).cast("long").alias("contributors"),
        F.array_sort(F.collect_list("commit")).alias("listed"))
    return logs.select("repo_id", (-F.col("release.turn")).alias("source_pos"), "release.tag", F.col("release.at").alias("released_at"),
                       F.col("previous.tag").alias("previous_tag"), "commits", "contributors",
                       F.col("listed.subject").alias("changes"))
