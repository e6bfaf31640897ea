"""Jobs over dated upstream data: change logs of releases, and catalogs as they stood in the past."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import releases as R
from forkline.operators import backfill as P
from forkline.operators import changelog as C
from forkline.session import job_folder
from forkline.sources import writers as W
from forkline.sources.tables import Tables

# Mondays of the first half of 2025.
PAST_WEEKS = tuple(dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=week) for week in range(26))


def release_changelog(spark: SparkSession, root: str) -> DataFrame:
    """What was committed for every published release, and by how many people."""
    t = Tables(spark, root)
    return C.release_changelog(t.releases, t.commits)


def backfill_snapshots(spark: SparkSession, root: str, out: str | None = None,
                       dates: Sequence[dt.datetime] = PAST_WEEKS) -> DataFrame:
    """Store a snapshot of every catalog for each of ``dates``; returns their forks.

    ``out`` gets ``snapshots``, ``plugins`` and ``forks``, partitioned by
    date; a rerun overwrites the same snapshots.  It is a folder of its own:
    builds, which add one snapshot per catalog, are partitioned by snapshot_id.
    """
    t = Tables(spark, root)
    folder = out or job_folder(spark, "backfill")
    past = P.past_forks(t.manifest_repos, t.repos, t.commits, t.releases, dates)
    headers, plugins, forks = P.past_snapshots(t.manifest_plugins, past, dates)
    W.write_dated_snapshots(headers, plugins, forks, folder)
    stored = W.read_partitioned(spark, f"{folder}/forks", schemas.FORKS)
    written = W.read_partitioned(spark, f"{folder}/snapshots", schemas.SNAPSHOTS).select("snapshot_id", F.col("updated").alias("as_of"))
    return stored.join(written, "snapshot_id").select(
        "as_of", "catalog_id", "plugin_pos", "fork_pos", "author", "name", F.col("commit.hash").alias("commit_hash"),
        F.col("commit.date").alias("commit_date"), R.release_count("releases").cast("long").alias("release_count"),
        R.latest_release_field("releases", "id").alias("latest_release_id"))
