"""Snapshot build jobs: resolve manifests against landed upstream tables,
write new snapshots, and keep clean copies of the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline import schemas
from forkline.operators import build as B
from forkline.operators import incremental as I
from forkline.plans import AS_OF, MAX_AGE
from forkline.session import job_folder, materialize
from forkline.sources import writers as W
from forkline.sources.tables import Tables


def resolve_defaults(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = B.resolve_defaults(t.manifest_repos, t.repos)
    return r.select("catalog_id", "plugin_pos", "fork_pos", "owner", "repo_id", "branch")


def resolve_repositories(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.resolve_repositories(t.manifest_repos, t.repos)


def resolve_heads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.resolve_heads(t.manifest_repos, t.repos, t.branches, t.commits)


def published_releases(spark: SparkSession, root: str) -> DataFrame:
    return B.published_releases(Tables(spark, root).releases)


def project_commits(spark: SparkSession, root: str) -> DataFrame:
    return B.project_commits(Tables(spark, root).commits)


def first_release_page(spark: SparkSession, root: str, page_size: int = B.DEFAULT_PAGE_SIZE) -> DataFrame:
    page = B.first_release_page(Tables(spark, root).releases, page_size)
    return page.select("repo_id", "source_pos", "tag", "published_at")


def attach_releases(spark: SparkSession, root: str, page_size: int = B.DEFAULT_PAGE_SIZE) -> DataFrame:
    t = Tables(spark, root)
    return B.attach_releases(t.manifest_repos, t.repos, t.releases, page_size)


def fork_activity(spark: SparkSession, root: str, now: dt.datetime = AS_OF, window: dt.timedelta = MAX_AGE) -> DataFrame:
    """How much, by how many and when last every listed fork's repository was committed to."""
    t = Tables(spark, root)
    return B.fork_activity(t.manifest_repos, t.repos, t.commits, now, window)


def nest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    resolved = B.resolve_manifest(t.manifest_repos, t.repos, t.branches, t.commits)
    built = resolved.where(F.col("failed_step").isNull()).select("catalog_id", "plugin_pos", "fork_pos", "author")
    return B.nest_snapshot(t.manifest_plugins, built)


def unresolved_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.unresolved_forks(t.manifest_plugins, t.manifest_repos, t.repos, t.branches, t.commits)


def build_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog, how much of its manifest a build would resolve, and why the
    rest fails: a running record of upstream data quality."""
    t = Tables(spark, root)
    return B.build_coverage(t.manifest_plugins, t.manifest_repos, t.repos, t.branches, t.commits)


def manifest_duplicate_forks(spark: SparkSession, root: str) -> DataFrame:
    return B.manifest_duplicate_forks(Tables(spark, root).manifest_repos)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.read_manifest(t.manifest_plugins, t.manifest_repos)


def _listed(manifest_plugins: DataFrame, rows: DataFrame) -> DataFrame:
    listed = manifest_plugins.where(F.col("has_repo_list")).select("catalog_id", "plugin_pos")
    return rows.join(listed, ["catalog_id", "plugin_pos"], "left_semi")


def write_build(spark: SparkSession, root: str, out: str, updated: dt.datetime = AS_OF,
                page_size: int = B.DEFAULT_PAGE_SIZE, manifests: tuple[DataFrame, DataFrame] | None = None) -> None:
    """Build one snapshot per catalog and store it under ``out``.

    ``manifests`` are manifest plugins and repositories, by default the landed ones.

    Writes ``resolution`` (every manifest repository with its outcome, the
    stage both outputs are read from), ``snapshots``, ``plugins``, ``forks``
    and ``unresolved``, all partitioned by snapshot_id.  The snapshot id is
    derived from ``updated``, so a rerun after a stop overwrites the same
    partitions.
    """
    t = Tables(spark, root)
    listed_plugins, listed_repos = manifests or (t.manifest_plugins, t.manifest_repos)
    resolution = B.resolve_manifest(listed_repos, t.repos, t.branches, t.commits, t.releases, page_size)
    resolution = resolution.withColumn("snapshot_id", B.snapshot_id_for(F.col("catalog_id"), updated))
    W.write_partitioned(resolution, f"{out}/resolution", cluster=["plugin_pos", "fork_pos"])
    stage = of_build(spark.read.parquet(f"{out}/resolution"), updated)
    built = _listed(listed_plugins, stage.where(F.col("failed_step").isNull())).select(
        *B.REPO_KEY, "author", F.col("owner").alias("location"), "name", "commit", "releases")
    headers, plugins, forks = B.build_snapshot_tables(listed_plugins, built, updated)
    W.write_snapshot_tables(headers, plugins, forks, out)
    failed = stage.where(F.col("failed_step").isNotNull()).select(
        "snapshot_id", *B.REPO_KEY, "author", "name", F.col("failed_step").alias("reason"))
    no_list = listed_plugins.where(~F.col("has_repo_list")).select(
        B.snapshot_id_for(F.col("catalog_id"), updated).alias("snapshot_id"), "catalog_id", "plugin_pos",
        F.lit(None).cast("int").alias("fork_pos"), F.col("original_author").alias("author"), "name",
        F.lit(B.REASON_NO_LIST).alias("reason"))
    W.write_partitioned(failed.unionByName(no_list), f"{out}/unresolved", cluster=["plugin_pos", "fork_pos"])


def of_build(rows: DataFrame, updated: dt.datetime) -> DataFrame:
    """Rows of the build at ``updated``; a folder may hold earlier ones."""
    return rows.where(F.col("snapshot_id") == B.snapshot_id_for(F.col("catalog_id"), updated))


def build_snapshot(spark: SparkSession, root: str, out: str | None = None, updated: dt.datetime = AS_OF,
                   page_size: int = B.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Build and store new snapshots; return the stored forks, flattened."""
    folder = out or job_folder(spark, "build")
    write_build(spark, root, folder, updated, page_size)
    forks = W.read_partitioned(spark, f"{folder}/forks", schemas.FORKS)
    return B.build_rows(of_build(forks, updated))


def incremental_build(spark: SparkSession, root: str, store: str | None = None, updated: dt.datetime = AS_OF,
                      page_size: int = B.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rebuild only catalogs whose resolved data differs from their newest
    snapshot (landed tables plus ``store``), writing new snapshots into ``store``.

    Returns one row per catalog: its previous newest snapshot, whether it was
    rebuilt, the snapshot now current and that snapshot's fork count.
    """
    t = Tables(spark, root)
    folder = store or job_folder(spark, "incremental")
    stored = _stored(spark, folder)
    snapshots = t.snapshots if stored is None else t.snapshots.unionByName(stored[0])
    plugins_all = t.plugins if stored is None else t.plugins.unionByName(stored[1])
    forks_all = t.forks if stored is None else t.forks.unionByName(stored[2])

    # Stored, because it is read twice: to compare and to write.
    built = materialize(_listed(t.manifest_plugins,
                                B.built_forks(t.manifest_repos, t.repos, t.branches, t.commits, t.releases, page_size)))
    headers, plugins, forks = B.build_snapshot_tables(t.manifest_plugins, built, updated)
    changed = I.changed_catalogs(plugins, forks, snapshots, plugins_all, forks_all).checkpoint(eager=True)
    W.write_snapshot_tables(I.keep_changed(headers, changed), I.keep_changed(plugins, changed),
                            I.keep_changed(forks, changed), folder)
    current = F.when(F.col("changed"), F.col("new_snapshot_id")).otherwise(F.col("previous_snapshot_id"))
    summary = changed.join(headers.select("catalog_id", F.col("snapshot_id").alias("new_snapshot_id")),
                           "catalog_id", "left").withColumn("snapshot_id", current)
    written = (W.read_partitioned(spark, f"{folder}/forks", schemas.FORKS).groupBy("snapshot_id")
               .agg(F.count(F.lit(1)).alias("fork_count")))
    return (summary.join(written, "snapshot_id", "left")
            .select("catalog_id", "previous_snapshot_id", F.col("changed").alias("rebuilt"), "snapshot_id",
                    F.when(F.col("changed"), F.col("fork_count")).alias("fork_count")))


def upstream_drift(spark: SparkSession, root: str, page_size: int = B.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Forks whose upstream data moved since their catalog's newest snapshot,
    and how: what an incremental build would pick up, before running it."""
    t = Tables(spark, root)
    built = _listed(t.manifest_plugins,
                    B.built_forks(t.manifest_repos, t.repos, t.branches, t.commits, t.releases, page_size))
    return I.upstream_drift(t.manifest_plugins, built, t.snapshots, t.forks)


def _stored(spark: SparkSession, folder: str):
    try:
        return (W.read_partitioned(spark, f"{folder}/snapshots", schemas.SNAPSHOTS),
                W.read_partitioned(spark, f"{folder}/plugins", schemas.PLUGINS),
                W.read_partitioned(spark, f"{folder}/forks", schemas.FORKS))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def merge_commits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Insert landed commits the clean table lacks; one row per (repo_id, sha)."""
    path = target or job_folder(spark, "clean_commits")
    W.merge_by_key(Tables(spark, root).commits, path, ["repo_id", "sha"])
    return spark.read.schema(schemas.COMMITS).parquet(path)


def merge_releases(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace each landed repository's page of releases in the clean table; one row per (repo_id, source_pos)."""
    path = target or job_folder(spark, "clean_releases")
    W.replace_pages(Tables(spark, root).releases, path, "repo_id", ["repo_id", "source_pos"])
    return spark.read.schema(schemas.RELEASES).parquet(path).select(*schemas.RELEASES.names)
