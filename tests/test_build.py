"""Snapshot builds: every manifest repository is either built or listed as
unresolved, reruns overwrite their own partitions, and an incremental build
rebuilds nothing when the upstream data has not changed."""

import datetime as dt
import os

from pyspark.sql import functions as F

import oracle
from landed import data_dir
from forkline.plans import builds
from forkline.sources.tables import Tables

UTC = dt.timezone.utc


def test_built_and_unresolved_repositories_partition_the_manifest(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    t = Tables(spark, root)
    built = builds.build_snapshot(spark, root, out=scratch)
    unresolved = spark.read.parquet(os.path.join(scratch, "unresolved"))
    listed = t.manifest_repos.dropDuplicates().join(
        t.manifest_plugins.where("has_repo_list").select("catalog_id", "plugin_pos"), ["catalog_id", "plugin_pos"],
        "left_semi")
    keys = ["catalog_id", "plugin_pos", "fork_pos"]
    from_build = built.select(*keys).unionByName(unresolved.where(F.col("fork_pos").isNotNull()).select(*keys))
    assert oracle.rows_of_spark(from_build) == oracle.rows_of_spark(listed.select(*keys))
    no_list = unresolved.where("reason = 'no repository list'").count()
    assert no_list == t.manifest_plugins.dropDuplicates().where("NOT has_repo_list").count()


def test_build_rerun_overwrites_the_same_snapshot_partitions(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    first = oracle.rows_of_spark(builds.build_snapshot(spark, root, out=scratch))
    again = oracle.rows_of_spark(builds.build_snapshot(spark, root, out=scratch))
    assert first == again
    headers = spark.read.parquet(os.path.join(scratch, "snapshots"))
    assert headers.count() == headers.select("snapshot_id").distinct().count()


def test_built_forks_carry_their_resolved_heads(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    built = builds.build_snapshot(spark, root, out=scratch).select(
        "catalog_id", "plugin_pos", "fork_pos", F.col("commit_hash").alias("sha"), "commit_date")
    heads = builds.resolve_heads(spark, root).select("catalog_id", "plugin_pos", "fork_pos", "sha", "commit_date")
    listed = Tables(spark, root).manifest_plugins.where("has_repo_list").select("catalog_id", "plugin_pos")
    assert oracle.rows_of_spark(built) == oracle.rows_of_spark(
        heads.join(listed, ["catalog_id", "plugin_pos"], "left_semi"))


def test_incremental_build_rebuilds_nothing_when_nothing_changed(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    first = {r.catalog_id: r for r in builds.incremental_build(spark, root, store=scratch).collect()}
    assert any(r.rebuilt for r in first.values())
    later = dt.datetime(2025, 7, 10, tzinfo=UTC)
    second = {r.catalog_id: r for r in builds.incremental_build(spark, root, store=scratch, updated=later).collect()}
    assert set(second) == set(first)
    assert not any(r.rebuilt for r in second.values())
    for catalog_id, r in second.items():
        assert r.snapshot_id == first[catalog_id].snapshot_id
    stored = spark.read.parquet(os.path.join(scratch, "snapshots"))
    assert stored.where(F.col("snapshot_id").contains("2025-07-10")).count() == 0


def test_incremental_build_rebuilds_only_the_catalog_whose_upstream_moved(spark, scratch):
    source = os.path.join(data_dir(), "sf0.01")
    t = Tables(spark, source)
    store = os.path.join(scratch, "store")
    first = {r.catalog_id: r for r in builds.incremental_build(spark, source, store=store).collect()}
    resolved = builds.resolve_heads(spark, source)
    target = sorted(first)[0]
    moved_repos = resolved.where(F.col("catalog_id") == target).select("repo_id").distinct()
    other_repos = resolved.where(F.col("catalog_id") != target).select("repo_id").distinct()
    only_target = moved_repos.join(other_repos, "repo_id", "left_anti")
    assert only_target.count() > 0
    # Upstream change made up for the test: every head of a repository listed
    # only by the target catalog moves to that repository's oldest commit.
    oldest = t.commits.groupBy("repo_id").agg(F.min_by("sha", F.struct("committed_at", "sha")).alias("oldest"))
    branches = (t.branches.join(only_target.withColumn("moved", F.lit(True)), "repo_id", "left")
                .join(oldest, "repo_id", "left")
                .select("repo_id", "branch",
                        F.when(F.col("moved") & F.col("oldest").isNotNull(), F.col("oldest"))
                        .otherwise(F.col("head_sha")).alias("head_sha")))
    moved_root = os.path.join(scratch, "moved")
    branches.write.parquet(os.path.join(moved_root, "branches.parquet"))
    for name in ["manifest_plugins", "manifest_repos", "repos", "commits", "releases", "snapshots", "plugins",
                 "forks"]:
        getattr(t, name).write.parquet(os.path.join(moved_root, f"{name}.parquet"))
    later = dt.datetime(2025, 7, 10, tzinfo=UTC)
    second = {r.catalog_id: r for r in builds.incremental_build(spark, moved_root, store=store, updated=later).collect()}
    assert [c for c, r in second.items() if r.rebuilt] == [target]
    assert second[target].snapshot_id != first[target].snapshot_id


def test_upstream_drift_names_each_kind_of_change(spark):
    from builders import at, commit, fork, frames, header, release
    from forkline import schemas
    from forkline.operators import incremental as I

    # made-up newest snapshot and fresh resolution of one catalog, one fork per kind of change
    rel = [release("v1", at(9))]
    snap = [fork("s", 0, 0, "a", "same", releases=rel), fork("s", 0, 1, "b", "head", releases=rel),
            fork("s", 0, 2, "c", "rels", releases=rel), fork("s", 0, 3, "d", "both", releases=rel),
            fork("s", 0, 4, "e", "moved"), fork("s", 0, 5, "f", "gone")]
    s, _, f = frames(spark, [header("s", at(5))], [], snap)
    fresh = [("cat", 0, 0, "a", "a", "same", commit("h0", at(10)), rel),
             ("cat", 0, 1, "b", "b", "head", commit("h9", at(1)), rel),
             ("cat", 0, 2, "c", "c", "rels", commit("h0", at(10)), [release("v2", at(1))] + rel),
             ("cat", 0, 3, "d", "d", "both", commit("h9", at(1)), []),
             ("cat", 0, 4, "e", "elsewhere", "moved", commit("h0", at(10)), []),
             ("cat", 0, 6, "g", "g", "new", commit("h0", at(10)), [])]
    built = spark.createDataFrame(fresh, "catalog_id string, plugin_pos int, fork_pos int, author string, "
                                         "location string, name string, "
                                         f"commit {schemas.COMMIT.simpleString()}, "
                                         f"releases array<{schemas.RELEASE.simpleString()}>")
    manifest = spark.createDataFrame([("cat", 0, "P", None, None, None, True)], schemas.MANIFEST_PLUGINS)
    got = {r.fork_pos: r.status for r in I.upstream_drift(manifest, built, s, f).collect()}
    assert got == {1: "head", 2: "releases", 3: "head_and_releases", 4: "moved", 5: "dropped", 6: "added"}
