"""Physical plans of the packaged read-only jobs: no Python in the row path,
no pairwise (Cartesian or nested-loop) joins, nothing funnelled through a
single partition, and column pruning at the scans."""

import inspect
import os

import pytest

from landed import data_dir
from forkline.plans import builds, changes, documents, views

# Jobs that store results return a read of what they wrote; their plans are
# covered by the jobs they are made of.
WRITING = {"build_snapshot", "incremental_build", "merge_commits", "merge_releases", "write_snapshot",
           "write_outbox", "post_updates", "write_build"}


def _jobs():
    out = {}
    for module in (builds, changes, documents, views):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITING:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


JOBS = _jobs()
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_packaged_read_only_job_is_checked():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm_and_partitioned(spark, name):
    plan = physical_plan(JOBS[name](spark, os.path.join(data_dir(), "sf0.001")))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}\n{plan}"


def scan_schemas(df) -> dict[str, set[str]]:
    """Table file name -> schemas the physical scans of that table read."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out: dict[str, set[str]] = {}
    for i in range(leaves.length()):
        leaf = leaves.apply(i)
        if "FileSourceScan" in leaf.getClass().getName():
            table = leaf.relation().location().rootPaths().head().getName()
            out.setdefault(table, set()).add(leaf.requiredSchema().simpleString())
    return out


READS_RELEASE_FIELDS = {
    # job -> release fields the job may read from the forks table
    "catalog_view": {"id", "title", "date"},
    "plugin_forks": {"id", "title", "date"},
    "filter_catalog": {"id", "title", "date"},
    "select_columns": {"id", "title", "date"},
    "latest_release": {"id", "title", "date"},
    "has_releases": {"id"},
    "flatten_forks": {"id"},
    "flatten_releases": {"id", "title", "date", "files"},
    "recent_release_feed": {"id", "date"},
    "endorsement_audit": set(),
}


@pytest.mark.parametrize("name", sorted(READS_RELEASE_FIELDS))
def test_views_read_only_the_release_fields_they_show(spark, name):
    schemas = scan_schemas(JOBS[name](spark, os.path.join(data_dir(), "sf0.001")))["forks.parquet"]
    allowed = READS_RELEASE_FIELDS[name]
    for schema in schemas:
        releases = schema.split("releases:array<struct<", 1)[1] if "releases:" in schema else ""
        read = {part.split(":")[0] for part in releases.split(",") if ":" in part} & {
            "id", "title", "date", "files", "description"}
        assert read <= allowed, f"{name} reads {read - allowed}: {schema}"
        assert "description" not in read


def test_views_read_only_the_newest_snapshot_partitions(spark, scratch):
    from forkline.sources import writers as W
    from forkline.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir(), "sf0.001"))
    for name in ["snapshots", "plugins", "forks"]:
        W.write_partitioned(getattr(t, name).dropDuplicates(), os.path.join(scratch, f"{name}.parquet"))
    newest = t.snapshots.select("catalog_id").distinct().count()
    stored = t.snapshots.select("snapshot_id").distinct().count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = views.catalog_view(spark, scratch)
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        read = [leaves.apply(i).metrics().apply("numPartitions").value() for i in range(leaves.length())
                if "FileSourceScan" in leaves.apply(i).getClass().getName()
                and leaves.apply(i).relation().location().rootPaths().head().getName() == "forks.parquet"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert read and max(read) <= newest < stored, (read, newest, stored)
