"""Change logs and past snapshots on rows made up for the test."""

import datetime as dt
import os
import re

from forkline import schemas
from forkline.operators import backfill, changelog
from forkline.plans import history
from forkline.sources import writers


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def commit(repo, sha, when, who="ann", message="change"):
    return repo, sha, message, who, None, when


def release(repo, pos, tag, created, published=True):
    return repo, pos, tag, None, None, [], created, created if published else None


def test_each_commit_is_in_one_change_log(spark):
    commits = spark.createDataFrame([
        commit(1, "a", at(1)), commit(1, "a", at(1)), commit(1, "b", at(3, 5), "bob", "fix `x`\r\nmore"),
        commit(1, "c", at(3, 6), None, None), commit(1, "d", at(9)), commit(2, "e", at(1))], schemas.COMMITS)
    releases = spark.createDataFrame([
        release(1, 0, "unused", at(4), False), release(1, 1, "v3", at(3, 6)), release(1, 2, "v2", at(3, 6)),
        release(1, 3, "v1", at(3, 5)), release(1, 4, "v0", at(1)), release(3, 0, "alone", at(1))], schemas.RELEASES)
    logs = {(r["repo_id"], r["tag"]): r for r in changelog.release_changelog(releases, commits).collect()}
    assert {key: (r["previous_tag"], r["commits"], r["contributors"], r["changes"]) for key, r in logs.items()} == {
        (1, "v0"): (None, 1, 1, ["change"]), (1, "v1"): ("v0", 1, 1, ["fix x"]), (1, "v2"): ("v1", 1, 0, [""]),
        (1, "v3"): ("v2", 0, 0, []), (3, "alone"): (None, 0, 0, [])}


def test_a_late_commit_with_an_old_date_does_not_replace_the_newest(spark):
    rows = [commit(1, "a", at(2)), commit(1, "b", at(2)), commit(1, "c", at(5)), commit(2, "d", at(30))]
    found = backfill.newest_commits(spark.createDataFrame(rows, schemas.COMMITS), [at(1), at(2), at(4), at(6), at(8)])
    shown = {tuple(d.day for d in r["dates"]): r["commit"]["hash"] for r in found.collect()}
    assert shown == {(2, 4): "b", (6, 8): "c"}


def test_past_forks_shuffle_commits_and_releases_by_repository_only(spark):
    tables = [spark.createDataFrame([], schemas.TABLES[name]) for name in ("manifest_repos", "repos", "commits", "releases")]
    plan = backfill.past_forks(*tables, [at(1), at(3)])._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    assert sorted(re.sub(r"#\d+L?", "", keys) for keys in shuffled if "repo_id" in keys) == ["repo_id", "repo_id"]


def test_past_forks_of_odd_rows(spark):
    upstream = [
        spark.createDataFrame([(1, "ann", "tool", "main"), (2, "bob", "bare", "main")], schemas.REPOS),
        spark.createDataFrame([commit(1, "a", at(2)), commit(1, "a", at(2)), commit(1, "b", at(4), None, None), commit(1, "c", None),
                               commit(None, "d", at(1)), commit(2, "e", at(3))], schemas.TABLES["commits"]),
        spark.createDataFrame([release(1, 1, "v1", at(1)), release(1, 1, "v1", at(1)), release(1, None, "v0", at(3)), release(1, 0, "v2", at(5)),
                               release(None, 0, "lost", at(1))], schemas.TABLES["releases"])]
    repos = [("c", 0, 0, "Ann", "Tool", None, None), ("d", 0, 0, "ann", "tool", None, None), ("c", 1, 0, "bob", "bare", None, None),
             ("c", 2, 0, None, "tool", None, None)]
    found = backfill.past_forks(spark.createDataFrame(repos, schemas.TABLES["manifest_repos"]), *upstream, [at(1), at(2), at(3), at(5), at(3)])
    shown = [(r.catalog_id, r.name.lower(), r.updated.day, r.commit.hash, r.commit.message, [x.id for x in r.releases]) for r in found.collect()]
    tool = [(2, "a", "change", ["v1"]), (3, "a", "change", ["v0", "v1"]), (5, "b", None, ["v0", "v2", "v1"])]
    assert sorted(shown) == ([("c", "bare", 3, "e", "change", []), ("c", "bare", 5, "e", "change", [])]
                             + [("c", "tool", *row) for row in tool] + [("d", "tool", *row) for row in tool])


def test_past_snapshots_keep_plugins_without_forks_and_survive_a_rerun(spark, scratch, tmp_path):
    def table(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    table("manifest_plugins", [("c", 0, "tool", None, None, None, True), ("c", 1, "bare", None, None, None, False)])
    table("manifest_repos", [("c", 0, 0, "ann", "tool", None, None)])
    table("repos", [(1, "Ann", "Tool", "main")])
    table("commits", [commit(1, "a", at(3))])
    table("releases", [release(1, 0, "v1", at(4))])
    dates = [at(1), at(3), at(5)]
    first = history.backfill_snapshots(spark, str(tmp_path), scratch, dates).collect()
    again = history.backfill_snapshots(spark, str(tmp_path), scratch, dates).collect()
    assert sorted(first) == sorted(again)
    assert sorted((r["as_of"].day, r["commit_hash"], r["release_count"], r["latest_release_id"]) for r in first) == [
        (3, "a", 0, None), (5, "a", 1, "v1")]
    plugins = writers.read_partitioned(spark, f"{scratch}/plugins", schemas.PLUGINS)
    assert sorted((r["snapshot_id"][-12:-10], r["name"]) for r in plugins.collect()) == [("01", "tool"), ("03", "tool"), ("05", "tool")]


def test_past_snapshots_are_stored_by_date_and_those_of_other_catalogs_stay(spark, scratch):
    def stored(catalogs, description):
        plugins = spark.createDataFrame([(c, 0, "tool", None, description, None, True) for c in catalogs], schemas.TABLES["manifest_plugins"])
        repos = spark.createDataFrame([(c, 0, 0, "ann", "tool", None, None) for c in catalogs], schemas.TABLES["manifest_repos"])
        upstream = [spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in (
            ("repos", [(1, "ann", "tool", "main")]), ("commits", [commit(1, "a", at(1))]), ("releases", [release(1, 0, "v1", at(1))]))]
        dates = [at(2), at(3)]
        writers.write_dated_snapshots(*backfill.past_snapshots(plugins, backfill.past_forks(repos, *upstream, dates), dates), scratch)
        read = lambda name, schema: writers.read_partitioned(spark, f"{scratch}/{name}", schema)
        return (sorted((r.catalog_id, r.snapshot_id[-12:-10], r.description) for r in read("plugins", schemas.PLUGINS).collect()),
                read("snapshots", schemas.SNAPSHOTS).count(), read("forks", schemas.FORKS).count())

    many = [f"c{i}" for i in range(20)]
    assert stored(many, "old") == ([(c, day, "old") for c in sorted(many) for day in ("02", "03")], 40, 40)
    for name in ("snapshots", "plugins", "forks"):
        assert len([f for f in os.listdir(f"{scratch}/{name}") if "=" in f]) == 2
    assert stored(["c7"], "new") == ([(c, day, "new" if c == "c7" else "old") for c in sorted(many) for day in ("02", "03")], 40, 40)
