"""Comparison of snapshots chosen by id, and the filtered and sorted fork list.

All documents, names and releases are made up for the tests.
"""

import json

from builders import at, commit, fork, frames, header, release
from forkline import schemas
from forkline.operators import views as V
from forkline.plans import documents
from forkline.sources import writers as W


def body(days, hashes, version="1"):
    forks = [{"Author": author, "Name": "tool", "LatestCommit": {"Hash": sha}, "Releases": []} for author, sha in hashes]
    return json.dumps({"PluginDescriptions": [{"Name": "p", "Forks": forks}],
                       "Updated": at(days).strftime("%Y-%m-%dT%H:%M:%SZ"), "ModelVersion": version})


def test_named_snapshots_are_compared_directly(spark, scratch):
    fetches = [
        (1, "cat", "s1", at(20), body(21, [("ann", "a"), ("bob", "a")])),
        (2, "cat", "s2", at(13), body(14, [("ann", "b"), ("bob", "a")])),
        (3, "cat", "s3", at(6), body(7, [("ann", "a"), ("bob", "c"), ("cid", "a")])),
        (4, "cat", "s3", at(5), body(7, [("ann", "a")])[:-9]),  # a later fetch that was cut off
        (5, "cat", "s4", at(4), body(30, [("ann", "x")], version="2")),
        (6, "cat", "s5", at(3), body(31, [("ann", "x"), ("ann", "y")])),
    ]
    spark.createDataFrame(fetches, schemas.CATALOG_DOCS).write.parquet(f"{scratch}/catalog_docs.parquet")

    def compare(name, pairs=None):
        rows = documents.compare_snapshots(spark, scratch, pairs, f"{scratch}/{name}").collect()
        return {(r.snapshot_id, r.old_snapshot_id, r.author, r.kind) for r in rows}

    expected = {("s3", "s1", "bob", "commit"), ("s3", "s1", "cid", "new_fork")}
    assert compare("default") == expected
    named = [("s3", "s1"), ("s3", "s2"), ("s3", "s4"), ("s5", "s1"), ("s3", "gone"), ("s1", "s1")]
    assert compare("named", named) == expected | {
        ("s3", "s2", "ann", "commit"), ("s3", "s2", "bob", "commit"), ("s3", "s2", "cid", "new_fork")}
    rejected = {(r.snapshot_id, r.old_snapshot_id): r.reason for r in spark.read.parquet(f"{scratch}/named/rejected").collect()}
    assert rejected == {("s3", "s4"): "model version", ("s5", "s1"): "repeated fork key", ("s3", "gone"): "no document"}
    sent = {r.snapshot_id: len(json.loads(r.payload)["embeds"]) for r in W.read_outbox(spark, f"{scratch}/named/outbox").collect()}
    assert sent == {"s3..s1": 3, "s3..s2": 4}


def test_comparison_shuffles_no_whole_documents(spark, scratch, monkeypatch):
    fetches = [(n, "cat", f"s{n}", at(20 - n), body(20 - n, [("ann", f"c{n}")])) for n in range(4)]
    spark.createDataFrame(fetches, schemas.CATALOG_DOCS).write.parquet(f"{scratch}/catalog_docs.parquet")
    plans = []
    diff_pairs = documents.D.diff_pairs

    def compared(pairs, forks, *rest):
        plans.append(forks._jdf.queryExecution().executedPlan().toString())
        return diff_pairs(pairs, forks, *rest)

    monkeypatch.setattr(documents.D, "diff_pairs", compared)
    rows = documents.compare_snapshots(spark, scratch, out=f"{scratch}/out").collect()
    assert [(r.snapshot_id, r.old_snapshot_id, r.commit_hash) for r in rows] == [("s3", "s1", "c3")]
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert documents.compare_snapshots(spark, scratch, [("gone", "s1")], f"{scratch}/none").count() == 0


def test_fork_list_is_filtered_and_sorted(spark):
    releases = [release("r1", at(3), "b"), release("r2", None, "A"), release("r3", at(1), "a"), ("r4", None, [], None, at(3))]
    forks = [fork("s2", 0, 0, "bob", "Tool", releases=releases), fork("s2", 0, 1, "Ann", "tool"),
             fork("s2", 0, 2, "cid", "tool", releases=releases[:1]), fork("s2", 0, 3, "dan", "other"),
             fork("s2", 1, 0, None, "100%tool", head=commit("h", at(1), None)), fork("s1", 0, 0, "old", "tool")]
    snapshots, _, forks = frames(spark, [header("s1", at(9)), header("s2", at(2))], [], forks)

    def browse(filters, release_sort):
        rows = V.browse_forks(snapshots, forks, filters, [("release_date", "desc"), ("author", "asc")], release_sort).collect()
        return {(r.plugin_pos, r.rank): (r.author, r.release_ids) for r in rows}

    assert browse({"name": "TOOL"}, ("date", "desc")) == {
        (0, 0): ("bob", ["r3", "r1", "r4", "r2"]), (0, 1): ("cid", ["r1"]), (0, 2): ("Ann", []), (1, 0): (None, [])}
    assert browse({"name": "%"}, ("date", "desc")) == {(1, 0): (None, [])}
    assert browse({"author": "bob"}, ("title", "asc"))[0, 0][1] == ["r4", "r3", "r2", "r1"]
    assert browse({"author": "bob"}, ("date", "asc"))[0, 0][1] == ["r2", "r1", "r4", "r3"]
