"""Jobs that run again into the same folder, with other dates or with nothing to report."""

import datetime as dt
import os

import pytest

from landed import data_dir
from forkline import schemas
from forkline.plans import AS_OF, builds
from forkline.sources import writers as W
from forkline.streaming import changes as changes_stream


def test_second_build_in_a_folder_returns_only_its_own_forks(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    first = builds.build_snapshot(spark, root, scratch)
    count = first.count()
    later = builds.build_snapshot(spark, root, scratch, AS_OF + dt.timedelta(days=7))
    assert later.count() == count == first.count()
    stored = spark.read.parquet(f"{scratch}/forks")
    assert stored.count() == 2 * count
    assert stored.groupBy("snapshot_id", "plugin_pos", "fork_pos").count().filter("count > 1").isEmpty()


def releases(spark, *rows):
    full = [(repo, place, tag, None, None, [], dt.datetime(2025, 1, 1), None) for repo, place, tag in rows]
    return spark.createDataFrame(full, schemas.RELEASES)


def test_a_landed_page_replaces_the_repositorys_earlier_one(spark, scratch):
    path, keys = f"{scratch}/releases", ["repo_id", "source_pos"]
    rows = lambda: sorted((r.repo_id, r.source_pos, r.tag) for r in spark.read.parquet(path).collect())
    W.replace_pages(releases(spark, (1, 0, "v2"), (1, 1, "v1"), (2, 0, "a")), path, "repo_id", keys)
    newer = releases(spark, (1, 0, "v3"), (1, 1, "v2"), (1, 2, "v1"))
    W.replace_pages(newer, path, "repo_id", keys)
    expected = [(1, 0, "v3"), (1, 1, "v2"), (1, 2, "v1"), (2, 0, "a")]
    assert rows() == expected
    W.replace_pages(newer, path, "repo_id", keys)
    assert rows() == expected


def test_outbox_without_messages_reads_as_empty_and_replaces_earlier_ones(spark, scratch):
    schema = "catalog_id string, snapshot_id string, batch_no int, payload string"
    none = spark.createDataFrame([], schema)
    pair = spark.createDataFrame([("c", "s")], "catalog_id string, snapshot_id string")
    W.write_outbox(none, f"{scratch}/empty")
    assert W.read_outbox(spark, f"{scratch}/empty").count() == 0
    W.write_outbox(spark.createDataFrame([("c", "s", 0, "{}")], schema), f"{scratch}/box", pair)
    assert W.read_outbox(spark, f"{scratch}/box").count() == 1
    W.write_outbox(none, f"{scratch}/box", pair)
    assert W.read_outbox(spark, f"{scratch}/box").count() == 0


WHOLE = '{"PluginDescriptions": [{"Name": "a", "Forks": []}], "ModelVersion": "1"}'


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    for name in ("snapshots", "plugins", "forks"):
        spark.read.parquet(f"{root}/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/tables/{name}.parquet")
    single, folder = changes_stream.stream_changes(spark, root), changes_stream.stream_changes(spark, f"{scratch}/tables")
    assert folder.count() == single.count() > 0
