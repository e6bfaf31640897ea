"""Streaming jobs against the batch rules: acceptance of arrivals, restart
from the checkpoint with more files, and replay of a batch."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from builders import NOW
from landed import data_dir
from forkline import schemas
from forkline.operators import diff as D
from forkline.operators import views as V
from forkline.plans import MAX_AGE
from forkline.sources.tables import Tables
from forkline.streaming import catalog as SC
from forkline.streaming import changes as SCH


def accepted_pairs_by_hand(rows):
    """Arrivals in order; per catalog accept version "1" arrivals newer than
    every accepted one; pair each accepted arrival with the one before it."""
    last = {}
    pairs = []
    for catalog_id, snapshot_id, updated, version in rows:
        if version != "1":
            continue
        prev = last.get(catalog_id)
        if prev is not None and updated <= prev[1]:
            continue
        if prev is not None:
            pairs.append((catalog_id, snapshot_id, prev[0], True))
        last[catalog_id] = (snapshot_id, updated)
    return pairs


def header_rows(path):
    t = pq.read_table(path, columns=["catalog_id", "snapshot_id", "updated", "model_version"])
    return list(zip(*(t.column(c).to_pylist() for c in t.column_names)))


def expected_changes(spark, root, rows):
    pairs = spark.createDataFrame(accepted_pairs_by_hand(rows),
                                  "catalog_id string, snapshot_id string, old_snapshot_id string, passes boolean")
    forks = Tables(spark, root).forks
    return D.as_diff_rows(D.diff_pairs(D.accept_pairs(pairs, forks), forks, NOW, MAX_AGE))


FILE_TIME0 = 1_750_000_000


def split_headers(root, folder, parts, which=None):
    """Write the headers as ``parts`` files in arrival order (only the
    file numbers in ``which`` when given)."""
    table = pq.read_table(os.path.join(root, "snapshots.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"snapshots-{i:03d}.parquet")
        if which is None or i in which:
            pq.write_table(table.slice(i * step, step), name)
            # Arrival order is file time, then path: give files distinct times in file order.
            stamp = FILE_TIME0 + i
            os.utime(name, (stamp, stamp))
        names.append(name)
    return names


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_stream_equals_hand_accepted_pairs_diffed_in_batch(spark, scratch, table_set):
    root = os.path.join(data_dir(), table_set)
    out = os.path.join(scratch, "out")
    got = SCH.stream_changes(spark, root, out=out, now=NOW)
    want = expected_changes(spark, root, header_rows(os.path.join(root, "snapshots.parquet")))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)
    assert got.count() > 0 or table_set == "odd"


def test_stream_stores_the_digest_messages_of_every_compared_snapshot(spark, scratch):
    from forkline.operators import digest as G

    root = os.path.join(data_dir(), "sf0.01")
    out = os.path.join(scratch, "out")
    SCH.stream_changes(spark, root, out=out, now=NOW)
    t = Tables(spark, root)
    pairs = spark.createDataFrame(accepted_pairs_by_hand(header_rows(os.path.join(root, "snapshots.parquet"))),
                                  "catalog_id string, snapshot_id string, old_snapshot_id string, passes boolean")
    reported = D.diff_pairs(D.accept_pairs(pairs, t.forks), t.forks, NOW, MAX_AGE)
    want = G.digest_messages(G.change_digest(G.order_digest(G.attach_plugin(reported, t.plugins))))
    got = SCH.read_outbox(spark, out)
    assert got.count() > 0
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want.select(*got.columns))


def test_restart_with_new_files_loses_and_doubles_nothing(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    source = os.path.join(scratch, "source")
    # Only the first file is present for the first run; the others arrive later.
    split_headers(root, source, 3, which={0})
    forks = Tables(spark, root).forks
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    SCH.start(spark, source, forks, out, ckpt, now=NOW, file_glob="snapshots-*.parquet").awaitTermination()
    first = SCH.read_changes(spark, out).count()
    split_headers(root, source, 3, which={1, 2})
    SCH.start(spark, source, forks, out, ckpt, now=NOW, file_glob="snapshots-*.parquet",
              max_files_per_trigger=1).awaitTermination()
    got = SCH.read_changes(spark, out)
    want = expected_changes(spark, root, header_rows(os.path.join(root, "snapshots.parquet")))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)
    assert got.count() > first
    set_aside = spark.read.parquet(os.path.join(out, "set_aside"))
    assert set_aside.where("set_aside = 'late or repeated'").count() > 0


def _static_batch(spark, path):
    return spark.read.schema(schemas.SNAPSHOTS).parquet(path).select(
        "*", F.struct(F.col("_metadata.file_modification_time").alias("t"), F.col("_metadata.file_path").alias("f"),
                      F.col("_metadata.row_index").alias("i")).alias("arrival"))


def test_replayed_batch_overwrites_its_own_output(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    files = split_headers(root, os.path.join(scratch, "source"), 2)
    forks = Tables(spark, root).forks
    out = os.path.join(scratch, "out")
    SCH.process_batch(_static_batch(spark, files[0]), 0, forks, out, NOW, MAX_AGE)
    SCH.process_batch(_static_batch(spark, files[1]), 1, forks, out, NOW, MAX_AGE)
    once = oracle.rows_of_spark(SCH.read_changes(spark, out))
    SCH.process_batch(_static_batch(spark, files[1]), 1, forks, out, NOW, MAX_AGE)
    assert oracle.rows_of_spark(SCH.read_changes(spark, out)) == once
    accepted = spark.read.parquet(os.path.join(out, "accepted"))
    assert accepted.groupBy("snapshot_id").count().where("count > 1").count() == 0


def test_catalog_stream_converges_to_the_batch_view_batch_by_batch(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    source = os.path.join(scratch, "source")
    split_headers(root, source, 4)
    t = Tables(spark, root)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    SC.start(spark, source, t.plugins, t.forks, out, ckpt, file_glob="snapshots-*.parquet",
             max_files_per_trigger=1).awaitTermination()
    got = SC.read_view(spark, out)
    want = V.catalog_view(t.snapshots, t.plugins, t.forks).select(*V.CATALOG_COLUMNS)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)


def test_catalog_stream_restarted_from_its_checkpoint_reaches_the_same_view(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    source = os.path.join(scratch, "source")
    t = Tables(spark, root)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # The first two files arrive before the stop, the last two after the restart.
    split_headers(root, source, 4, which={0, 1})
    SC.start(spark, source, t.plugins, t.forks, out, ckpt, file_glob="snapshots-*.parquet").awaitTermination()
    split_headers(root, source, 4, which={2, 3})
    SC.start(spark, source, t.plugins, t.forks, out, ckpt, file_glob="snapshots-*.parquet").awaitTermination()
    want = V.catalog_view(t.snapshots, t.plugins, t.forks).select(*V.CATALOG_COLUMNS)
    assert oracle.rows_of_spark(SC.read_view(spark, out)) == oracle.rows_of_spark(want)


def test_catalog_stream_says_what_became_of_every_arrival(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    source = os.path.join(scratch, "source")
    split_headers(root, source, 3)
    t = Tables(spark, root)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    SC.start(spark, source, t.plugins, t.forks, out, ckpt, file_glob="snapshots-*.parquet",
             max_files_per_trigger=1).awaitTermination()
    status = SC.read_status(spark, out).collect()
    arrivals = header_rows(os.path.join(root, "snapshots.parquet"))
    assert len(status) == len(arrivals)
    assert {r.status for r in status} <= {"current", "superseded", "empty"}
    listed = {r.snapshot_id for r in t.plugins.select("snapshot_id").distinct().collect()}
    by_id = {}
    for r in status:
        by_id.setdefault(r.snapshot_id, set()).add(r.status)
    newest = {}
    for catalog_id, snapshot_id, updated, _ in arrivals:
        # An arrival older than one already seen for its catalog can never be shown.
        if catalog_id in newest and (updated, snapshot_id) < newest[catalog_id]:
            assert by_id[snapshot_id] <= {"superseded", "empty"}, snapshot_id
        newest[catalog_id] = max(newest.get(catalog_id, (updated, snapshot_id)), (updated, snapshot_id))
    for updated, snapshot_id in newest.values():
        assert by_id[snapshot_id] == ({"current"} if snapshot_id in listed else {"empty"})
