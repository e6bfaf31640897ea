"""Views that follow the newest arrival, and landed manifests, against versions worked out by hand."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

import oracle
from builders import at, fork, frames, header, plugin
from landed import data_dir
from forkline import schemas
from forkline.sources.tables import Tables
from forkline.streaming import catalog, documents


def read_json(body):
    """('ok', value) for one JSON value, else ('malformed', None)."""
    try:
        return "ok", json.loads(body)
    except (TypeError, ValueError):
        return "malformed", None


def time_of(text):
    return text and dt.datetime.fromisoformat(text[:26].rstrip("Z")).replace(tzinfo=None)


def newest_by_hand(rows, use_endorsed):
    """The live view of fetches (fetch_id, catalog_id, snapshot_id, fetched_at, body)."""
    newest, view = {}, []
    for row in rows:
        newest[row[1]] = max(newest.get(row[1], row), row, key=lambda r: (r[3], r[0]))
    for fetch_id, catalog_id, _, _, body in newest.values():
        status, doc = read_json(body)
        if status == "ok":
            status = "null" if doc is None else "malformed" if not isinstance(doc, dict) else "ok" if doc.get("PluginDescriptions") else "empty"
        if status != "ok":
            view.append((catalog_id, fetch_id, status, *[None] * 11))
            continue
        for place, p in enumerate(doc["PluginDescriptions"]):
            forks = list(enumerate(p.get("Forks") or []))
            own = [f for f in forks if use_endorsed and f[1].get("Author") == p.get("EndorsedAuthor")][:1]
            own = own or sorted(forks, key=lambda f: time_of(f[1]["LatestCommit"]["Date"]), reverse=True)[:1]
            shown = [None] * 6
            if own:
                commit, releases = own[0][1]["LatestCommit"], own[0][1].get("Releases") or [{}]
                latest = sorted(releases, key=lambda r: time_of(r.get("Date")) or dt.datetime.min, reverse=True)[0]
                shown = [own[0][0], own[0][1].get("Author"), commit.get("Message"), time_of(commit["Date"]), latest.get("Title"), time_of(latest.get("Date"))]
            view.append((catalog_id, fetch_id, "ok", time_of(doc["Updated"]), place, p.get("Name"), p.get("OriginalAuthor"), p.get("Description"), *shown))
    return sorted(map(oracle.norm, view), key=repr)


def split(table, folder, name, part, parts):
    """Write one of ``parts`` slices of a table's rows, in order of arrival."""
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    path = os.path.join(folder, f"{name}-{part}.parquet")
    pq.write_table(table.slice(part * step, step), path)
    os.utime(path, (1_750_000_000 + part,) * 2)


@pytest.mark.parametrize("table_set,use_endorsed", [("sf0.01", False), ("odd", True)])
def test_live_catalog_follows_the_newest_fetch_over_a_restart(spark, scratch, table_set, use_endorsed):
    table = pq.read_table(os.path.join(data_dir(), table_set, "catalog_docs.parquet"))
    rows = list(zip(*(table.column(c).to_pylist() for c in schemas.CATALOG_DOCS.names)))
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("source", "out", "checkpoint"))
    for parts in ([0, 1], [2]):
        for part in parts:
            split(table, source, "docs", part, 3)
        documents.start(spark, source, out, checkpoint, use_endorsed, "docs-*.parquet", max_files_per_trigger=1).awaitTermination()
        seen = rows[:(parts[-1] + 1) * -(-len(rows) // 3)]
        assert oracle.rows_of_spark(documents.read_view(spark, out)) == newest_by_hand(seen, use_endorsed)


def test_a_newest_snapshot_without_plugins_empties_both_views(spark, scratch):
    headers = [header("old", at(9)), header("kept", at(9), catalog_id="other"), header("late", at(20))]
    tables = frames(spark, [*headers, header("empty", at(1))],
                    [plugin("old", 0, "P"), plugin("old", 1, "P"), plugin("late", 0, "P"), plugin("kept", 0, "Q", catalog_id="other")],
                    [fork(s, p, 0, "a", "n", catalog_id=c) for s, p, c in (("old", 0, "cat"), ("old", 1, "cat"), ("late", 0, "cat"), ("kept", 0, "other"))])
    source = os.path.join(scratch, "source")
    views = {"catalog": (catalog.start, catalog.read_view, 3), "details": (catalog.start_details, catalog.read_details, 2)}
    for batch, chosen in enumerate(("updated < timestamp'2025-07-01'", "snapshot_id = 'empty'")):
        tables[0].where(chosen).coalesce(1).write.parquet(f"{source}/{batch}.parquet")
        for name, (start, read, first) in views.items():
            start(spark, f"{source}", *tables[1:], f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", file_glob="*.parquet").awaitTermination()
            shown = sorted(r.snapshot_id for r in read(spark, f"{scratch}/{name}").collect())
            assert shown == (["kept"] + ["old"] * (first - 1) if batch == 0 else ["kept"])


def test_a_replayed_batch_changes_no_view(spark, scratch):
    t = Tables(spark, os.path.join(data_dir(), "sf0.01"))
    early, late = t.snapshots.where("updated < timestamp'2025-06-10'"), t.snapshots.where("updated >= timestamp'2025-06-10'")
    catalog.process_batch(early, 0, t.plugins, t.forks, scratch)
    catalog.process_batch(late, 1, t.plugins, t.forks, scratch)
    once = oracle.rows_of_spark(catalog.read_view(spark, scratch))
    catalog.process_batch(late, 1, t.plugins, t.forks, scratch)
    assert oracle.rows_of_spark(catalog.read_view(spark, scratch)) == once
