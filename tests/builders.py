"""Small hand-made snapshot tables for tests.  All names, hashes and texts
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from forkline import schemas

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 7, 3, tzinfo=UTC)
DAY = dt.timedelta(days=1)


def at(days_before_now: float) -> dt.datetime:
    return NOW - dt.timedelta(days=days_before_now)


def release(rid, date, title=None, files=(), description=None):
    return (rid, title if title is not None else f"title {rid}", list(files), description, date)


def commit(sha, date, message="change", author="dev"):
    return (message, sha, author, date)


def fork(snapshot_id, plugin_pos, fork_pos, author, name, location=None, head=None, releases=(),
         catalog_id="cat"):
    return (catalog_id, snapshot_id, plugin_pos, fork_pos, author, location if location is not None else author,
            name, head if head is not None else commit("h0", at(10)), list(releases))


def plugin(snapshot_id, plugin_pos, name, endorsed=None, original_author="owner", description="d",
           catalog_id="cat"):
    return (catalog_id, snapshot_id, plugin_pos, name, original_author, description, endorsed)


def header(snapshot_id, updated, version="1", catalog_id="cat"):
    return (catalog_id, snapshot_id, updated, version)


def frames(spark, headers, plugins, forks):
    return (spark.createDataFrame(headers, schemas.SNAPSHOTS),
            spark.createDataFrame(plugins, schemas.PLUGINS),
            spark.createDataFrame(forks, schemas.FORKS))
