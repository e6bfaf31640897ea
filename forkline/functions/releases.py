"""Release-list expressions.  They run inside the row, on the nested array,
so none of them shuffles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_release_pos(releases) -> Column:
    """Zero-based position of the release with the greatest date.

    Ties go to the earlier element; a null date counts as oldest.  Null for an
    empty or null list.  Only the ``date`` field is read, so a scan feeding
    this expression can skip the other release fields.
    """
    ranked = F.transform(_col(releases)["date"], lambda d, i: F.struct(d.alias("d"), (-i).alias("p")))
    return -(F.array_max(ranked)["p"])


def latest_release(releases) -> Column:
    """The release element with the greatest date (see :func:`latest_release_pos`)."""
    return F.get(_col(releases), latest_release_pos(releases))


def latest_release_field(releases, field: str) -> Column:
    """One field of the latest release.  Reading fields one by one, rather
    than the whole element, lets Parquet scans prune the rest (long
    descriptions, file lists)."""
    return F.get(_col(releases)[field], latest_release_pos(releases))


def release_count(releases) -> Column:
    """Number of releases, read from the id field alone (-1 for a null list)."""
    return F.size(_col(releases)["id"])


def first_per_id(releases) -> Column:
    """Keep only the first element for each id (null ids compare equal)."""
    arr = _col(releases)
    return F.filter(arr, lambda r, i: ~F.exists(F.slice(arr, F.lit(1), i),
                                                lambda p: p["id"].eqNullSafe(r["id"])))


def younger_than(releases, now: dt.datetime, max_age: dt.timedelta) -> Column:
    """Releases dated strictly after ``now - max_age`` (future dates included,
    null dates dropped), compared in elapsed microseconds."""
    cutoff_us = _micros(now) - int(max_age / dt.timedelta(microseconds=1))
    return F.filter(_col(releases), lambda r: F.unix_micros(r["date"]) > F.lit(cutoff_us))


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def ids(releases) -> Column:
    return F.transform(_col(releases), lambda r: r["id"])
