"""Catalog, detail and fork-level views over the landed snapshot tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from forkline.operators import views as V
from forkline.plans import AS_OF, MAX_AGE
from forkline.sources.tables import Tables

# Plugin shown by the detail view when no name is given.
DEFAULT_PLUGIN = "SkinZoom"
# Filters of the packaged filtered catalog: plugin name and fork author.
DEFAULT_FILTERS = {"name": "stack", "fork_author": "Kav"}
# Filters of the packaged fork list: repository name and head commit message.
DEFAULT_FORK_FILTERS = {"name": "t", "commit_message": "re"}
# Packaged column choice: fork author, commit message and release date.
DEFAULT_MASK = V.Columns.FORK_AUTHOR | V.Columns.COMMIT_MESSAGE | V.Columns.RELEASE_DATE
# Packaged user sort: newest commit first, then fork author.
DEFAULT_SORT = [("commit_date", "desc"), ("fork_author", "asc")]


def catalog_view(spark: SparkSession, root: str, use_endorsed: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return V.catalog_view(t.snapshots, t.plugins, t.forks, use_endorsed).select(*V.CATALOG_COLUMNS)


def plugin_forks(spark: SparkSession, root: str, plugin_name: str = DEFAULT_PLUGIN) -> DataFrame:
    t = Tables(spark, root)
    return V.plugin_forks(t.snapshots, t.plugins, t.forks, plugin_name)


def release_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.release_history(t.snapshots, t.forks)


def latest_release(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_release(Tables(spark, root).forks)


def freshest_fork(spark: SparkSession, root: str) -> DataFrame:
    return V.freshest_fork(Tables(spark, root).forks)


def select_fork(spark: SparkSession, root: str, use_endorsed: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return V.select_fork(t.plugins, t.forks, use_endorsed)


def lookup_plugin(spark: SparkSession, root: str, plugin_name: str = DEFAULT_PLUGIN) -> DataFrame:
    return V.lookup_plugin(Tables(spark, root).plugins, plugin_name)


def filter_catalog(spark: SparkSession, root: str, filters: Mapping[str, object] | None = None) -> DataFrame:
    view = catalog_view(spark, root)
    out = V.filter_view(view, DEFAULT_FILTERS if filters is None else filters)
    return out.select("catalog_id", "plugin_pos", "name", "original_author", "fork_author", "commit_message",
                      "release_title", "description")


def select_columns(spark: SparkSession, root: str, mask: int = DEFAULT_MASK) -> DataFrame:
    return V.select_columns(catalog_view(spark, root), mask)


def has_releases(spark: SparkSession, root: str) -> DataFrame:
    return V.has_releases(Tables(spark, root).forks)


def order_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.order_catalog(t.snapshots, t.plugins)


def order_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.order_forks(t.snapshots, t.forks)


def sort_view(spark: SparkSession, root: str, keys: Sequence[tuple[str, str]] = tuple(DEFAULT_SORT)) -> DataFrame:
    ranked = V.sort_view(catalog_view(spark, root), keys)
    return ranked.select("catalog_id", "plugin_pos", "commit_date", "fork_author", "rank")


def browse_forks(spark: SparkSession, root: str, filters: Mapping[str, object] | None = None,
                 keys: Sequence[tuple[str, str]] = (("release_date", "desc"), ("author", "asc")),
                 release_sort: tuple[str, str] = ("date", "desc")) -> DataFrame:
    """Every plugin's fork list, filtered and sorted as the user asks."""
    t = Tables(spark, root)
    return V.browse_forks(t.snapshots, t.forks, DEFAULT_FORK_FILTERS if filters is None else filters, keys, release_sort)


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    return V.first_per_key(Tables(spark, root).plugins)


def flatten_forks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.flatten_forks(t.plugins, t.forks)


def flatten_releases(spark: SparkSession, root: str) -> DataFrame:
    return V.flatten_releases(Tables(spark, root).forks)


def recent_release_feed(spark: SparkSession, root: str, now: dt.datetime = AS_OF,
                        max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    t = Tables(spark, root)
    return V.recent_release_feed(t.snapshots, t.plugins, t.forks, now, max_age)


def endorsement_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.endorsement_audit(t.snapshots, t.plugins, t.forks)


def release_cadence(spark: SparkSession, root: str, now: dt.datetime = AS_OF) -> DataFrame:
    """How often each fork of each catalog's newest snapshot publishes, and
    how long ago it last did: a way to spot abandoned forks."""
    t = Tables(spark, root)
    return V.release_cadence(t.snapshots, t.forks, now)


def release_assets(spark: SparkSession, root: str) -> DataFrame:
    """Per plugin of each newest snapshot, releases without files and file
    names shared by several forks: broken or copied uploads."""
    t = Tables(spark, root)
    return V.release_assets(t.snapshots, t.forks)
