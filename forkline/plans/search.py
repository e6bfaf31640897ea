"""Text searches over all catalogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forkline.operators import search as S
from forkline.session import job_folder
from forkline.sources.tables import Tables

DEFAULT_SEARCHES = ("loot", "FÜR gilde", "日本", "v1", "`", "(updated)", "%")


def search_catalogs(spark: SparkSession, root: str, searches: Sequence[str] = DEFAULT_SEARCHES, index: str | None = None) -> DataFrame:
    """Bring the search index up to date with each catalog's newest snapshot and answer ``searches`` from it."""
    t, path = Tables(spark, root), index or job_folder(spark, "search_index")
    S.update_index(t.snapshots, t.plugins, t.forks, path)
    return S.search(spark, path, searches)
