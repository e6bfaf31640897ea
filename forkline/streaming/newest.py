"""Views that follow the newest arrival of each catalog.

An arrival names a catalog and has a ``version``, a struct whose order says what
is newer and whose last field is its id.  When a batch brings a catalog a newer
version, that catalog's view partition is written anew.  Late arrivals change
nothing.

The state is each catalog's current version.  A batch reads what the one before
it left and writes its own, so the work of a batch doesn't grow with the number
of batches, and a replayed batch starts from the same state and writes the same
files.  Readers keep only view rows of the current versions.  So a version
without rows empties its catalog's view, though there is nothing to write for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from forkline.session import materialize
from forkline.sources.writers import write_partitioned
from forkline.streaming.source import state_before, write_batch


def newest_versions(arrivals: DataFrame, before: DataFrame | None) -> DataFrame:
    """Per catalog, the newest ``version`` so far and whether this batch ``changed`` it."""
    found = arrivals.select("catalog_id", "version", F.lit(None).cast(arrivals.schema["version"].dataType).alias("known"))
    if before is not None:
        found = found.unionByName(before.select("catalog_id", "version", F.col("version").alias("known")))
    return (found.groupBy("catalog_id").agg(F.max("version").alias("version"), F.max("known").alias("known"))
            .select("catalog_id", "version", (~F.col("version").eqNullSafe(F.col("known"))).alias("changed")))


def update_view(arrivals: DataFrame, batch_id: int, out: str, show: Callable[[DataFrame], DataFrame], cluster: list[str]) -> DataFrame:
    """Bring the view under ``out`` up to date with one batch; returns the newest versions.

    ``show`` gets the ``catalog_id`` and ``version`` of the catalogs that changed
    and returns their new view rows.
    """
    newest = materialize(newest_versions(arrivals, state_before(arrivals.sparkSession, f"{out}/current", batch_id)))
    write_partitioned(show(newest.where("changed").drop("changed")), f"{out}/view", "catalog_id", cluster=cluster)
    write_batch(newest.select("catalog_id", "version"), f"{out}/current", batch_id)
    return newest


def read_view(spark: SparkSession, out: str, schema: T.StructType, version_id: str) -> DataFrame:
    """The rows of every catalog's current version, whose id is in column ``version_id``."""
    try:
        states = spark.read.parquet(f"{out}/current")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = states.agg(F.max("batch_id")).first()[0]
    current = states.where(F.col("batch_id") == last).select("catalog_id", F.col(f"version.{version_id}").alias(version_id))
    view = spark.read.schema(schema).parquet(f"{out}/view")
    return view.join(current, ["catalog_id", version_id], "left_semi").select(*schema.fieldNames())
