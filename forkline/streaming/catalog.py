"""Streaming catalog and detail views.

As snapshot headers arrive, each catalog's view follows its newest snapshot
(greatest ``updated``, then greatest id, whatever the model version), as
:mod:`forkline.streaming.newest` describes.  A newest snapshot without plugins
empties the view.  The catalog view also keeps a status table that records what
became of every arrival (shown, superseded by a newer snapshot, or empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline import schemas
from forkline.operators import views as V
from forkline.operators.snapshots import restrict_to
from forkline.session import job_folder
from forkline.sources.tables import Tables
from forkline.streaming import newest
from forkline.streaming.source import run_batches, table_stream, write_batch

STATUS_CURRENT = "current"
STATUS_SUPERSEDED = "superseded"
STATUS_EMPTY = "empty"


def _versions(headers: DataFrame) -> DataFrame:
    return headers.select("catalog_id", F.struct("updated", "snapshot_id").alias("version"))


def arrival_status(batch: DataFrame, current: DataFrame, plugins: DataFrame) -> DataFrame:
    """What became of each arrival: ``current`` (its catalog now shows it),
    ``superseded`` (an equal or newer snapshot is shown) or ``empty`` (it
    has no plugin rows, so there is nothing to show for it)."""
    listed = restrict_to(batch)(plugins).select("snapshot_id").distinct().withColumn("__listed", F.lit(True))
    shown = current.select("catalog_id", F.col("version.snapshot_id").alias("__current"))
    s = (batch.select("catalog_id", "snapshot_id", "updated").join(shown, "catalog_id", "left")
         .join(listed, "snapshot_id", "left"))
    status = (F.when(F.col("__listed").isNull(), F.lit(STATUS_EMPTY))
              .when(F.col("snapshot_id") == F.col("__current"), F.lit(STATUS_CURRENT))
              .otherwise(F.lit(STATUS_SUPERSEDED)))
    return s.select("catalog_id", "snapshot_id", "updated", status.alias("status"))


def process_batch(batch: DataFrame, batch_id: int, plugins: DataFrame, forks: DataFrame, out: str,
                  use_endorsed: bool = True) -> None:
    def show(changed: DataFrame) -> DataFrame:
        keep = restrict_to(changed.select("version.snapshot_id"))
        return V.catalog_rows(keep(plugins), keep(forks), use_endorsed)

    current = newest.update_view(_versions(batch), batch_id, out, show, ["plugin_pos"])
    write_batch(arrival_status(batch, current, plugins), f"{out}/status", batch_id)


def start(spark: SparkSession, source: str, plugins: DataFrame, forks: DataFrame, out: str, checkpoint: str,
          file_glob: str = "snapshots.parquet", available_now: bool = True,
          max_files_per_trigger: int | None = None, use_endorsed: bool = True):
    """Start the catalog view; ``use_endorsed`` prefers forks by endorsed authors."""
    stream = table_stream(spark, source, schemas.SNAPSHOTS, file_glob, max_files_per_trigger)
    return run_batches(stream, lambda df, b: process_batch(df, b, plugins, forks, out, use_endorsed), checkpoint, available_now)


def start_details(spark: SparkSession, source: str, plugins: DataFrame, forks: DataFrame, out: str, checkpoint: str,
                  file_glob: str = "snapshots.parquet", available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Start the detail views of all plugins."""
    def show(changed: DataFrame) -> DataFrame:
        keep = restrict_to(changed.select("version.snapshot_id"))
        return V.detail_rows(keep(plugins), keep(forks))

    stream = table_stream(spark, source, schemas.SNAPSHOTS, file_glob, max_files_per_trigger)
    update = lambda df, b: newest.update_view(_versions(df), b, out, show, ["plugin_pos", "fork_pos"])
    return run_batches(stream, update, checkpoint, available_now)


def read_view(spark: SparkSession, out: str) -> DataFrame:
    return newest.read_view(spark, out, V.CATALOG_SCHEMA, "snapshot_id")


def read_details(spark: SparkSession, out: str) -> DataFrame:
    return newest.read_view(spark, out, V.DETAIL_SCHEMA, "snapshot_id")


def read_status(spark: SparkSession, out: str) -> DataFrame:
    """Every arrival the stream has seen, with the batch and what became of it."""
    return spark.read.parquet(f"{out}/status")


def stream_catalog(spark: SparkSession, root: str, out: str | None = None, use_endorsed: bool = True) -> DataFrame:
    """Run the stream over the landed snapshot headers until caught up and
    return the current view of every catalog."""
    folder = out or job_folder(spark, "stream_catalog")
    t = Tables(spark, root)
    start(spark, root, t.plugins, t.forks, folder, f"{folder}/_checkpoint", use_endorsed=use_endorsed).awaitTermination()
    return read_view(spark, folder)


def live_plugin_forks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream over the landed snapshot headers until caught up and
    return the current detail view of every plugin."""
    folder = out or job_folder(spark, "live_plugin_forks")
    t = Tables(spark, root)
    start_details(spark, root, t.plugins, t.forks, folder, f"{folder}/_checkpoint").awaitTermination()
    return read_details(spark, folder)
