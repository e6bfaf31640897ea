"""A live catalog view from raw snapshot documents.

Documents arrive as they are fetched.  Each catalog shows its newest fetch
(greatest ``fetched_at``, then greatest ``fetch_id``).  If that one can't be
used, the whole view of the catalog gives way to one row with its status, so
that readers see why there is nothing, instead of an old state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline import schemas
from forkline.operators import views as V
from forkline.session import job_folder, materialize
from forkline.sources import documents as S
from forkline.streaming import newest
from forkline.streaming.source import run_batches, table_stream

LIVE_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("updated", T.TimestampType()),
    *[field for field in V.CATALOG_SCHEMA.fields if field.name not in ("catalog_id", "snapshot_id")],
])


def document_rows(fetches: DataFrame, use_endorsed: bool = False) -> DataFrame:
    """The catalog view of each fetched document, or one row with its status if it can't be used.

    Bodies are parsed once; the result of that is stored.
    """
    checked = materialize(S.with_status(fetches).select("catalog_id", "fetch_id", "status", S.parse_document(F.col("body")).alias("doc")))
    usable = checked.where(F.col("status") == S.STATUS_OK).select("catalog_id", F.col("fetch_id").cast("string").alias("snapshot_id"), "doc")
    headers, plugins, forks = S.snapshot_tables(usable)
    shown = V.catalog_rows(plugins, forks, use_endorsed).join(headers.select("snapshot_id", "updated"), "snapshot_id")
    shown = shown.withColumn("fetch_id", F.col("snapshot_id").cast("long")).withColumn("status", F.lit(S.STATUS_OK))
    failed = checked.where(F.col("status") != S.STATUS_OK).select("catalog_id", "fetch_id", "status")
    return shown.drop("snapshot_id").unionByName(failed, allowMissingColumns=True).select(*LIVE_SCHEMA.fieldNames())


def start(spark: SparkSession, source: str, out: str, checkpoint: str, use_endorsed: bool = False,
          file_glob: str = "catalog_docs.parquet", available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the view over documents that arrive as Parquet files in ``source``."""
    def update(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("catalog_id", F.struct("fetched_at", "fetch_id").alias("version"))

        def show(changed: DataFrame) -> DataFrame:
            fetches = batch.join(changed.select("version.fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
            return document_rows(fetches, use_endorsed)

        newest.update_view(versions, batch_id, out, show, ["plugin_pos"])

    stream = table_stream(spark, source, schemas.CATALOG_DOCS, file_glob, max_files_per_trigger)
    return run_batches(stream, update, checkpoint, available_now)


def read_view(spark: SparkSession, out: str) -> DataFrame:
    return newest.read_view(spark, out, LIVE_SCHEMA, "fetch_id")


def live_catalog(spark: SparkSession, root: str, out: str | None = None, use_endorsed: bool = False) -> DataFrame:
    """Run the stream over the fetched documents until caught up and return the view of every catalog."""
    folder = out or job_folder(spark, "live_catalog")
    start(spark, root, folder, f"{folder}/_checkpoint", use_endorsed).awaitTermination()
    return read_view(spark, folder)
