"""Sinks: partitioned snapshot tables, interchange documents, the message
outbox and idempotent merges of landed upstream tables.

Every write is rerunnable: partitioned outputs use dynamic partition
overwrite, so a rerun replaces exactly the partitions it produces, and the
upstream merges insert only keys the clean table lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from forkline import schemas
from forkline.session import materialize, prepare

# Interchange timestamps: ISO-8601, UTC, six fraction digits.
DOC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_partitioned(df: DataFrame, path: str, partition_col: str = "snapshot_id",
                      cluster: Sequence[str] = (), tasks: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``.

    With ``cluster`` columns the rows are range-partitioned on
    ``(partition_col, *cluster)``: each write task covers a narrow slice of
    one or a few partitions (few files per partition), and a partition
    holding a large share of the rows is split over many tasks instead of
    being written by one.  ``tasks`` is the number of these slices, if Spark
    shouldn't choose it.  Without ``cluster``, rows are hashed on
    ``partition_col``, which suits tables with few rows per partition.
    """
    prepare(df.sparkSession)
    if cluster:
        laid_out = df.repartitionByRange(*([tasks] if tasks else []), partition_col, *cluster)
    else:
        laid_out = df.repartition(partition_col)
    (laid_out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def write_snapshot_tables(headers: DataFrame, plugins: DataFrame, forks: DataFrame, root: str) -> None:
    """Store a snapshot as three tables partitioned by snapshot_id."""
    write_partitioned(headers, f"{root}/snapshots")
    write_partitioned(plugins, f"{root}/plugins", cluster=["plugin_pos"])
    write_partitioned(forks, f"{root}/forks", cluster=["plugin_pos", "fork_pos"])


def write_dated_snapshots(headers: DataFrame, plugins: DataFrame, forks: DataFrame, root: str) -> None:
    """Store snapshots of many catalogs and few dates as three tables partitioned by ``taken``, the file name in
    their snapshot_id, which all snapshots of a date share.

    So the number of folders and files doesn't grow with the catalogs.  Other
    snapshots of the same dates that are stored already stay as they are.
    """
    spark, taken = headers.sparkSession, F.substring_index("snapshot_id", "/", -1)
    tables = {"snapshots": (headers, ["catalog_id"]), "plugins": (plugins, ["catalog_id", "plugin_pos"]),
              "forks": (forks, ["catalog_id", "plugin_pos", "fork_pos"])}
    stored, others = _existing(spark, f"{root}/snapshots", headers.schema), None
    if stored is not None:
        dates = headers.select(taken.alias("taken")).distinct()
        others = materialize(stored.join(dates, "taken", "left_semi").join(headers, "snapshot_id", "left_anti").select("taken", "snapshot_id"))
    for name, (rows, cluster) in tables.items():
        rows = rows.withColumn("taken", taken)
        if others is not None and not others.isEmpty():
            kept = spark.read.schema(rows.schema).parquet(f"{root}/{name}").join(others, ["taken", "snapshot_id"], "left_semi")
            # Stored first, because the folders that they are read from are overwritten.
            rows = rows.unionByName(materialize(kept))
        write_partitioned(rows, f"{root}/{name}", "taken", cluster=cluster)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_partitioned` in its column order.

    The schema is given, so a table that was written without rows reads as empty."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def snapshot_documents(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """One interchange JSON document per snapshot with its plugin and fork counts.

    Plugins and forks keep list order; null values are written as null; the
    derived latest release is not part of the document.  The document of a
    snapshot is one value, so this export suits catalogs that fit in a row;
    the partitioned tables are the scalable form.
    """
    fork_item = F.struct(
        F.col("fork_pos"),
        F.struct(F.col("author").alias("Author"), F.col("location").alias("Location"), F.col("name").alias("Name"),
                 F.when(F.col("commit").isNotNull(), F.struct(
                     F.col("commit.message").alias("Message"), F.col("commit.hash").alias("Hash"),
                     F.col("commit.author").alias("Author"), F.col("commit.date").alias("Date")))
                 .alias("LatestCommit"),
                 F.transform("releases", lambda r: F.struct(
                     r["id"].alias("Id"), r["title"].alias("Title"), r["files"].alias("FilesAttached"),
                     r["description"].alias("Description"), r["date"].alias("Date"))).alias("Releases"))
        .alias("f"))
    per_plugin = (forks.groupBy("snapshot_id", "plugin_pos")
                  .agg(F.array_sort(F.collect_list(fork_item)).alias("__f")))
    p = plugins.join(per_plugin, ["snapshot_id", "plugin_pos"], "left")
    plugin_item = F.struct(
        F.col("plugin_pos"),
        F.struct(F.col("name").alias("Name"), F.col("original_author").alias("OriginalAuthor"),
                 F.transform(F.coalesce(F.col("__f"), F.array()), lambda x: x["f"]).alias("Forks"),
                 F.col("description").alias("Description"), F.col("endorsed_author").alias("EndorsedAuthor"))
        .alias("p"),
        F.coalesce(F.size("__f"), F.lit(0)).alias("n"))
    per_snapshot = (p.groupBy("snapshot_id")
                    .agg(F.array_sort(F.collect_list(plugin_item)).alias("__p")))
    h = snapshots.dropDuplicates(["snapshot_id"]).join(per_snapshot, "snapshot_id", "left")
    items = F.coalesce(F.col("__p"), F.array())
    doc = F.struct(F.transform(items, lambda x: x["p"]).alias("PluginDescriptions"),
                   F.col("updated").alias("Updated"), F.col("model_version").alias("ModelVersion"))
    opts = {"ignoreNullFields": "false", "timestampFormat": DOC_TIMESTAMP_FORMAT}
    return h.select("snapshot_id", F.to_json(doc, opts).alias("document"),
                    F.size(items).cast("int").alias("plugin_count"),
                    F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).cast("int")
                    .alias("fork_count"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each snapshot's document as a text file under
    ``folder/snapshot_id=<id>/``, replacing that snapshot's file on rerun."""
    prepare(documents.sparkSession)
    (documents.select("snapshot_id", "document").repartition("snapshot_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").text(folder))


def write_outbox(messages: DataFrame, path: str, compared: DataFrame | None = None) -> None:
    """Store message payloads keyed by (snapshot_id, batch_no); a rerun
    replaces the partitions of the snapshots it writes.

    ``compared`` lists the snapshots (``catalog_id``, ``snapshot_id``) that
    were looked at.  Each gets a row without payload, so that a rerun which
    finds nothing to report for one also replaces its earlier messages.
    """
    rows = messages.select("catalog_id", "snapshot_id", "batch_no", "payload")
    if compared is not None:
        rows = rows.unionByName(compared.select(
            "catalog_id", "snapshot_id", F.lit(-1).cast(messages.schema["batch_no"].dataType).alias("batch_no"),
            F.lit(None).cast("string").alias("payload")))
    write_partitioned(rows, path, cluster=["batch_no"])


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The stored messages, without the rows that only record a comparison."""
    return read_partitioned(spark, path, schemas.OUTBOX).where(F.col("payload").isNotNull())


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def merge_by_key(incoming: DataFrame, path: str, keys: list[str]) -> None:
    """Insert rows of ``incoming`` whose key the table at ``path`` lacks.

    Landed copies of a key are identical, so one copy per key is kept and a
    rerun on the same input (or after a stop) inserts nothing new.
    """
    spark = incoming.sparkSession
    fresh = incoming.dropDuplicates(keys)
    current = _existing(spark, path, incoming.schema)
    if current is not None:
        fresh = fresh.join(current.select(*keys), keys, "left_anti")
    fresh.write.mode("append").parquet(path)


def replace_pages(incoming: DataFrame, path: str, owner: str, keys: list[str], buckets: int = 64) -> None:
    """Replace all rows of each ``owner`` that ``incoming`` has by its rows there.

    Owners that ``incoming`` lacks keep their rows.  The table is partitioned
    into ``buckets`` by owner.  The merged rows are stored before the buckets
    are overwritten, because they are partly read from them.
    """
    fresh = incoming.dropDuplicates(keys)
    current = _existing(incoming.sparkSession, path, incoming.schema)
    if current is not None:
        kept = current.select(*incoming.columns).join(incoming.select(owner).distinct(), owner, "left_anti")
        fresh = fresh.unionByName(kept)
    bucket = F.pmod(F.xxhash64(owner), F.lit(buckets)).cast("int")
    write_partitioned(materialize(fresh.withColumn("bucket", bucket)), path, "bucket", cluster=keys)
