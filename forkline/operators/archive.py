"""An archive of snapshot documents that stores each fork state once.

From week to week most forks stay as they are.  A fork's whole state is stored
under its digest, and documents refer to digests.  Storing a document again, or
another one with the same forks, adds nothing but what is new.

Two tables make up an archive: ``states`` (``state_id``, ``state``) and
``documents`` (one row each, with its plugins and their lists of state ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline import schemas
from forkline.operators.diff import state_digest
from forkline.session import materialize
from forkline.sources.documents import parse_document
from forkline.sources.writers import merge_by_key

_STATES = T.StructType([T.StructField("state_id", T.StringType()), T.StructField("state", schemas.DOC_FORK)])
_DOCUMENTS = (
    "fetch_id long, catalog_id string, snapshot_id string, fetched_at timestamp, updated timestamp, model_version string, "
    "plugins array<struct<Name:string,OriginalAuthor:string,Forks:array<string>,Description:string,EndorsedAuthor:string>>")


def usable_documents(fetches: DataFrame) -> DataFrame:
    """Fetches that are one complete object with a plugin list, parsed once (``doc``)."""
    parsed = fetches.select("fetch_id", "catalog_id", "snapshot_id", "fetched_at", parse_document(F.col("body")).alias("doc"))
    return materialize(parsed.where(F.col("doc.PluginDescriptions").isNotNull()))


def _listed(documents: DataFrame) -> DataFrame:
    """Every fork of every parsed document with its place and ``state_id``."""
    plugins = documents.select("fetch_id", F.posexplode("doc.PluginDescriptions").alias("plugin_pos", "plugin"))
    forks = plugins.select("fetch_id", "plugin_pos", F.posexplode("plugin.Forks").alias("fork_pos", "state"))
    return forks.withColumn("state_id", state_digest("state"))


def store(documents: DataFrame, path: str) -> None:
    """Add parsed documents to the archive at ``path``.

    States come first, so that a run that stops leaves no document without its
    forks; the next run adds what is missing.
    """
    listed = materialize(_listed(documents))
    merge_by_key(listed.select("state_id", "state"), f"{path}/states", ["state_id"])
    lists = (listed.groupBy("fetch_id", "plugin_pos").agg(F.array_sort(F.collect_list(F.struct("fork_pos", "state_id"))).alias("forks"))
             .groupBy("fetch_id").agg(F.map_from_entries(F.collect_list(F.struct("plugin_pos", "forks"))).alias("lists")))
    joined = documents.join(lists, "fetch_id", "left")
    # A plugin without forks has no list of them; it keeps its own, null or empty.
    ids = lambda plugin, place: F.when(F.size(plugin["Forks"]) > 0, F.transform(F.col("lists")[place], lambda fork: fork["state_id"])).otherwise(
        F.transform(plugin["Forks"], lambda _: F.lit("")))
    plugins = F.transform("doc.PluginDescriptions", lambda plugin, place: F.when(plugin.isNotNull(), F.struct(
        plugin["Name"].alias("Name"), plugin["OriginalAuthor"].alias("OriginalAuthor"), ids(plugin, place).alias("Forks"),
        plugin["Description"].alias("Description"), plugin["EndorsedAuthor"].alias("EndorsedAuthor"))))
    rows = joined.select("fetch_id", "catalog_id", "snapshot_id", "fetched_at", F.col("doc.Updated").alias("updated"),
                         F.col("doc.ModelVersion").alias("model_version"), plugins.alias("plugins"))
    merge_by_key(rows, f"{path}/documents", ["fetch_id"])


def archived(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an archive, with state ids in place of forks."""
    return spark.read.schema(_DOCUMENTS).parquet(f"{path}/documents")


def _references(documents: DataFrame) -> DataFrame:
    plugins = documents.select("fetch_id", "fetched_at", F.posexplode("plugins").alias("plugin_pos", "plugin"))
    return plugins.select("fetch_id", "fetched_at", "plugin_pos", F.posexplode("plugin.Forks").alias("fork_pos", "state_id"))


def count_states(documents: DataFrame) -> DataFrame:
    """Per archived document, its ``forks`` and the ``new_states`` that no document fetched before it has."""
    references = _references(documents)
    first = (references.groupBy("state_id").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
             .groupBy(F.col("first.fetch_id").alias("fetch_id")).agg(F.count(F.lit(1)).alias("new_states")))
    forks = references.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("forks"))
    return (documents.select("fetch_id", "catalog_id", "snapshot_id").join(forks, "fetch_id", "left").join(first, "fetch_id", "left")
            .select("fetch_id", "catalog_id", "snapshot_id", F.coalesce("forks", F.lit(0)).cast("long").alias("forks"),
                    F.coalesce("new_states", F.lit(0)).cast("long").alias("new_states")))


def read_back(spark: SparkSession, path: str, chosen: DataFrame | None = None) -> DataFrame:
    """Archived documents as they were parsed (``fetch_id``, ``doc``): all, or those whose ``fetch_id`` is in ``chosen``."""
    documents = archived(spark, path)
    if chosen is not None:
        documents = documents.join(chosen.select("fetch_id"), "fetch_id", "left_semi")
    states = spark.read.schema(_STATES).parquet(f"{path}/states")
    lists = (_references(documents).join(states, "state_id").groupBy("fetch_id", "plugin_pos")
             .agg(F.array_sort(F.collect_list(F.struct("fork_pos", "state"))).alias("forks"))
             .groupBy("fetch_id").agg(F.map_from_entries(F.collect_list(F.struct("plugin_pos", "forks"))).alias("lists")))
    forks = lambda plugin, place: F.when(F.size(plugin["Forks"]) > 0, F.transform(F.col("lists")[place], lambda fork: fork["state"])).when(
        plugin["Forks"].isNotNull(), F.array().cast(T.ArrayType(schemas.DOC_FORK)))
    plugins = F.transform("plugins", lambda plugin, place: F.when(plugin.isNotNull(), F.struct(
        plugin["Name"].alias("Name"), plugin["OriginalAuthor"].alias("OriginalAuthor"), forks(plugin, place).alias("Forks"),
        plugin["Description"].alias("Description"), plugin["EndorsedAuthor"].alias("EndorsedAuthor"))))
    doc = F.struct(plugins.alias("PluginDescriptions"), F.col("updated").alias("Updated"), F.col("model_version").alias("ModelVersion"))
    return documents.join(lists, "fetch_id", "left").select("fetch_id", doc.alias("doc"))
