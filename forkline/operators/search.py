"""Text search over catalogs from a stored index.

The index maps short character sequences to the plugins in whose texts they are.
A search looks up its own sequences, which leaves few plugins, and then looks for
the whole search in their texts.  Case is ignored, and every character stands for
itself.

The index is partitioned by catalog.  When a newer snapshot lands, only that
catalog is indexed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from forkline.operators.snapshots import latest_snapshots, restrict_to
from forkline.session import materialize
from forkline.sources.writers import write_partitioned

#: Length of the indexed sequences.  Shorter searches look at all texts.
GRAM = 3
#: Length of the texts whose sequences one task collects, so that its memory doesn't grow with the catalogs.
TASK_CHARACTERS = 2_000_000
FORKS_TOGETHER = 100

_INDEXED = "catalog_id string, snapshot_id string"
_TEXTS = "snapshot_id string, plugin_pos int, name string, fork_pos int, text string, catalog_id string"
_GRAMS = "gram string, snapshot_id string, plugin_pos int, catalog_id string"


def searchable_texts(plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """Every text of every plugin in lower case; ``fork_pos`` is null for the plugin's own."""
    key = ["catalog_id", "snapshot_id", "plugin_pos"]
    own = plugins.select(*key, "name", F.lit(None).cast("int").alias("fork_pos"), F.array("name", "original_author", "description").alias("texts"))
    releases = F.flatten(F.transform("releases", lambda r: F.concat(
        F.array(r["title"], r["description"]), F.coalesce(r["files"], F.array().cast("array<string>")))))
    of_forks = forks.select(*key, "fork_pos", F.concat(F.array("author", "name", "commit.message"), releases).alias("texts"))
    named = of_forks.join(plugins.select("snapshot_id", "plugin_pos", "name"), ["snapshot_id", "plugin_pos"])
    # Each row drops its own repeats: to find them among all rows, a task would hold all texts that it reads.
    texts = F.array_distinct(F.transform("texts", lambda text: F.lower(text)))
    return own.unionByName(named).select(*key, "fork_pos", F.explode(texts).alias("text"), "name").where("text <> ''")


def _grams(text: Column) -> Column:
    """The distinct sequences of ``GRAM`` characters in a text; none if it is shorter."""
    places = F.when(F.length(text) >= GRAM, F.sequence(F.lit(1), F.length(text) - GRAM + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda place: F.substring(text, place, F.lit(GRAM))))


def plugin_grams(texts: DataFrame, tasks: int) -> DataFrame:
    """The distinct sequences in the texts of each plugin, found by ``tasks`` tasks.

    Repeats are dropped among some forks of a plugin first, then among all, so
    that a plugin with very many forks is spread over tasks.
    """
    key = ["catalog_id", "snapshot_id", "plugin_pos"]
    some = texts.select(*key, F.floor(F.coalesce("fork_pos", F.lit(0)) / FORKS_TOGETHER).alias("some"), "text")
    found = some.repartition(tasks, *key, "some").select(*key, "some", F.explode(_grams(F.col("text"))).alias("gram")).distinct()
    return found.select(*key, "gram").repartition(tasks, *key, "gram").distinct()


def update_index(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame, path: str) -> DataFrame:
    """Index each catalog's newest snapshot that the index at ``path`` lacks; returns these snapshots."""
    spark = snapshots.sparkSession
    latest = latest_snapshots(snapshots).select("catalog_id", "snapshot_id")
    try:
        latest = latest.join(spark.read.schema(_INDEXED).parquet(f"{path}/indexed"), ["catalog_id", "snapshot_id"], "left_anti")
    except AnalysisException:
        pass  # nothing is indexed yet
    fresh = materialize(latest)
    keep = restrict_to(fresh)
    write_partitioned(searchable_texts(keep(plugins), keep(forks)), f"{path}/texts", "catalog_id", cluster=["plugin_pos", "fork_pos"])
    texts = restrict_to(fresh)(spark.read.schema(_TEXTS).parquet(f"{path}/texts"))
    tasks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // TASK_CHARACTERS
    # Rows lie in the order of sequences, so that a search skips most parts of each file.
    write_partitioned(plugin_grams(texts, tasks), f"{path}/grams", "catalog_id", cluster=["gram"], tasks=tasks)
    write_partitioned(fresh, f"{path}/indexed", "catalog_id")
    return fresh


def search(spark: SparkSession, path: str, searches: Sequence[str]) -> DataFrame:
    """Plugins with a text that contains a search, from the index at ``path``.

    One row per search and plugin: ``in_plugin`` tells whether one of the plugin's
    own texts matches, ``fork_positions`` which of its forks have a match.
    """
    indexed = spark.read.schema(_INDEXED).parquet(f"{path}/indexed")
    texts = restrict_to(indexed)(spark.read.schema(_TEXTS).parquet(f"{path}/texts"))
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").withColumn("sought", F.lower("search"))
    long = F.length("sought") >= GRAM
    # Every sequence of the search has to be there; plugins that have all are looked at in full.
    parts = asked.where(long).select("search", "sought", F.explode(_grams(F.col("sought"))).alias("gram"))
    parts = materialize(parts)
    grams = spark.read.schema(_GRAMS).parquet(f"{path}/grams").where(F.col("gram").isin([r.gram for r in parts.select("gram").distinct().collect()]))
    needed = parts.groupBy("search", "sought").agg(F.count(F.lit(1)).alias("needed"))
    found = (restrict_to(indexed)(grams).join(parts.select("search", "gram"), "gram").groupBy("search", "snapshot_id", "plugin_pos")
             .agg(F.count(F.lit(1)).alias("present")).join(needed, "search").where("present = needed").select("search", "sought", "snapshot_id", "plugin_pos"))
    hits = texts.join(found, ["snapshot_id", "plugin_pos"]).where(F.contains("text", "sought"))
    short = texts.join(F.broadcast(asked.where(~long)), F.contains("text", "sought"))
    columns = ["search", "catalog_id", "plugin_pos", "name", "fork_pos"]
    return (hits.select(*columns).unionByName(short.select(*columns)).groupBy("search", "catalog_id", "plugin_pos", "name")
            .agg(F.max(F.col("fork_pos").isNull()).alias("in_plugin"), F.array_sort(F.collect_set("fork_pos")).alias("fork_positions"))
            .select("search", "catalog_id", "plugin_pos", "name", "in_plugin", "fork_positions"))
