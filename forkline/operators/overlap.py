"""Which catalogs list the same repositories.

Pairs aren't made repository by repository: one that every catalog lists would
give all pairs of catalogs again and again.  Catalogs are numbered and dealt into
blocks.  Each repository becomes one row per block with the catalogs there that
list it.  Repositories with the same catalogs, as in copied lists, are counted
together, and only then are pairs made, block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.ranking import number_within

BLOCK_CATALOGS = 256


def listed_repositories(manifest_repos: DataFrame, mirror_repos: DataFrame) -> DataFrame:
    """Each repository that a catalog lists, once: ``catalog_id``, ``owner``, ``name`` in lower case."""
    both = manifest_repos.select("catalog_id", F.coalesce("location", "author").alias("owner"), "name").unionByName(
        mirror_repos.select("catalog_id", "owner", "name"))
    return both.select("catalog_id", F.lower("owner").alias("owner"), F.lower("name").alias("name")).where("owner <> '' and name <> ''").distinct()


def catalog_overlap(listed: DataFrame, block: int = BLOCK_CATALOGS) -> DataFrame:
    """Every two catalogs that list a repository in common, with how many they
    share and how many each lists.  ``listed`` has no row twice."""
    sizes = number_within(listed.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("repos")), [], [F.col("catalog_id").asc()], "number")
    placed = listed.join(sizes.select("catalog_id", "number"), "catalog_id")
    blocks = (placed.groupBy("owner", "name", F.expr(f"number div {block}").alias("block"))
              .agg(F.array_sort(F.collect_list("number")).alias("catalogs")))
    other = blocks.select("owner", "name", F.col("block").alias("other_block"), F.col("catalogs").alias("others"))
    together = (blocks.join(other, ["owner", "name"])
                .where("block < other_block or (block = other_block and size(catalogs) > 1)")
                .groupBy("catalogs", "others").agg(F.count(F.lit(1)).alias("times")))
    pairs = (together.select("times", "others", F.explode("catalogs").alias("a")).select("times", "a", F.explode("others").alias("b"))
             .where("a < b").groupBy("a", "b").agg(F.sum("times").alias("shared")))
    side = lambda n: sizes.select(F.col("number").alias(n), F.col("catalog_id").alias(f"catalog_{n}"), F.col("repos").alias(f"repos_{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("catalog_a", "catalog_b", "shared", "repos_a", "repos_b")
