"""Connected components of a graph of links that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.session import materialize


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (``a``, ``b``) with the least node among ``a`` and its neighbours as ``least``.

    The least nodes are joined on a wrapped key: a plain one would reuse their
    grouping, and then Spark couldn't split the links of a hub over tasks.
    """
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
    least = least.select(F.struct("a").alias("node"), "least")
    return edges.join(least, F.struct("a") == F.col("node")).select("a", "b", "least")


def _links(one: Column, other: Column) -> Column:
    return F.struct(one.alias("a"), other.alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """Every linked node with the least node of its component: ``node``, ``component``.

    ``edges`` has two columns of numbers.  Two steps alternate: each node links
    its larger neighbours to the least one, then its smaller neighbours.  Links
    stay about as many as they were, and after a number of rounds that grows
    with the logarithm of the nodes, each component is a star around its least
    node.  Every round is stored in the shared checkpoint folder.
    """
    first, second = edges.columns
    current = materialize(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                          .filter("a > b").distinct())
    before = None
    while (state := current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                                F.sum(F.hash("b", "a").cast("decimal(20,0)") * 31)).first()) != before:
        before = state
        both = current.select(F.explode(F.array(_links(F.col("a"), F.col("b")), _links(F.col("b"), F.col("a")))).alias("e")).select("e.*")
        upward = (_with_least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        downward = _with_least_neighbour(upward).select(
            F.explode(F.array(_links(F.col("a"), F.col("least")), _links(F.col("b"), F.col("least")))).alias("e")).select("e.*")
        current = materialize(downward.filter("a > b").distinct())
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
