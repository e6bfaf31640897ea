"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Rows become leaves: digests of their columns.  Each tree (one per source, say)
joins runs of neighbouring nodes into the digest of their digests until one is
left, its subroot.  The subroots are joined in the same way into the root.  Who
knows the root can check a single row with its proof, the siblings on its way up.

Proofs grow by pointer jumping.  Every node first knows its parent and its own
siblings.  Then all nodes are joined with the one that they point to, take over
its pointer and put its siblings behind their own.  Each round doubles the
distance, so after as many rounds as the logarithm of the height every leaf has
its whole way to the root.

Defined cases: null columns count as a sign of their own, unlike any value.
Leaves of a tree are sorted by key, then digest; null keys and the null tree come
first.  Repeated rows are leaves of their own.  A lone leaf is its tree's subroot,
and a lone subroot the root, with nothing to prove.  An empty table gives no rows.
Other columns of the leaves are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.tables import join_by_size
from forkline.operators.ranking import number_within
from forkline.session import materialize

RUN = 3


def digest(*values: Column) -> Column:
    """The SHA-256 digest of several values; the length before each keeps them apart."""
    texts = [value.cast("string") for value in values]
    return _sha(F.concat(*[F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                           for text in texts]))


def _sha(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_text(digests: Column) -> Column:
    """One digest, or several put together, in lower-case hexadecimal digits."""
    return F.lower(F.hex(digests))


def _together(digests: Column) -> Column:
    return F.aggregate(digests, F.unhex(F.lit("")), lambda all, one: F.concat(all, one))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: _sha(as_text(F.concat(step["before"], node, step["after"]))))


def siblings(proof: Column) -> Column:
    """All digests of a ``proof`` put together, from the leaf up and from left to right."""
    return F.aggregate(proof, F.unhex(F.lit("")), lambda all, step: F.concat(all, step["before"], step["after"]))


def _node(level: int, place: Column) -> Column:
    """A node's id: its tree's name, how far above the leaves it is, and its place there."""
    return F.struct(F.col("tree"), F.lit(level).alias("level"), place.alias("place"))


def _grow(nodes: DataFrame, run: int, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Join runs of ``nodes`` until each tree has one left.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes left in the tree),
    ``digest``, ``id`` and ``row``.  Returns each node's way to its parent (``id``,
    ``row``, ``next``, ``step``), a table per level, and the trees' tops.
    """
    ways, tops = [], []
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not nodes.isEmpty():
        tops.append(nodes.filter("size = 1").select("tree", "id", "row", "digest"))
        level += 1
        # Each level has a fraction of the nodes below and needs as few partitions.
        partitions = max(partitions // run, 1)
        by_place = lambda one, other: (one["place"] - other["place"]).cast("int")
        runs = materialize(nodes.filter("size > 1").groupBy("tree", "size", F.expr(f"place div {run}").alias("parent"))
                           .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "id", "row")), by_place).alias("run"))
                           .coalesce(partitions).withColumn("next", _node(level, F.col("parent"))))
        digests = F.transform("run", lambda node: node["digest"])
        steps = F.transform("run", lambda node, i: F.struct(
            node["id"].alias("id"), node["row"].alias("row"),
            F.struct(_together(F.slice(digests, F.lit(1), i)).alias("before"),
                     _together(F.slice(digests, i + 2, F.size(digests))).alias("after")).alias("step")))
        ways.append(runs.select("next", F.explode(steps).alias("node")).select("node.id", "node.row", "next", "node.step"))
        nodes = runs.select("tree", F.col("parent").alias("place"), F.expr(f"(size + {run - 1}) div {run}").alias("size"),
                            _sha(as_text(_together(digests))).alias("digest"), F.col("next").alias("id"),
                            F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))
    return ways, materialize(reduce(DataFrame.union, tops)) if tops else nodes.select("tree", "id", "row", "digest")


def _sized(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``size`` of their tree."""
    sizes = nodes.groupBy(F.col("tree").alias("whole")).agg(F.count("*").alias("size"))
    return materialize(join_by_size(nodes, sizes, F.struct("tree") == F.struct("whole"), row_bytes=60, how="inner").drop("whole"))


def _jump(ways: DataFrame, levels: int) -> DataFrame:
    """Every leaf's way to the root, from the ways of all nodes to their parents."""
    distance = 1
    while distance < levels:
        ahead = (ways.filter(F.col("id.level") >= distance)
                 .select(F.col("id").alias("at"), F.col("next").alias("beyond"), F.col("proof").alias("more")))
        joined = join_by_size(ways, ahead, F.col("next") == F.col("at"), row_bytes=150 + 110 * F.size("more"))
        proof = F.when(F.col("at").isNull(), F.col("proof")).otherwise(F.concat("proof", "more"))
        distance *= 2
        # From now on only leaves and nodes at least this far above one are on anyone's way.
        ways = materialize(joined.select("id", "row", F.coalesce("beyond", "next").alias("next"), proof.alias("proof"))
                           .filter((F.col("id.level") == 0) | (F.col("id.level") >= distance)))
    return ways.filter("id.level = 0")


def prove(leaves: DataFrame, tree: str, key: str, leaf: str = "leaf", run: int = RUN) -> DataFrame:
    """``leaves`` with their tree's ``subroot``, the ``root`` and a ``proof``.

    Column ``leaf`` has the digest of each row.  Rows that are equal in column
    ``tree`` form a tree, in the order of ``key``.  A proof lists for each level the
    siblings ``before`` and ``after``, put together; :func:`fold` follows it.
    """
    name = lambda value: F.struct(value.cast(leaves.schema[tree].dataType).alias("name")).alias("tree")
    rows = leaves.select(name(F.col(tree)), F.struct("*").alias("row"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    rows = number_within(rows, ["tree"], [F.col("key").asc_nulls_first(), F.col("digest").asc()], "place")
    below, subroots = _grow(_sized(rows.select("tree", "place", "digest", "row", _node(0, F.col("place")).alias("id"))), run, 0)
    top = number_within(subroots, [], [F.col("tree").asc_nulls_first()], "place")
    above, root = _grow(_sized(top.withColumn("tree", name(F.lit(None)))), run, len(below))
    ways = [way.select("id", "row", "next", F.array("step").alias("proof")) for way in below + above]
    # A single leaf is the root itself.
    alone = root.filter("id.level = 0").select("id", "row", F.col("id").alias("next"), F.array().alias("proof"))
    if ways:
        found = _jump(materialize(reduce(DataFrame.union, ways)), len(ways))
        alone = found.unionByName(alone.withColumn("proof", F.col("proof").cast(found.schema["proof"].dataType)))
    ends = subroots.select(F.col("tree").alias("whole"), F.col("digest").alias("subroot"))
    proven = join_by_size(alone, ends, F.struct("id.tree") == F.struct("whole"), row_bytes=100, how="inner")
    root = root.first()
    return proven.select("row.*", "subroot", F.lit(bytes(root.digest) if root else None).cast("binary").alias("root"), "proof")
