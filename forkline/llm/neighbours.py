"""Approximate nearest neighbours with learned partitions.

On a bounded sample, each vector is linked to its nearest ones.  The graph is
cut in half again and again where few links cross, which gives partitions of
equal size.  A small classifier learns to tell a vector's partition and then
assigns every row to the most probable one and sends every query to several.
How many is measured on the sample, for a share of true neighbours that should
be found.  Inside a partition queries and rows meet in blocks of bounded size,
and the best of each query are merged.

Nearness is the inner product in double precision.

Defined cases: null and zero vectors, and vectors that hold a null or a number
that isn't finite, take no part; nor do vectors whose length is not the most
common one.  Ties go to the smaller id.  Equal vectors are ranked by id like
any others.  A row isn't its own neighbour.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.tables import unit_hash

SAMPLE_ROWS = 4000
PARTITION_ROWS = 250
LINKS = 10
RECALL = 0.97
BLOCK_ROWS = 10_000


@dataclass
class Router:
    """Weights of the classifier and how many partitions a query visits."""

    weights: np.ndarray
    visits: int

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-(_scaled(vectors) @ self.weights), axis=1, kind="stable")


def _scaled(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack((unit, np.ones(len(unit))))


def nearest(vectors: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest inner products per place in ``queries``, without the query itself."""
    products = vectors[queries] @ vectors.T
    products[np.arange(len(queries)), queries] = -np.inf
    return np.argpartition(-products, min(count, len(vectors) - 1), axis=1)[:, :count]


def cut_graph(links: np.ndarray, members: np.ndarray, parts: int, random: np.random.Generator) -> list[np.ndarray]:
    """``members`` in ``parts`` groups of equal size with few links between them.

    Values spread along links until they change slowly over the graph; the
    median then separates two halves.
    """
    if parts == 1:
        return [members]
    place = np.full(len(links), -1)
    place[members] = np.arange(len(members))
    near = place[links[members]]
    inside = near >= 0
    values = random.standard_normal(len(members))
    for _ in range(60):
        spread = values.copy()
        spread += (values[near] * inside).sum(axis=1)
        np.add.at(spread, near[inside], np.repeat(values, inside.sum(axis=1)))
        degree = 1 + inside.sum(axis=1) + np.bincount(near[inside], minlength=len(members))
        values = spread / degree
        values -= np.average(values, weights=degree)
        values /= max(np.abs(values).max(), 1e-12)
    order = np.argsort(values, kind="stable")
    left = parts // 2
    middle = len(members) * left // parts
    return (cut_graph(links, members[np.sort(order[:middle])], left, random)
            + cut_graph(links, members[np.sort(order[middle:])], parts - left, random))


def fit(sample: np.ndarray, neighbours: int, recall: float = RECALL, seed: int = 9) -> Router:
    """Partition the sample's neighbour graph and learn to predict partitions."""
    random = np.random.default_rng(seed)
    parts = max(1, len(sample) // PARTITION_ROWS)
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    links = nearest(sample, np.arange(len(sample)), LINKS)
    truth = np.zeros((len(sample), parts))
    for number, members in enumerate(cut_graph(links, np.arange(len(sample)), parts, random)):
        truth[members, number] = 1
    inputs, weights = _scaled(sample), np.zeros((sample.shape[1] + 1, parts))
    for step in range(300):
        logits = inputs @ weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        weights -= 20 / (1 + step / 100) * inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - truth) / len(sample)
    router = Router(weights, parts)
    asked = np.arange(0, len(sample), 5)
    ranked = router.rank(sample)
    visited = ranked[asked].argsort(axis=1)
    needed = np.take_along_axis(visited, ranked[nearest(sample, asked, neighbours), 0], axis=1)
    return Router(weights, int(np.quantile(needed, recall, method="higher")) + 1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can take part, as doubles."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(values.isNotNull() & finite & F.exists(values, lambda x: x != 0))
    common = kept.groupBy(F.size(values).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size(values) == (common["n"] if common else 0))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def search(vectors: DataFrame, is_query: Column, neighbours: int = 20, id_column: str = "vec_id",
           vector: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The nearest rows of every row that ``is_query`` chooses: ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    rows = usable(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked")), "vector")
    count = rows.count()
    sampled = rows.filter(unit_hash(F.lit(13), F.col("id")) < sample_rows / max(count, 1)).select("vector").toPandas()["vector"]
    router = fit(np.array(sampled.tolist(), np.float64).reshape(len(sampled), -1), neighbours) if len(sampled) else Router(np.zeros((1, 1)), 1)

    def assign(visits: int):
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    found = router.rank(_matrix(batch.column(1), len(batch)))[:, :visits] if router.weights.shape[1] > 1 else np.zeros((len(batch), 1), np.int64)
                    again = np.repeat(np.arange(len(batch)), found.shape[1])
                    taken = batch.take(pa.array(again))
                    yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), taken.column(0), taken.column(1)], ["part", "id", "vector"])

        return assigned

    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"part long, id long, vector {kind}"
    stored = rows.select("id", "vector").mapInArrow(assign(1), schema)
    queries = rows.filter("asked").select("id", "vector").mapInArrow(assign(router.visits), schema)
    # One row per partition: blocks of rows and of queries, so that neither a large partition nor many queries meet in one task.
    blocks = {r["part"]: r["count"] // BLOCK_ROWS + 1 for r in stored.groupBy("part").count().collect()}
    asked = {r["part"]: r["count"] // BLOCK_ROWS + 1 for r in queries.groupBy("part").count().collect()}

    def number(sizes: dict[int, int]) -> Column:
        known = F.create_map(*[F.lit(v) for pair in sizes.items() for v in pair]) if sizes else F.expr("map(0L, 1)")
        return F.coalesce(known[F.col("part")], F.lit(1))

    own = lambda sizes: F.pmod(F.xxhash64("id"), number(sizes)).cast("int")
    every = lambda sizes: F.explode(F.sequence(F.lit(0), (number(sizes) - 1).cast("int")))
    stored = stored.select("*", own(blocks).alias("block")).select("*", every(asked).alias("turn"))
    queries = queries.select("*", own(asked).alias("turn")).select("*", every(blocks).alias("block"))

    def best(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(wanted):
            ids, matrix = held["id"].to_numpy(), _matrix(held["vector"], len(held))
            askers, asked_for = wanted["id"].to_numpy(), _matrix(wanted["vector"], len(wanted))
            for start in range(0, len(askers), 256):
                products = asked_for[start:start + 256] @ matrix.T
                for asker, query, row in zip(askers[start:], asked_for[start:], products):
                    row[ids == asker] = -np.inf
                    least = np.partition(row, -neighbours)[-neighbours] if len(row) > neighbours else -np.inf
                    near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if np.isfinite(least) else np.flatnonzero(row > -np.inf)
                    scores = (matrix[near] * query).sum(axis=1)
                    order = np.lexsort((ids[near], -scores))[:neighbours]
                    found.append((np.full(len(order), asker), ids[near][order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    keys = ("part", "block", "turn")
    merged = stored.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.select("query_id", place.alias("rank"), "vec_id", "score").filter(F.col("rank") <= neighbours)
