"""Dense row numbering inside groups that may be very large.

A window ``row_number().over(partitionBy(g).orderBy(o))`` sorts each group
in one task, so a group holding a third of the rows becomes one straggler.
:func:`number_within` instead range-partitions on ``(g, o)`` so every task
gets an even slice of the global order, counts rows per (group, slice),
turns the counts into offsets with a window over the small count table, and
adds each row's position inside its slice.

Two reliable checkpoints make this safe and cheap.  The input is stored
first: range partitioning samples its input in a separate job, so without it
an expensive input (a whole diff) would be computed twice.  The laid-out rows
are stored too, because both the counts and the final join must see the same
slices; a second range exchange would draw a different sample (Spark seeds
it with the RDD id) and so different slice bounds, and stored positions
cannot move when a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.session import checkpoint_root

_SLICE = "__slice"
_ROW = "__row"


def number_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  name: str = "rank", slices: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... per group in the given order.

    ``order`` must be a total order inside each group (end it with a unique
    key), otherwise the numbering of ties is arbitrary.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    stored = df.checkpoint(eager=True)
    laid_out = (stored.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn(_SLICE, F.spark_partition_id())
                .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                .checkpoint(eager=True))
    group_keys = [f"__g{i}" for i in range(len(group_cols))]
    counts = (laid_out.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, group_keys)],
                               F.col(_SLICE).alias("__s"))
              .agg(F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias("__first")))
    before = Window.partitionBy(*group_keys).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    cond = [F.col(_SLICE) == F.col("__s")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, group_keys)]
    joined = laid_out.join(offsets, cond, "inner")
    rank = (F.col("__offset") + F.col(_ROW) - F.col("__first")).alias(name)
    return joined.select(*df.columns, rank)
