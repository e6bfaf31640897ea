"""Keyed joins with uniqueness guarantees.

:func:`outer_join_unique` merges two keyed sides into one row per key and
fails when a key repeats on either side, instead of multiplying rows.  The
check is a count over a window partitioned by the join keys, which needs the
same hash partitioning as the join itself, so Spark plans no extra shuffle
for it.  The failure is raised by ``assert_true`` inside a filter, in the
task that meets the repeated key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_keys(keys: Sequence[str]) -> list[str]:
    return [f"__k{i}" for i in range(len(keys))] + [f"__n{i}" for i in range(len(keys))]


def _side(df: DataFrame, keys: Sequence[str], side: str, flag: str) -> DataFrame:
    """Key columns normalised for a null-safe equality join (value as text,
    null flag), the original keys under side names, the flag and the rest;
    rows whose key repeats fail the task that reads them."""
    others = [c for c in df.columns if c not in keys]
    d = df.select(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__k{i}") for i, k in enumerate(keys)],
                  *[F.col(k).isNull().alias(f"__n{i}") for i, k in enumerate(keys)],
                  *[F.col(k).alias(f"__{side}_{k}") for k in keys], F.lit(True).alias(flag), *others)
    copies = F.count(F.lit(1)).over(Window.partitionBy(*_join_keys(keys)))
    message = f"outer_join_unique: a key repeats on the {side} side ({', '.join(keys)})"
    check = F.assert_true(F.col("__copies") == 1, F.lit(message))
    return d.withColumn("__copies", copies).where(check.isNull()).drop("__copies")


def outer_join_unique(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      left_flag: str = "in_left", right_flag: str = "in_right") -> DataFrame:
    """Full outer join on ``keys`` (null parts match each other) with one row
    per key.  The key columns come first, then ``left_flag`` and
    ``right_flag`` telling which sides hold the key, then the other columns
    of each side (names must not clash).  A key repeated on either side
    fails the job.
    """
    left_cols = [c for c in left.columns if c not in keys]
    right_cols = [c for c in right.columns if c not in keys]
    clash = set(left_cols) & set(right_cols)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    joined = _side(left, keys, "left", left_flag).join(_side(right, keys, "right", right_flag),
                                                       _join_keys(keys), "full_outer")
    merged_keys = [F.when(F.col(left_flag).isNotNull(), F.col(f"__left_{k}")).otherwise(F.col(f"__right_{k}"))
                   .alias(k) for k in keys]
    return joined.select(*merged_keys,
                         F.coalesce(F.col(left_flag), F.lit(False)).alias(left_flag),
                         F.coalesce(F.col(right_flag), F.lit(False)).alias(right_flag),
                         *left_cols, *right_cols)
