"""Reads and joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.session import materialize, prepare
from forkline.sources.tables import table_path

#: Characters that part words: space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Largest side, in estimated bytes, that a join sends to every executor.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table ``<folder>/<name>.parquet`` with the columns it has."""
    return prepare(spark).read.parquet(table_path(folder, name))


def join_by_size(rows: DataFrame, side: DataFrame, condition: Column, row_bytes: int | Column,
                 how: str = "left", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``rows`` with ``side`` and keep ``rows`` in place while ``side`` is small.

    ``side`` is stored and measured first.  Up to ``limit`` bytes (the sum of
    ``row_bytes``, a column if rows differ in size) it is broadcast, so that long texts in ``rows`` need
    no shuffle and a hot key no extra care.  Beyond that, both sides are
    shuffled and Spark's skew-join handling splits hot keys.
    """
    side = materialize(side)
    size = side.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return rows.join(F.broadcast(side) if size <= limit else side, condition, how)


def unit_hash(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends only on the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)
