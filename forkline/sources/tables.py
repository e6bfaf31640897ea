"""Landed Parquet tables.

Each table is one Parquet dataset named ``<root>/<table>.parquet``.  Reads
use the fixed schemas from :mod:`forkline.schemas`, so column pruning and
filter pushdown reach the scan and a drifting file fails loudly instead of
being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline import schemas
from forkline.session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name with its fixed schema."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables under one folder: ``Tables(spark, root).forks``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
