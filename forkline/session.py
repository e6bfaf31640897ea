"""Session settings and shared storage for jobs that materialise data.

Jobs that cut lineage or keep streaming state write under the shared folder
the cluster names in ``spark.checkpoint.dir``.  A session without one is only
given a private folder when it runs in local mode; on a cluster the setting
must be provided, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "forkline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings the jobs rely on.

    Timestamps are compared and formatted in UTC, reruns overwrite only the
    partitions they write, and partitions are pruned by the result of a join's
    other side even if that side isn't broadcast.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh private folder is created
    and registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_dir(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="forkline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def _parent_of_context_dir(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; the shared
    # root is its parent.
    stripped = path.rstrip("/")
    return stripped.rsplit("/", 1)[0] if "/" in stripped else stripped


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "forkline", job, run_id or uuid.uuid4().hex)


def materialize(df):
    """Cut the lineage of a small control table (pairs, picks, counts) with a
    reliable checkpoint, so plans that use it several times read it once and
    a lost executor does not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_keys(df):
    """Store a table of keys as a file, so that Spark knows its real size.

    Spark guesses a checkpoint's size from the plan behind it, which after a
    few joins is far too large.  With the real size it only shuffles the other
    side of a join if the keys exceed its broadcast threshold.
    """
    path = job_folder(df.sparkSession, "keys")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
