"""Streaming snapshot comparison.

Snapshot headers arrive as a stream.  Per catalog, an arrival is accepted
when its model version is "1" and it is newer than every snapshot accepted
before it; late, repeated and wrong-version arrivals are set aside.  Each
accepted snapshot after the first is compared with the previously accepted
one using exactly the batch diff rules; the reported forks are stored, and
so are the digest messages of each compared snapshot.

State is the newest accepted header of each catalog.  A snapshot's forks are
not state: they are read from the forks table when the snapshot is compared,
because a fork's absence matters and a snapshot is only meaningful as a whole.
Each batch reads only what the one before it left and overwrites its own
partitions.  So its work doesn't grow with the number of batches, and a batch
replayed after a failure produces the same rows once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from forkline import schemas
from forkline.operators import diff as D
from forkline.operators import digest as G
from forkline.operators.snapshots import EXPECTED_MODEL_VERSION
from forkline.plans import AS_OF, MAX_AGE
from forkline.session import job_folder, materialize
from forkline.sources import writers as W
from forkline.sources.tables import Tables
from forkline.streaming.source import arrival_order, header_stream, run_batches, state_before, write_batch


def accept_arrivals(arrivals: DataFrame, prior_accepted: DataFrame | None) -> DataFrame:
    """Mark each arrival ``accepted`` or give its ``set_aside`` reason.

    An arrival is accepted when its version is "1" and its ``updated`` is
    greater than that of every earlier accepted snapshot of its catalog.
    Because a version-"1" arrival that is not accepted never raised that
    maximum, it equals the maximum over all earlier version-"1" arrivals,
    which a running window computes without iteration.
    """
    is_v1 = F.col("model_version") == EXPECTED_MODEL_VERSION
    order = Window.partitionBy("catalog_id").orderBy(*arrival_order()).rowsBetween(Window.unboundedPreceding, -1)
    a = arrivals.withColumn("__prev_max", F.max(F.when(is_v1, F.col("updated"))).over(order))
    if prior_accepted is not None:
        prior_max = prior_accepted.groupBy("catalog_id").agg(F.max("updated").alias("__prior_max"))
        a = a.join(prior_max, "catalog_id", "left")
    else:
        a = a.withColumn("__prior_max", F.lit(None).cast("timestamp"))
    bar = F.greatest(F.col("__prev_max"), F.col("__prior_max"))
    accepted = F.coalesce(is_v1, F.lit(False)) & (bar.isNull() | (F.col("updated") > bar))
    reason = F.when(~F.coalesce(is_v1, F.lit(False)), F.lit("version")).otherwise(F.lit("late or repeated"))
    return (a.withColumn("accepted", accepted)
            .withColumn("set_aside", F.when(~F.col("accepted"), reason))
            .drop("__prev_max", "__prior_max"))


def accepted_pairs(batch_accepted: DataFrame, prior_accepted: DataFrame | None) -> DataFrame:
    """Each accepted snapshot of the batch with the previously accepted one of
    its catalog (from this batch or an earlier one); seeds have no pair."""
    cols = ["catalog_id", "snapshot_id", "updated"]
    current = batch_accepted.select(*cols, F.lit(True).alias("in_batch"))
    if prior_accepted is not None:
        current = current.unionByName(prior_accepted.select(*cols, F.lit(False).alias("in_batch")))
    w = Window.partitionBy("catalog_id").orderBy("updated")
    return (current.withColumn("old_snapshot_id", F.lag("snapshot_id").over(w))
            .where(F.col("in_batch") & F.col("old_snapshot_id").isNotNull())
            .select("catalog_id", "snapshot_id", "old_snapshot_id", F.lit(True).alias("passes")))


def last_accepted(accepted: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Each catalog's newest accepted snapshot so far."""
    headers = accepted.select("catalog_id", "snapshot_id", "updated")
    if prior is not None:
        headers = headers.unionByName(prior.select(*headers.columns))
    newest = F.max_by(F.struct("snapshot_id", "updated"), F.col("updated")).alias("s")
    return headers.groupBy("catalog_id").agg(newest).select("catalog_id", "s.*")


def process_batch(batch: DataFrame, batch_id: int, forks: DataFrame, out: str, now: dt.datetime,
                  max_age: dt.timedelta, plugins: DataFrame | None = None, header: str = G.DEFAULT_HEADER,
                  footer: str = G.DEFAULT_FOOTER) -> None:
    spark = batch.sparkSession
    prior = state_before(spark, f"{out}/last_accepted", batch_id)
    marked = accept_arrivals(batch, prior).checkpoint(eager=True)
    accepted = marked.where("accepted").select("catalog_id", "snapshot_id", "updated", "model_version")
    pairs = D.accept_pairs(accepted_pairs(accepted, prior), forks)
    reported = materialize(D.diff_pairs(pairs, forks, now, max_age))
    write_batch(D.as_diff_rows(reported), f"{out}/changes", batch_id)
    if plugins is not None:
        # The digest of each compared snapshot goes to the outbox, one
        # partition per snapshot, so a replayed batch rewrites its own.
        ordered = G.order_digest(G.attach_plugin(reported, plugins))
        W.write_outbox(G.digest_messages(G.change_digest(ordered), header, footer), f"{out}/outbox")
    write_batch(marked.where(~F.col("accepted")).select("catalog_id", "snapshot_id", "updated", "model_version",
                                                       "set_aside"), f"{out}/set_aside", batch_id)
    write_batch(accepted, f"{out}/accepted", batch_id)
    write_batch(last_accepted(accepted, prior), f"{out}/last_accepted", batch_id)


def start(spark: SparkSession, source: str, forks: DataFrame, out: str, checkpoint: str,
          now: dt.datetime = AS_OF, max_age: dt.timedelta = MAX_AGE, file_glob: str = "snapshots.parquet",
          available_now: bool = True, max_files_per_trigger: int | None = None,
          plugins: DataFrame | None = None):
    """Start the stream; returns the running query.  With ``plugins`` the
    digest messages of every compared snapshot are stored under ``out/outbox``."""
    stream = header_stream(spark, source, file_glob, max_files_per_trigger)
    return run_batches(stream, lambda df, b: process_batch(df, b, forks, out, now, max_age, plugins), checkpoint, available_now)


def read_outbox(spark: SparkSession, out: str) -> DataFrame:
    """Digest messages stored by the stream, keyed by (snapshot_id, batch_no)."""
    return W.read_partitioned(spark, f"{out}/outbox", schemas.OUTBOX)


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """All reported rows stored by the stream."""
    try:
        return spark.read.parquet(f"{out}/changes").select(*D.DIFF_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], D.DIFF_SCHEMA)


def stream_changes(spark: SparkSession, root: str, out: str | None = None, now: dt.datetime = AS_OF,
                   max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Run the stream over the landed snapshot headers until caught up and
    return everything it reported."""
    folder = out or job_folder(spark, "stream_changes")
    t = Tables(spark, root)
    q = start(spark, root, t.forks, folder, f"{folder}/_checkpoint", now, max_age, plugins=t.plugins)
    q.awaitTermination()
    return read_changes(spark, folder)
