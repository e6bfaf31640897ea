"""Snapshot document jobs: validation, parsing, export, and the end-to-end
update job that turns documents into stored chat messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline import schemas
from forkline.operators import archive as A
from forkline.operators import diff as D
from forkline.operators import digest as G
from forkline.operators.snapshots import gate_named_pairs, latest_pairs, pairs_apart
from forkline.plans import AS_OF, MAX_AGE
from forkline.session import job_folder, materialize, store_keys
from forkline.sources import documents as S
from forkline.sources import writers as W
from forkline.sources.tables import Tables


def validate_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every document; those that can't be used are set aside whole, with their status, under ``out``."""
    docs = Tables(spark, root).snapshot_docs
    _, bad = S.quarantine(docs)
    bad.drop("plugin_count").write.mode("overwrite").parquet(out or job_folder(spark, "quarantine"))
    return S.validate_snapshots(docs)


def validate_source_urls(spark: SparkSession, root: str) -> DataFrame:
    return S.validate_source_urls(Tables(spark, root).snapshot_docs)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return S.read_snapshots(Tables(spark, root).snapshot_docs)


def write_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export every snapshot as one interchange document (text files under
    ``out/documents``), store the snapshot tables partitioned by snapshot_id
    under ``out``, and return the documents with their counts."""
    t = Tables(spark, root)
    folder = out or job_folder(spark, "export")
    documents = W.snapshot_documents(t.snapshots, t.plugins, t.forks)
    W.write_partitioned(documents, f"{folder}/document_table")
    stored = spark.read.parquet(f"{folder}/document_table")
    W.write_documents(stored, f"{folder}/documents")
    W.write_snapshot_tables(t.snapshots.dropDuplicates(["snapshot_id"]), t.plugins, t.forks, folder)
    return stored.select("snapshot_id", "document", "plugin_count", "fork_count")


def post_updates(spark: SparkSession, root: str, out: str | None = None, now: dt.datetime = AS_OF,
                 max_age: dt.timedelta = MAX_AGE, header: str = G.DEFAULT_HEADER,
                 footer: str = G.DEFAULT_FOOTER) -> DataFrame:
    """Whole update job.

    Raw documents are validated (bad ones are set aside under
    ``out/quarantine``) and parsed into snapshot rows, which join the landed
    snapshot tables.  For each catalog the newest snapshot is compared with
    the one before it, the changes become ordered cards and message payloads,
    and the payloads are stored in send order under ``out/outbox``.
    Returns the stored outbox rows.
    """
    t = Tables(spark, root)
    folder = out or job_folder(spark, "post_updates")
    docs = t.snapshot_docs.select("path", "body")
    good, bad = S.quarantine(docs)
    bad.select("path", "status").write.mode("overwrite").parquet(f"{folder}/quarantine")
    h, p, f = S.parse_snapshots(good)
    snapshots = t.snapshots.unionByName(h)
    plugins = t.plugins.unionByName(p)
    forks = t.forks.unionByName(f)
    pairs = D.accept_pairs(latest_pairs(snapshots), forks)
    reported = D.diff_pairs(pairs, forks, now, max_age)
    ordered = G.order_digest(G.attach_plugin(reported, plugins))
    messages = G.digest_messages(G.change_digest(ordered), header, footer)
    W.write_outbox(messages, f"{folder}/outbox", latest_pairs(snapshots))
    return W.read_outbox(spark, f"{folder}/outbox")


def compare_snapshots(spark: SparkSession, root: str, pairs: Sequence[tuple[str, str]] | None = None,
                      out: str | None = None, now: dt.datetime = AS_OF, max_age: dt.timedelta = MAX_AGE,
                      header: str = G.DEFAULT_HEADER, footer: str = G.DEFAULT_FOOTER) -> DataFrame:
    """Compare snapshot documents that the user names, whatever came in between.

    ``pairs`` lists (new, old) snapshot ids; by default each catalog's newest
    document is compared with the second one before it.  Returns the reported
    forks.  Pairs that can't be compared are listed with the reason under
    ``out/rejected``.  Messages are stored under ``out/outbox``, with
    ``<new>..<old>`` as their snapshot id.
    """
    folder = out or job_folder(spark, "compare_snapshots")
    fetches = S.usable_fetches(Tables(spark, root).catalog_docs)
    snapshots = materialize(S.snapshot_tables(S.newest_documents(fetches))[0])
    chosen = (pairs_apart(snapshots, 2) if pairs is None
              else spark.createDataFrame(list(pairs), "snapshot_id string, old_snapshot_id string"))
    gated = store_keys(gate_named_pairs(chosen, snapshots))
    # Stored, so that the documents are picked once and not for every use of their plugins and forks.
    sides = gated.where("passes").select(F.explode(F.array("snapshot_id", "old_snapshot_id")).alias("snapshot_id"))
    _, plugins, forks = S.snapshot_tables(materialize(S.newest_documents(fetches, sides)))
    accepted = D.accept_pairs(gated, forks)
    rejected = gated.join(accepted, ["snapshot_id", "old_snapshot_id"], "left_anti")
    (rejected.select("snapshot_id", "old_snapshot_id", F.coalesce("reason", F.lit("repeated fork key")).alias("reason"))
     .write.mode("overwrite").parquet(f"{folder}/rejected"))
    reported = materialize(D.diff_pairs(accepted, forks, now, max_age))
    pair_id = F.concat_ws("..", "snapshot_id", "old_snapshot_id")
    ordered = G.order_digest(G.attach_plugin(reported, plugins).withColumn("snapshot_id", pair_id))
    W.write_outbox(G.digest_messages(G.change_digest(ordered), header, footer), f"{folder}/outbox",
                   accepted.withColumn("snapshot_id", pair_id))
    return D.as_diff_rows(reported)


def archive_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add all usable documents to the archive ``out``; returns, for every archived
    document, how many forks it lists and how many fork states are new with it."""
    folder = out or job_folder(spark, "archive")
    A.store(A.usable_documents(Tables(spark, root).catalog_docs), folder)
    return A.count_states(A.archived(spark, folder))
