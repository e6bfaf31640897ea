"""Snapshot documents: export round trip, parsing of odd bodies and
classification of what cannot be parsed."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from landed import data_dir
from forkline.plans import documents
from forkline.sources.tables import Tables


def _dense(df, col, within=(), source=None):
    """Replace ``col`` by its zero-based rank inside its snapshot (and ``within``)."""
    keys = ["snapshot_id", *within]
    ranks = (source if source is not None else df).select(*keys, col).distinct()
    ranks = ranks.withColumn("__dense", F.dense_rank().over(Window.partitionBy(*keys).orderBy(col)) - 1)
    out = df.join(ranks, [*keys, col]).withColumn(col, F.col("__dense").cast("int"))
    return out.select(*df.columns)


def test_export_counts_and_layout(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    t = Tables(spark, root)
    docs = {r.snapshot_id: r for r in documents.write_snapshot(spark, root, out=scratch).collect()}
    plugin_counts = {r.snapshot_id: r["count"] for r in t.plugins.dropDuplicates().groupBy("snapshot_id").count().collect()}
    fork_counts = {r.snapshot_id: r["count"] for r in t.forks.dropDuplicates().groupBy("snapshot_id").count().collect()}
    assert set(docs) == {r.snapshot_id for r in t.snapshots.select("snapshot_id").distinct().collect()}
    for sid, row in docs.items():
        assert row.plugin_count == plugin_counts.get(sid, 0)
        assert row.fork_count == fork_counts.get(sid, 0)
        doc = json.loads(row.document)
        assert list(doc) == ["PluginDescriptions", "Updated", "ModelVersion"]
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z", doc["Updated"])
        for p in doc["PluginDescriptions"]:
            assert list(p) == ["Name", "OriginalAuthor", "Forks", "Description", "EndorsedAuthor"]
            for f in p["Forks"]:
                assert list(f) == ["Author", "Location", "Name", "LatestCommit", "Releases"]


def test_export_rerun_replaces_each_snapshot_document(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    first = documents.write_snapshot(spark, root, out=scratch).count()
    again = documents.write_snapshot(spark, root, out=scratch)
    assert again.count() == first
    files = spark.read.text(os.path.join(scratch, "documents"))
    assert files.count() == first
    assert spark.read.parquet(os.path.join(scratch, "forks")).count() == Tables(spark, root).forks.distinct().count()


# Made-up snapshot documents for the parser, one per kind of body it meets.
GOOD = json.dumps({
    "PluginDescriptions": [
        {"Name": "Zoom", "OriginalAuthor": "ann", "Description": None, "EndorsedAuthor": None, "Extra": 1,
         "Forks": [
             {"Author": "bo", "Location": "bo", "Name": "Zoom",
              "LatestCommit": {"Message": "fix\r\nmore", "Hash": "abc", "Author": "bo",
                               "Date": "2025-06-01T10:00:00.1234567Z"},
              "Releases": [{"Id": "v2", "Title": None, "FilesAttached": ["a.zip"], "Description": None,
                            "Date": "2025-06-02T00:00:00Z"},
                           {"Id": "v1", "Title": "one", "FilesAttached": [], "Description": "d",
                            "Date": "2025-05-02T00:00:00Z"}]},
             {"Author": "cy", "Location": None, "Name": "Zoom", "LatestCommit": None}]},
        {"Name": "Empty", "OriginalAuthor": "dee", "Forks": []},
        {"Name": "NoList", "OriginalAuthor": "dee", "Forks": None}],
    "Updated": "2025-06-03T00:00:00.0000001Z", "ModelVersion": "2"})
CAMEL = json.dumps({"pluginDescriptions": [{"Name": "X", "Forks": [{"Author": "a"}]}], "Updated": None,
                    "ModelVersion": "1"})
PARTLY_CAMEL = json.dumps({"PluginDescriptions": [{"name": "x", "Forks": [{"author": "a", "Name": "n"}]}],
                           "ModelVersion": "1"})
BODIES = [
    ("docs/c1/good.json", GOOD),
    ("docs/c1/camel.json", CAMEL),
    ("docs/c1/partly_camel.json", PARTLY_CAMEL),
    ("docs/c1/null_literal.json", " null "),
    ("docs/c1/none.json", None),
    ("docs/c1/blank.json", "  "),
    ("docs/c1/truncated.json", GOOD[: len(GOOD) // 2]),
    ("docs/c1/array.json", "[" + GOOD + "]"),
    ("docs/c1/no_plugins.json", json.dumps({"PluginDescriptions": [], "ModelVersion": "1"})),
]


def _docs(spark):
    return spark.createDataFrame(BODIES, "path string, body string")


# A made-up manifest: a plugin with repositories, one with an empty list and
# one whose list is null.
MANIFEST = json.dumps({"Plugins": [
    {"Name": "Zoom", "OriginalAuthor": "ann", "Description": "d", "EndorsedAuthor": "Bo",
     "Repositories": [{"Author": "bo", "Name": "Zoom", "Branch": None, "Location": None},
                      {"Author": "cy", "Name": "Zoom2", "Branch": "dev", "Location": "org", "Stars": 3}]},
    {"Name": "Empty", "OriginalAuthor": "dee", "Repositories": []},
    {"Name": "NoList", "OriginalAuthor": "dee", "Repositories": None}]})
