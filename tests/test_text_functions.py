"""Text, link and date expressions used by cards and views, on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forkline.functions import text as X

UTC = dt.timezone.utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0].out


@pytest.mark.parametrize("message, subject", [
    ("fix crash\nmore detail", "fix crash"),
    ("fix crash\r\nmore", "fix crash"),
    ("only\rcarriage", "only"),
    ("\nleading newline", ""),
    ("no newline at all", "no newline at all"),
    ("", ""),
    (None, ""),
    ("ünïcödé 修正\nx", "ünïcödé 修正"),
])
def test_first_line(spark, message, subject):
    assert one(spark, X.first_line("v"), message) == subject


def test_commit_subject_block_strips_backticks_and_keeps_an_empty_subject(spark):
    expr = X.code_block(X.strip_backticks(X.first_line("v")))
    assert one(spark, expr, "use `x` and ```y```\nrest") == "```\nuse x and y\n```"
    assert one(spark, expr, "\nbody only") == "```\n\n```"


def test_links_render_missing_parts_as_empty_text(spark):
    df = spark.createDataFrame([("org", "tool", "v1"), (None, "tool", None)], "o string, n string, r string")
    rows = df.select(X.repo_url("o", "n").alias("repo"), X.release_url("o", "n", "r").alias("rel"),
                     X.link(F.col("r"), X.release_url("o", "n", "r")).alias("md"),
                     X.owner_url("o").alias("owner"), X.author_label(F.col("o")).alias("label")).collect()
    assert tuple(rows[0]) == ("https://github.com/org/tool", "https://github.com/org/tool/releases/v1",
                              "[v1](<https://github.com/org/tool/releases/v1>)", "https://github.com/org",
                              "Author: org")
    assert tuple(rows[1]) == ("https://github.com//tool", "https://github.com//tool/releases/",
                              "[](<https://github.com//tool/releases/>)", "https://github.com/", "Author: ")


@pytest.mark.parametrize("ts, tag", [
    (dt.datetime(2025, 6, 1, 12, 0, 0, 999999, tzinfo=UTC), "<t:1748779200>"),
    (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC), "<t:-1>"),
    (dt.datetime(1970, 1, 1, tzinfo=UTC), "<t:0>"),
])
def test_epoch_tag_floors_to_whole_seconds(spark, ts, tag):
    assert one(spark, X.epoch_tag("v"), ts, "v timestamp") == tag


def test_date_texts(spark):
    ts = dt.datetime(2025, 6, 7, 16, 18, 59, tzinfo=UTC)
    assert one(spark, X.sortable_date("v"), ts, "v timestamp") == "2025-06-07 16:18:59Z"
    assert one(spark, X.long_date("v"), ts, "v timestamp") == "07 June 2025 16:18"


def test_file_list_joins_names_and_reads_null_as_empty(spark):
    df = spark.createDataFrame([(["a.zip", None, "b.dll"],), ([],), (None,)], "v array<string>")
    assert [r.out for r in df.select(X.file_list("v").alias("out")).collect()] == ["a.zip, , b.dll", "", ""]


def test_unicode_collation_orders_lower_case_first_on_ties(spark):
    df = spark.createDataFrame([("B",), ("a",), ("b",), ("A",), ("á",)], "v string")
    assert [r.v for r in df.orderBy(X.collated("v")).collect()] == ["a", "A", "á", "b", "B"]
