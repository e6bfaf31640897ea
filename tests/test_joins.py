"""The unique-key outer join: one row per key, null key parts matching,
and a failure when a key repeats on either side."""

import pytest

from forkline.operators.joins import outer_join_unique

SCHEMA_L = "snapshot_id string, author string, hash string"
SCHEMA_R = "snapshot_id string, author string, release string"


def test_one_row_per_key_from_either_side(spark):
    left = spark.createDataFrame([("s", "a", "h1"), ("s", None, "h2"), ("s", "b", "h3")], SCHEMA_L)
    right = spark.createDataFrame([("s", "a", "v1"), ("s", None, "v2"), ("s", "c", "v3")], SCHEMA_R)
    rows = outer_join_unique(left, right, ["snapshot_id", "author"], "has_commit", "has_release").collect()
    got = sorted((r.author or "", r.has_commit, r.has_release, r.hash, r.release) for r in rows)
    assert got == [("", True, True, "h2", "v2"), ("a", True, True, "h1", "v1"),
                   ("b", True, False, "h3", None), ("c", False, True, None, "v3")]


@pytest.mark.parametrize("side", ["left", "right"])
def test_a_repeated_key_fails(spark, side):
    once = spark.createDataFrame([("s", "a", "x")], SCHEMA_L)
    twice = spark.createDataFrame([("s", "a", "x"), ("s", "a", "y")], SCHEMA_R)
    left, right = (twice.withColumnRenamed("release", "hash"), once.withColumnRenamed("hash", "release")) \
        if side == "left" else (once, twice)
    with pytest.raises(Exception, match=f"repeats on the {side} side"):
        outer_join_unique(left, right, ["snapshot_id", "author"]).collect()


def test_the_guard_adds_no_shuffle(spark):
    left = spark.createDataFrame([("s", "a", "h1")], SCHEMA_L)
    right = spark.createDataFrame([("s", "a", "v1")], SCHEMA_R)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = outer_join_unique(left, right, ["snapshot_id", "author"])._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2
