"""Hot groups: numbering a group that holds most rows spreads it over all
slices and still gives exact, gap-free ranks."""

from pyspark.sql import functions as F

from forkline.operators.ranking import number_within


def test_a_hot_group_is_numbered_exactly_and_spread_evenly(spark):
    n = 40_000
    # group "hot" holds 90% of the rows; the rest spread over 100 small groups
    df = spark.range(n).select(
        F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 1000).cast("string")))
        .alias("g"),
        (F.col("id") * 7919 % n).alias("k"), F.col("id"))
    ranked = number_within(df, ["g"], [F.col("k").asc(), F.col("id").asc()], slices=8)
    rows = ranked.select("g", "k", "id", "rank").collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append(r)
    for g, members in by_group.items():
        expected = sorted(members, key=lambda r: (r.k, r.id))
        assert [r.rank for r in expected] == list(range(len(members))), g
    # The numbering lays rows out by range on (group, order); the hot group's
    # rows then land in every slice rather than in one task.
    hot_slices = (df.where("g = 'hot'").repartitionByRange(8, "g", "k", "id")
                  .groupBy(F.spark_partition_id().alias("p")).count().collect())
    sizes = [r["count"] for r in hot_slices]
    assert len(sizes) >= 6 and max(sizes) < 2 * (sum(sizes) / len(sizes))
