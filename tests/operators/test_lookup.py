import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    sizes_in_memory,
)
from tests.support import row_multiset, make_df, get_physical_plan, settings

NO_BROADCAST = {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_broadcast_and_shuffle_joins_keep_each_row_exactly_once(
    spark, limits, match_nulls
):
    keys = [(1, "a")] * 60 + [(None, "a")] * 30 + [(2, "b"), (3, "c"), (None, None)]
    values = {(1, "a"): 10, (2, "b"): 20, (None, "a"): 30, (9, "z"): 40}
    df = make_df(spark, "k int, t string", keys).repartition(4)
    lookup_df = make_df(
        spark, "k bigint, t string, v int", [(*key, v) for key, v in values.items()]
    )
    with settings(spark, limits):
        joined_df = join_lookups(df, Lookup(lookup_df, ["k", "t"], match_nulls))
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (not limits)
        assert row_multiset(joined_df) == row_multiset(
            (*key, values.get(key) if match_nulls or None not in key else None)
            for key in keys
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    df = spark.range(64_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(64_000).selectExpr("id AS k", "-id AS v")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, {**NO_BROADCAST, **shuffle_conf}):
        joined_df = join_lookups(df, Lookup(lookup_df, ["k"]))
        partition_counts = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
        assert joined_df.filter("NOT v <=> -k").isEmpty()
    assert sum(partition_counts.values()) == 64_000
    assert max(partition_counts.values()) < 64_000 / 8


def test_preserves_column_order_with_mixed_join_strategies(spark):
    df = spark.range(100).selectExpr("id AS a", "id AS b")
    small_df = spark.range(2).selectExpr("id AS a", "'x' AS from_small")
    large_df = spark.range(100).selectExpr("id AS b", "'y' AS from_large")
    with settings(spark, {BROADCAST_LIMIT_SETTING: 1000}):
        joined_df = join_lookups(df, Lookup(small_df, ["a"]), Lookup(large_df, ["b"]))
    assert joined_df.columns == ["a", "b", "from_small", "from_large"]
    assert row_multiset(joined_df.drop("a", "b")) == {("x", "y"): 2, (None, "y"): 98}


def test_size_estimate_includes_string_bytes(spark):
    long_text_df = spark.range(3).selectExpr("repeat('x', 100000) AS t")
    sizes = sizes_in_memory({"long": long_text_df, "none": long_text_df.limit(0)})
    assert sizes["long"] > 300_000
    assert sizes["none"] == 0
