import random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from starmart.operators import numbering
from starmart.operators.numbering import assign_sequential_ids, assign_ids_by_series
from tests.support import row_multiset, make_df, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("n_partitions", [1, 5, 40])
def test_ordered_ids_are_independent_of_input_partitioning(spark, n_partitions):
    values = [None, 1, 1, 1, *range(2, 25)]
    df = make_df(spark, "v int", [(value,) for value in reversed(values)]).repartition(
        n_partitions
    )
    with settings(spark, NO_PARTITION_COALESCING):
        assert row_multiset(assign_sequential_ids(df, ["v"], start=10)) == row_multiset(
            enumerate(values, start=10)
        )


def test_unordered_ids_are_contiguous_with_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id < 15 OR id > 90").toDF("v")
    assert sorted(row.id for row in assign_sequential_ids(df).collect()) == list(
        range(1, 25)
    )
    assert assign_sequential_ids(df.limit(0), ["v"]).isEmpty()


def test_tied_sort_keys_are_spread_across_partitions(spark):
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = assign_sequential_ids(
            spark.range(8000, numPartitions=16).selectExpr("id * 0 AS v"), ["v"]
        )
    assert max(row_multiset(numbered_df.select(spark_partition_id())).values()) <= 2000
    assert sorted(row.id for row in numbered_df.collect()) == list(range(1, 8001))


@pytest.mark.parametrize("runs_in_plan", [numbering.RUNS_IN_PLAN, 2])
def test_each_series_is_numbered_from_its_own_start_id(
    spark, monkeypatch, runs_in_plan
):
    monkeypatch.setattr(numbering, "RUNS_IN_PLAN", runs_in_plan)
    rows = [
        (series, value)
        for series, n in [(0, 50), (2, 1), (3, 30)]
        for value in range(n)
    ]
    start_ids = [0, 7, 100, 2**40]
    with settings(spark, NO_PARTITION_COALESCING):
        df = make_df(spark, "s int, v int", rows)
        numbered_df, totals = assign_ids_by_series(
            df, "s", ["v"], start_ids, doubled="2"
        )
    assert [total["n_rows"] for total in totals] == [50, 0, 1, 30]
    assert [total["doubled"] for total in totals] == [100, 0, 2, 60]
    assert row_multiset(numbered_df) == row_multiset(
        (start_ids[series] + v, series, v) for series, v in rows
    )


def test_ids_are_stable_when_nondeterministic_task_is_retried(spark):
    def fail_first_attempt(batches):
        yield pa.record_batch(
            {"v": [random.random() for _ in range(random.randint(5, 50))]}
        )
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    numbered_df = assign_sequential_ids(
        spark.range(3, numPartitions=3).mapInArrow(fail_first_attempt, "v double")
    )
    first_result = numbered_df.collect()
    assert sorted(row.id for row in first_result) == list(
        range(1, len(first_result) + 1)
    )
    assert row_multiset(numbered_df) == row_multiset(first_result)
