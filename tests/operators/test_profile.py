import math
import random

import pytest

from starmart.operators import profile, sketches
from tests.support import row_multiset, make_df, get_physical_plan, settings


def test_type_inference_widens_to_fit_all_values(spark):
    raw_df = make_df(
        spark,
        "a string, b string, c string, d string, e string",
        [("007", "1", "1", "1", " "), (" -5", "3000000000", ".5e1", "1,5", None)],
    )
    typed_df = profile.with_inferred_types(raw_df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert row_multiset(typed_df) == row_multiset(
        [(7, 1, 1.0, "1", " "), (-5, 3_000_000_000, 5.0, "1,5", None)]
    )


def test_functional_dependencies_count_minimum_rows_to_remove(spark):
    rows = [(1, "x", None)] * 3 + [(1, "y", None), (2, "y", None), (None, "y", None)]
    result = profile.functional_dependencies(
        make_df(spark, "a int, b string, c int", rows), "abc"
    )
    empty_pairs = [(*pair, 0, 0, 0, 0) for pair in ("ac", "ca", "bc", "cb")]
    assert row_multiset(result) == row_multiset(
        [("a", "b", 5, 2, 1, 1), ("b", "a", 5, 2, 1, 1), *empty_pairs]
    )


@pytest.mark.parametrize("n_rows", [0, 300])
def test_entity_hint_does_not_change_functional_dependencies(spark, n_rows):
    rng = random.Random(5)
    choices = (
        ["x", "X", "x ", "", None],
        [None, 0, 0, 0, *range(40)],
        [1, 1, 2, None],
        [None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(n_rows)]
    df = make_df(spark, "a string, b bigint, j int, n string", rows + rows[:50])
    for columns in ("abjn", "ab"):
        result = profile.functional_dependencies(df, columns, entity="b")
        expected = profile.functional_dependencies(df, columns)
        assert (result.dtypes, row_multiset(result)) == (
            expected.dtypes,
            row_multiset(expected),
        )


def test_entity_hint_scans_once_and_avoids_per_pair_shuffle(spark):
    df = spark.range(100).selectExpr(
        "nullif(id, 0) AS code", "id % 9 AS town", "id % 3 AS kind"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan = get_physical_plan(
            profile.functional_dependencies(df, df.columns, entity="code")
        )
    assert (
        plan.count("Range (0, 100")
        == plan.count("ReusedExchange")
        == plan.count("Sort [")
        == 1
    )
    assert "Exchange hashpartitioning(a#" not in plan


def test_percentiles_are_exact_across_full_integer_range(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(-(2**31), 2**31) for _ in range(200)],
        1: [5] * 9 + [70_000],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = (1, 10, 50, 90, 91, 100)
    result = profile.exact_percentiles(
        make_df(spark, "g int, v int", rows), "v", percentiles, ["g"]
    )
    assert row_multiset(result.drop("mean")) == row_multiset(
        (
            group,
            len(v),
            *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percentiles),
        )
        for group, v in groups.items()
    )


def test_tuples_with_nulls_in_different_positions_are_distinct(spark):
    df = make_df(
        spark, "a int, b int", [(1, None), (None, 1), (None, None), (None, None)]
    )
    result = sketches.estimate_distinct_tuples(df, {"both": ["a", "b"], "one": ["a"]})
    assert row_multiset(result) == row_multiset([("both", 4, 3), ("one", 4, 2)])


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 7 > 0 THEN id END"
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        f"{value_expr} AS v", "string(NULL) AS none"
    )
    [result] = sketches.approx_frequent_values(
        df, ["v", "none"], share=0.01, tolerance=0.004
    ).collect()
    assert (result.column_name, result.value) == ("v", "-1")
    assert abs(result.estimate - 2000) <= 400
