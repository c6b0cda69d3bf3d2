import pytest

from starmart.operators.clustering import cluster_flags
from starmart.operators.regression import (
    forecast_linear_trends,
    fit_least_squares,
    fit_logistic,
)
from tests.support import row_multiset, make_df


def test_least_squares_is_exact_with_collinear_constant_and_large_features(spark):
    rows = [(x, 2 * x, 5, x - 3) for x in (0, 1, 7, 10**9)] + [(1, 2, 5, None)]
    df = make_df(spark, "a int, b int, c int, y int", rows)
    model = fit_least_squares(df, ["a", "b", "c"], "y")
    assert (model.intercept, model.weights) == (-3, {"a": 1, "b": 0, "c": 0})
    assert df.filter(f"{model.value} != a - 3").isEmpty()
    assert fit_least_squares(df.filter("y IS NULL"), ["a"], "y") is None


def test_logistic_regression_recovers_positive_rate_per_group(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 = 0 AS x", "id % 20 < IF(id % 2 = 0, 18, 4) AS y"
    )
    model = fit_logistic(df, ["x"], "y")
    probabilities = dict(df.selectExpr("x", model.probability).distinct().collect())
    assert probabilities == pytest.approx({True: 0.9, False: 0.2}, abs=0.01)


@pytest.mark.parametrize(("n_rows", "low", "high"), [(0, 0.49, 0.51), (100, 0.95, 1)])
def test_logistic_regression_handles_single_class_and_empty_input(
    spark, n_rows, low, high
):
    model = fit_logistic(spark.range(n_rows), ["id % 2"], "true")
    assert low < spark.range(1).selectExpr(model.probability).first()[0] < high


def test_trend_forecast_uses_same_period_for_all_groups(spark):
    rows = [(1, 2018, 10), (1, 2019, 12), (2, 2018, 9), (2, 2021, 0), (3, 2020, 5)]
    result = forecast_linear_trends(
        make_df(spark, "g int, year int, n long", rows), ["g"], "year", "n"
    )
    assert row_multiset(result) == row_multiset(
        [(1, 2, 2.0, 2022, 18.0), (2, 2, -3.0, 2022, -3.0)]
    )


def test_fewer_points_than_k_get_own_clusters_and_non_binary_rows_are_excluded(spark):
    df = make_df(spark, "a int, b int", [(0, 1), (1, 1), (1, 1), (9, 1), (None, 0)])
    clustering = cluster_flags(df, ["a", "b"], k=5)
    assert row_multiset(clustering.rows) == {(1, 1, 0, 0.0): 2, (0, 1, 1, 0.0): 1}
    assert row_multiset(clustering.means) == row_multiset(
        [(0, 2, 1.0, 1.0), (1, 1, 0.0, 1.0)]
    )
