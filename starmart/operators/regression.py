"""Linear and logistic regression, fitted on pre-aggregated data and scored in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from starmart.functions.sql import all_not_null
from starmart.operators.frames import aggregate
from starmart.runtime import materialize


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an ``intercept`` and one weight per SQL feature expression."""

    intercept: float
    weights: dict[str, float]

    @property
    def value(self) -> str:
        """SQL for the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (
            f"{weight!r}D * CAST({sql} AS DOUBLE)"
            for sql, weight in self.weights.items()
        )
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"

    @property
    def probability(self) -> str:
        """SQL for the predicted probability, treating the linear predictor as log odds."""
        return f"(1 / (1 + exp(-{self.value})))"


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit ordinary least squares on integer columns, skipping rows with nulls; None if none remain.

    One aggregation computes the exact sums of products, and the normal equations are solved in
    rational arithmetic, so outliers and collinear columns cause no loss of precision.
    """
    terms = ["1", *features, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = (
        f"sum(CAST(1L * {terms[i]} * {terms[j]} AS DECIMAL(28, 0)))" for i, j in pairs
    )
    totals = df.filter(all_not_null(*features, target)).selectExpr(*products).first()
    if totals[0] is None:
        return None
    sums = dict(zip(pairs, map(Fraction, totals)))
    equations = [
        [sums[min(i, j), max(i, j)] for j in range(len(terms))]
        for i in range(len(terms) - 1)
    ]
    intercept, *weights = map(float, _solve_normal_equations(equations))
    return LinearModel(intercept, dict(zip(features, weights)))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, reg_param: float = 1e-3
) -> LinearModel:
    """Fit an L2-regularized logistic regression of the SQL condition ``label`` on ``features``.

    Features are numeric or boolean SQL expressions and must never be null. Identical rows are
    collapsed into one weighted example, so with low-cardinality features the cost per iteration
    does not depend on the row count.
    """
    feature_cols = [f"x{index}" for index in range(len(features))]
    exprs = [
        f"CAST({sql} AS DOUBLE) AS {n}"
        for sql, n in zip([*features, label], [*feature_cols, "y"])
    ]
    weighted_df = aggregate(
        df.selectExpr(*exprs).groupBy(*feature_cols, "y"), weight="double(count(*))"
    )
    # A pseudo-count of 0.5 per class keeps the fit finite if a class is missing or the input is empty.
    prior = df.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in feature_cols), "double(id) AS y", "0.5D AS weight"
    )
    train_df = weighted_df.union(prior).selectExpr(
        f"array({', '.join(feature_cols)}) AS x", "y", "weight"
    )
    estimator = LogisticRegression(
        featuresCol="x", labelCol="y", weightCol="weight", regParam=reg_param, tol=1e-4
    )
    model = estimator.fit(materialize(train_df.withColumn("x", array_to_vector("x"))))
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients.toArray())))
    )


def forecast_linear_trends(
    df: DataFrame, by: Sequence[str], period: str, value: str
) -> DataFrame:
    """Fit a linear trend per group and forecast the period after the latest one in the input.

    Expects one row per group and period. Returns ``n_periods``, ``slope``, ``next_period`` and
    ``forecast`` for groups with at least two periods.
    """
    materialized = materialize(df)
    next_period = (materialized.selectExpr(f"max({period})").first()[0] or 0) + 1
    # Centering on the forecast period makes the intercept the forecast, and keeps the sums small.
    offset = f"{period} - {next_period}L"
    return aggregate(
        materialized.groupBy(*by),
        n_periods="count(*)",
        slope=f"regr_slope({value}, {offset})",
        next_period=f"CAST({next_period} AS INT)",
        forecast=f"regr_intercept({value}, {offset})",
    ).filter("n_periods >= 2")


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction]:
    """Solve by Gauss-Jordan elimination. A zero pivot marks a collinear column, given weight 0."""
    for index in range(len(matrix)):
        if pivot := matrix[index][index]:
            pivot_row = [entry / pivot for entry in matrix[index]]
            matrix = [
                [a - row[index] * b for a, b in zip(row, pivot_row)] for row in matrix
            ]
            matrix[index] = pivot_row
    return [row[-1] for row in matrix]
