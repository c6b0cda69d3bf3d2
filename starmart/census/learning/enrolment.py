"""Regression models for enrolment and staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import CENSUS_YEAR, SCHOOL_YEARS
from starmart.functions.sql import all_not_null
from starmart.operators.frames import aggregate
from starmart.operators.regression import forecast_linear_trends, fit_least_squares
from starmart.runtime import materialize

STUDENTS_BY_STAGE = ("qt_mat_inf", "qt_mat_fund", "qt_mat_med")


def estimate_teacher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's teacher count from its student counts by education stage.

    The prediction can impute a missing count. A reported count far below it indicates an
    understaffed school.
    """
    reports = tables.read(spark, data_dir, "school_enrolment")
    reports = reports.filter(all_not_null(*STUDENTS_BY_STAGE))
    records = materialize(
        reports.select("record_id", "qt_doc_bas", *STUDENTS_BY_STAGE).distinct()
    )
    model = fit_least_squares(records, STUDENTS_BY_STAGE, "qt_doc_bas")
    prediction_expr = model.value if model else "CAST(NULL AS DOUBLE)"
    return records.selectExpr(
        "record_id", "qt_doc_bas", f"{prediction_expr} AS expected_teachers"
    )


def enrolment_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each municipality's yearly enrolment and forecast the next census."""
    reports = tables.read(spark, data_dir, "school_enrolment")
    latest_reports = SCHOOL_YEARS.current(
        reports, ["co_municipio", "qt_mat_bas"]
    ).dropna()
    yearly_totals = aggregate(
        latest_reports.groupBy("co_municipio", CENSUS_YEAR),
        n_students="sum(qt_mat_bas)",
    )
    return forecast_linear_trends(
        yearly_totals, ["co_municipio"], CENSUS_YEAR, "n_students"
    ).selectExpr(
        "co_municipio",
        "n_periods AS n_years",
        "round(slope, 4) AS slope",
        "next_period AS forecast_year",
        "round(forecast, 4) AS forecast_students",
    )
