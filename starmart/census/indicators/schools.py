"""Year-over-year indicators of school turnover and facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import CENSUS_YEAR, FACILITIES, FACILITY_FLAGS, SCHOOL_YEARS
from starmart.functions.sql import all_not_null, safe_divide
from starmart.operators.frames import aggregate_cases


def facility_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and prior-year facility coverage by year, state and location type.

    Coverage is the share of schools that have the facility. Only flags of 0 or 1 count as
    reported, so inactive schools do not lower it.
    """
    group_cols = [CENSUS_YEAR, "co_uf", "tp_localizacao"]
    reports = tables.read(spark, data_dir, "school_infra").filter(
        all_not_null(*group_cols)
    )
    facility_aggs = {
        name: {
            "n_reported": f"count_if({flag} IN (0, 1))",
            "n_present": f"count_if({flag} = {present_value})",
        }
        for name, (flag, present_value) in FACILITIES.items()
    }
    coverage = aggregate_cases(
        reports, group_cols, "facility", facility_aggs
    ).selectExpr("*", f"{safe_divide('n_present', 'n_reported')} AS coverage")
    year_window = (
        f"OVER (PARTITION BY co_uf, tp_localizacao, facility ORDER BY {CENSUS_YEAR})"
    )
    is_consecutive_year = f"lag({CENSUS_YEAR}) {year_window} + 1L = {CENSUS_YEAR}"
    return coverage.selectExpr(
        "*",
        f"IF({is_consecutive_year}, lag(coverage) {year_window}, NULL) AS previous_coverage",
    )


def facility_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools that gained, kept or lost each facility since the previous year."""
    reports = tables.read(spark, data_dir, "school_infra")
    transitions = SCHOOL_YEARS.transitions(reports, FACILITY_FLAGS)
    return transitions.withColumnRenamed("n_entities", "n_schools")


def school_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and discontinued school codes in each census year."""
    turnover = SCHOOL_YEARS.turnover(tables.read(spark, data_dir, "school_infra"))
    return turnover.withColumnRenamed("n_entities", "n_schools")
