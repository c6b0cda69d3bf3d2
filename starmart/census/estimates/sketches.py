"""Single-scan estimates of dimension cardinality, distinct counts, quantiles and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import models, tables
from starmart.census.models import CENSUS_YEAR, SCHOOL_ID
from starmart.functions.sql import all_not_null
from starmart.operators import sketches


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each enrolment dimension and three candidate dimensions."""
    candidates = {
        **{
            dimension.name: dimension.columns
            for dimension in models.ENROLMENT.dimensions
        },
        "dim_all_codes": models.ENROLMENT_CODES,
        "dim_school": [SCHOOL_ID],
        "dim_school_year": [SCHOOL_ID, CENSUS_YEAR],
    }
    sizes = sketches.estimate_distinct_tuples(
        tables.read(spark, data_dir, "school_enrolment"), candidates
    )
    return sizes.toDF("dimension", "n_rows", "approx_members")


def approx_distinct_schools(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct schools by year and state, with null keys marking subtotals and the total.

    Distinct counts are not additive, so one mergeable sketch per year and state is written to
    ``school_sketches``, and all totals are derived from those sketches.
    """
    group_cols = [CENSUS_YEAR, "co_uf"]
    reports = tables.read(spark, data_dir, "school_infra").filter(
        all_not_null(SCHOOL_ID, *group_cols)
    )
    warehouse = tables.get_target_warehouse(spark, target, "approx_distinct_schools")
    sketches_df = warehouse.save(
        "school_sketches",
        sketches.build_distinct_sketches(reports, SCHOOL_ID, group_cols),
    )
    return sketches.merge_distinct_sketches(sketches_df, group_cols).withColumnRenamed(
        "estimate", "approx_schools"
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each infrastructure measure per year, for chart ranges and limits."""
    estimates = sketches.approx_quantiles(
        tables.read(spark, data_dir, "school_infra"),
        models.INFRASTRUCTURE_MEASURES,
        percents=(25, 50, 75, 90, 99),
        by=[CENSUS_YEAR],
    )
    return estimates.withColumnsRenamed(
        {"column_name": "measure_name", "estimate": "approx_value"}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that account for at least 1% of rows, to anticipate data skew."""
    hot_keys = sketches.approx_frequent_values(
        tables.read(spark, data_dir, "school_infra"),
        ["co_uf", "co_municipio", SCHOOL_ID, "no_entidade"],
        share=0.01,
        tolerance=0.004,
    )
    return hot_keys.toDF("field_name", "key_value", "approx_rows")
