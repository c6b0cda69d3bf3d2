"""Build, merge and restructure the census dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.census import tables
from starmart.census.models import (
    CATEGORY_COLUMNS,
    CENSUS_YEAR,
    ENROLMENT,
    INFRASTRUCTURE_CODES,
    LOCATION,
    NAMED_LOCATION,
    SCHOOL_ID,
    SCHOOL_YEARS,
)
from starmart.model import ID
from starmart.operators.frames import aggregate, union_all
from starmart.operators.names import get_canonical_names
from starmart.operators.numbering import assign_sequential_ids
from starmart.plans import maintain

SCHOOL_ATTRIBUTES = ("no_entidade", "co_municipio", *CATEGORY_COLUMNS)


def build_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the twelve enrolment dimensions and return the union of their members."""
    dimension_tables = maintain.store_dimensions(
        tables.read(spark, data_dir, "school_enrolment"),
        ENROLMENT.dimensions,
        tables.get_target_warehouse(spark, target, "build_dimensions"),
    )
    null_location_exprs = [
        f"CAST(NULL AS STRING) AS {name}" for name in NAMED_LOCATION.columns
    ]
    member_dfs = []
    for dimension in ENROLMENT.dimensions:
        if dimension == NAMED_LOCATION:
            value_exprs = [*dimension.columns, "CAST(NULL AS INT) AS code"]
        else:
            value_exprs = [*null_location_exprs, f"{dimension.columns[0]} AS code"]
        label_expr = f"'{dimension.name}' AS dimension"
        member_dfs.append(
            dimension_tables[dimension.name].selectExpr(label_expr, *value_exprs, ID)
        )
    return union_all(member_dfs)


def dimension_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new locations into a copy of the stored dimension, preserving its surrogate keys."""
    published = tables.read(spark, data_dir, "stored_dim_local")
    warehouse = tables.get_target_warehouse(spark, target, "dimension_merge")
    if LOCATION.name not in warehouse.release():
        warehouse.save(LOCATION.name, published)
    reports = tables.read(spark, data_dir, "school_infra")
    merged = maintain.merge_dimension(reports, LOCATION, warehouse)
    return merged.join(
        published.selectExpr(ID, f"{ID} AS old_id"), ID, "left"
    ).selectExpr(*LOCATION.columns, ID, "old_id", "old_id IS NULL AS is_new")


def school_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per school with its latest attributes and ids from 0 in school code order."""
    schools = SCHOOL_YEARS.newest(
        tables.read(spark, data_dir, "school_infra"), SCHOOL_ATTRIBUTES
    )
    members = assign_sequential_ids(schools, [SCHOOL_ID], start=0).selectExpr(
        SCHOOL_ID,
        ID,
        *SCHOOL_ATTRIBUTES,
        "first_period AS first_year",
        "last_period AS last_year",
        "n_periods AS n_years",
    )
    return tables.get_target_warehouse(spark, target, "school_dimension").save(
        "dim_school", members
    )


def school_history_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 dimension tracking each school's name, municipality and categories."""
    reports = tables.read(spark, data_dir, "school_infra")
    warehouse = tables.get_target_warehouse(spark, target, "school_history_dimension")
    return warehouse.save(
        "dim_school_history", SCHOOL_YEARS.versions(reports, SCHOOL_ATTRIBUTES)
    )


def combined_code_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine the eight code dimensions into a junk dimension and count fact rows per member."""
    star = maintain.combine_dimensions(
        tables.load_star(spark, data_dir),
        [f"dim_{name}" for name in INFRASTRUCTURE_CODES],
        "dim_codes",
        tables.get_target_warehouse(spark, target, "combined_code_dimension"),
    )
    fact_counts = aggregate(
        star.fact.groupBy(expr(f"id_dim_codes AS {ID}")), n_facts="count(*)"
    )
    return (
        star.dimensions["dim_codes"]
        .join(fact_counts, ID)
        .select(*INFRASTRUCTURE_CODES, ID, "n_facts")
    )


def conform_municipality_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one canonical name per municipality.

    This prevents spelling variants and renames from creating duplicate dimension members.
    """
    reports = tables.read(spark, data_dir, "school_enrolment")
    canonical_names = get_canonical_names(
        reports, "co_municipio", "no_municipio", CENSUS_YEAR
    )
    return canonical_names.withColumnRenamed("last_period", "last_year")
