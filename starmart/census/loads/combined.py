"""Loads that combine infrastructure and enrolment reports in one warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.modelling.dimensions import SCHOOL_ATTRIBUTES
from starmart.census.models import (
    CENSUS_YEAR,
    ENROLMENT,
    ENROLMENT_MEASURES,
    INFRASTRUCTURE,
    SCHOOL_ID,
    SCHOOL_YEARS,
)
from starmart.model import Dimension, StarModel, make_fields
from starmart.plans.constellation import drill_across, replace_constellation
from starmart.plans.point_in_time import (
    load_versioned_fact,
    with_historical_and_current_attributes,
)

# The two models define location differently, so the conformed dimension uses their shared fields.
COMMON_LOCATION = Dimension("dim_local", make_fields("int", ("co_uf", "co_municipio")))


def shared_dimension_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load infrastructure and enrolment facts with conformed dimensions and drill across them.

    Returns report counts per source, classrooms and students by year, municipality and
    administration type. Reports with an incomplete location are grouped under a null state and
    municipality.
    """
    models = {
        "school_infra": _with_common_location(INFRASTRUCTURE, "fact_infra"),
        "school_enrolment": _with_common_location(ENROLMENT, "fact_enrolment"),
    }
    stars = replace_constellation(
        [(tables.read(spark, data_dir, name), model) for name, model in models.items()],
        tables.get_target_warehouse(spark, target, "shared_dimension_load"),
    )
    group_cols = [CENSUS_YEAR, *COMMON_LOCATION.columns, "tp_dependencia"]
    combined_df = drill_across(
        group_cols,
        (
            stars["fact_infra"],
            {"n_infra": "count(*)", "n_rooms": "sum(nu_salas_existentes)"},
        ),
        (
            stars["fact_enrolment"],
            {"n_enrolment": "count(*)", "n_students": "sum(qt_mat_bas)"},
        ),
    )
    count_cols = ["n_infra", "n_enrolment"]
    return combined_df.fillna(0, count_cols).select(
        *group_cols, *count_cols, "n_rooms", "n_students"
    )


def point_in_time_fact_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join each enrolment report to the school's SCD Type 2 version valid in its census year.

    Versions are built from the infrastructure reports. Returns each report with the school's
    historical and current municipality and administration type, so enrolment can be tracked
    across relocations and changes of administration.
    """
    infra_reports = tables.read(spark, data_dir, "school_infra")
    enrolment_reports = tables.read(spark, data_dir, "school_enrolment")
    star = load_versioned_fact(
        SCHOOL_YEARS.versions(infra_reports, SCHOOL_ATTRIBUTES),
        enrolment_reports.select("record_id", *SCHOOL_YEARS.grain, *ENROLMENT_MEASURES),
        SCHOOL_YEARS,
        tables.get_target_warehouse(spark, target, "point_in_time_fact_load"),
        "dim_school_history",
    )
    projected_fact = star.fact.select(
        "record_id", SCHOOL_ID, CENSUS_YEAR, "qt_mat_bas", *star.model.keys
    )
    return with_historical_and_current_attributes(
        replace(star, fact=projected_fact),
        SCHOOL_YEARS,
        ["co_municipio", "tp_dependencia"],
    )


def _with_common_location(model: StarModel, fact_name: str) -> StarModel:
    other_dimensions = [
        dim for dim in model.dimensions if dim.name != COMMON_LOCATION.name
    ]
    return replace(
        model, dimensions=(COMMON_LOCATION, *other_dimensions), fact_name=fact_name
    )
