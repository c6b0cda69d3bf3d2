"""Build fact rows from infrastructure reports, and denormalize them for reporting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import (
    CENSUS_YEAR,
    DEPENDENCY_LABELS,
    FACILITIES,
    INFRASTRUCTURE,
    LOCATION,
    LOCATION_TYPE_LABELS,
    SCHOOL_ID,
    SCHOOL_YEARS,
)
from starmart.functions.labels import decode
from starmart.model import Dimension, StarModel
from starmart.operators import facts
from starmart.operators.numbering import assign_sequential_ids

log = logging.getLogger(__name__)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each report's keys in the stored dimensions and return rows in the fact schema.

    A foreign key is null if the source value is null or unmatched. ``record_id`` is kept for
    lineage.
    """
    reports = tables.read(spark, data_dir, "school_infra")
    dimensions = tables.read_dimensions(spark, data_dir)
    return facts.build_fact(reports, INFRASTRUCTURE, dimensions, keep=["record_id"])


def lookup_null_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up location, administration type and internet keys using null-safe matching."""
    code_dimensions = map(Dimension.of_code, ("tp_dependencia", "in_internet"))
    return facts.build_fact(
        tables.read(spark, data_dir, "school_infra"),
        StarModel((LOCATION, *code_dimensions), fact_columns=()),
        tables.read_dimensions(spark, data_dir),
        keep=["record_id"],
        match_nulls=True,
    )


def lookup_partial_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up location keys by state and municipality only, as for a delivery without regions.

    A pair that matches multiple members gets a null key and is written to ``ambiguous_keys``.
    """
    join_keys = ["co_uf", "co_municipio"]
    locations = tables.read(spark, data_dir, "stored_dim_local")
    warehouse = tables.get_target_warehouse(spark, target, "lookup_partial_key")
    if n_ambiguous := warehouse.save(
        "ambiguous_keys", facts.ambiguous_keys(locations, join_keys)
    ).count():
        log.warning(
            "%d ambiguous locations are listed in %s", n_ambiguous, warehouse.folder.uri
        )
    reports = tables.read(spark, data_dir, "school_infra")
    resolved = facts.resolve_partial_key(reports, LOCATION, locations, join_keys)
    return resolved.select("record_id", "n_matches", LOCATION.key)


def fact_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids from 1 in submission order, so that rebuilds are deterministic."""
    order_cols = SCHOOL_YEARS.order_by
    reports = tables.read(spark, data_dir, "school_infra").select(
        *order_cols, CENSUS_YEAR, SCHOOL_ID
    )
    return assign_sequential_ids(reports, order_cols).drop("reported_at")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode category codes to labels and normalize facility flags to ``has_*`` booleans."""
    decoded_cols = {
        "dependency": decode("tp_dependencia", DEPENDENCY_LABELS),
        "location_type": decode("tp_localizacao", LOCATION_TYPE_LABELS),
    }
    for facility, (flag_col, present_value) in FACILITIES.items():
        decoded_cols[f"has_{facility}"] = decode(
            flag_col, {present_value: True, 1 - present_value: False}
        )
    reports = tables.read(spark, data_dir, "school_infra")
    return reports.withColumns(decoded_cols).select("record_id", *decoded_cols)


def star_flatten(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the stored star schema into the ``schools`` table, for tools that cannot join."""
    denormalized = facts.flatten(tables.load_star(spark, data_dir))
    return tables.get_target_warehouse(spark, target, "star_flatten").save(
        "schools", denormalized
    )
