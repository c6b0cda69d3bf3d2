"""Validate the stored star schema's key constraints, which Parquet does not enforce."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import CENSUS_YEAR, LOCATION
from starmart.functions.sql import all_not_null
from starmart.model import ID
from starmart.operators import integrity
from starmart.operators.frames import aggregate, union_all
from starmart.operators.repair import repair_star
from starmart.plans.publish import import_star, read_star
from starmart.plans.quarantine import quarantine_orphans
from starmart.runtime import run_concurrently


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``id`` is unique and non-null in each of the three stored star schema tables."""

    def check_table(table_name: str) -> DataFrame:
        report = integrity.primary_key_report(tables.read(spark, data_dir, table_name))
        return report.selectExpr(f"'{table_name}' AS table_name", "*")

    table_names = ("stored_fact", "stored_dim_local", "stored_dim_codes")
    return union_all(
        run_concurrently(spark, [partial(check_table, name) for name in table_names])
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count null, matched and orphan foreign keys per dimension, and quarantine orphaned rows."""
    star = tables.load_star(spark, data_dir)
    quarantine_orphans(
        star, tables.get_target_warehouse(spark, target, "check_foreign_keys")
    )
    return integrity.referential_integrity_report(star, with_fact_ids=False).selectExpr(
        "table_name AS dimension",
        "n_null_keys",
        "n_matched",
        "n_orphans",
        "n_orphan_ids",
    )


def repair_stored_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a copy of the stored star schema that satisfies primary and foreign key constraints.

    Duplicate rows from retried writes are removed, rows with a null or reused id get a new one,
    and orphan foreign keys are set to null. Returns the repaired fact table.
    """
    warehouse = tables.get_target_warehouse(spark, target, "repair_stored_star")
    import_star(repair_star(tables.load_star(spark, data_dir)), warehouse, verify=True)
    return read_star(warehouse.release()).fact


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that no fact row references.

    Members with a null field are flagged because an equi-join can never match them.
    """
    locations = tables.read(spark, data_dir, "stored_dim_local").selectExpr(
        f"'{LOCATION.name}' AS dimension",
        ID,
        f"NOT ({all_not_null(*LOCATION.columns)}) AS has_null_field",
    )
    codes = tables.read(spark, data_dir, "stored_dim_codes").selectExpr(
        "'dim_' || field_name AS dimension", ID, "code IS NULL AS has_null_field"
    )
    fact = tables.read(spark, data_dir, "stored_fact")
    return integrity.find_unused_members(locations.union(codes), fact)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source totals with location-matched totals by year and region.

    Regional reports omit rows whose location lookup fails, either because a location column is
    null (incomplete) or because no dimension member matches (unknown).
    """
    location_cols = LOCATION.columns
    location_totals = aggregate(
        tables.read(spark, data_dir, "school_infra").groupBy(
            CENSUS_YEAR, *location_cols
        ),
        n="count(*)",
        rooms="coalesce(sum(nu_salas_existentes), 0)",
    )
    locations = tables.read(spark, data_dir, "stored_dim_local")
    known_locations = locations.selectExpr(*location_cols, "true AS is_known")
    is_complete = all_not_null(*location_cols)
    return aggregate(
        location_totals.join(known_locations.distinct(), location_cols, "left").groupBy(
            CENSUS_YEAR, "co_regiao"
        ),
        n_source="sum(n)",
        n_resolved="sum(IF(is_known, n, 0))",
        n_incomplete=f"sum(IF({is_complete}, 0, n))",
        n_unknown=f"sum(IF({is_complete} AND is_known IS NULL, n, 0))",
        rooms_source="sum(rooms)",
        rooms_resolved="sum(IF(is_known, rooms, 0))",
    )
