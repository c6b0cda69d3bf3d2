"""Build complete star schemas and publish them as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.dashboard.cards import count_schools
from starmart.census.models import (
    CENSUS_YEAR,
    ENROLMENT,
    INFRASTRUCTURE,
    INFRASTRUCTURE_FORMAT,
    SCHOOLS_ARCHIVE_MEMBER,
)
from starmart.model import ID, Star, StarModel
from starmart.operators.facts import flatten
from starmart.operators.frames import aggregate
from starmart.operators.integrity import referential_integrity_report
from starmart.plans import load_files, publish
from starmart.plans.load_archives import archives_to_report

# The loader is not census-specific; this model describes an order line items table.
ORDER_LINES = StarModel.from_config(
    {
        "dimensions": {
            "dim_status": {
                "fields": [
                    {"field": "l_returnflag", "type": "string"},
                    {"field": "l_linestatus", "type": "string"},
                ]
            },
            "dim_ship_day": {"fields": [{"field": "l_shipdate", "type": "date"}]},
            "dim_supply": {
                "fields": [
                    {"field": "l_partkey", "type": "bigint"},
                    {"field": "l_suppkey", "type": "bigint"},
                ]
            },
            "dim_supplier": {
                "fields": [
                    {"field": "l_suppkey", "type": "string", "as": "supplier_code"}
                ]
            },
        },
        "fact_columns": [
            {"field": "l_orderkey", "type": "bigint"},
            {"field": "l_linenumber", "type": "int"},
            {"field": "l_extendedprice", "type": "double"},
        ],
    }
)


def infrastructure_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a full refresh of nine dimensions and a fact table from the infrastructure files.

    Files may omit some model fields, but a file with none of them is rejected. Returns the
    stored star schema, denormalized.
    """
    files = tables.read_infrastructure_files(spark, data_dir)
    warehouse = tables.get_target_warehouse(spark, target, "infrastructure_star_load")
    load_files.replace_star_from_files(files, INFRASTRUCTURE, warehouse, require="any")
    return flatten(publish.read_star(warehouse.release()))


def enrolment_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage new enrolment files and append them to twelve dimensions and a fact table.

    A file missing any model field is rejected. Returns the stored star schema, denormalized.
    """
    files = tables.enrolment_files(spark, data_dir)
    warehouse = tables.get_target_warehouse(spark, target, "enrolment_star_load")
    load_files.append_files_to_star(files, ENROLMENT, warehouse, require="all")
    return flatten(publish.read_star(warehouse.release()))


def archives_to_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load yearly archives into a star schema and count schools, resuming any interrupted run."""
    return archives_to_report(
        tables.read(spark, data_dir, "year_archives"),
        SCHOOLS_ARCHIVE_MEMBER,
        INFRASTRUCTURE_FORMAT,
        INFRASTRUCTURE,
        yearly_overview,
        tables.get_target_warehouse(spark, target, "archives_to_dashboard"),
    )


def yearly_overview(star: Star) -> DataFrame:
    """Count all schools and those with internet by year, region and administration type."""
    group_cols = [CENSUS_YEAR, "co_regiao", "dependency"]
    return aggregate(
        count_schools(star, [*group_cols, "in_internet"]).groupBy(*group_cols),
        n_schools="sum(n_schools)",
        n_with_internet="sum(IF(in_internet = 1, n_schools, 0))",
    )


def publish_star_replace(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite a copy of the published star schema from the reports and return table statistics.

    For each dimension, ``n_facts`` counts the fact rows that reference it and ``n_used`` counts
    the distinct ids they reference.
    """
    warehouse = tables.get_target_warehouse(spark, target, "publish_star_replace")
    publish.import_star(tables.load_star(spark, data_dir), warehouse)
    reports = tables.read(spark, data_dir, "school_infra")
    star = publish.replace_star(reports, INFRASTRUCTURE, warehouse)
    is_dimension = f"table_name != '{INFRASTRUCTURE.fact_name}'"
    return referential_integrity_report(star).selectExpr(
        "table_name",
        "n_rows",
        "n_ids",
        f"IF({is_dimension}, n_matched, NULL) AS n_facts",
        f"IF({is_dimension}, n_used, NULL) AS n_used",
    )


def publish_star_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the reports to a copy of the published star schema, preserving existing rows and ids.

    The load is idempotent per ``load_id``, which identifies the delivery and by default is derived
    from its directory. Returns the full star schema, denormalized, with appended rows flagged.
    """
    published = tables.load_star(spark, data_dir)
    warehouse = tables.get_target_warehouse(spark, target, "publish_star_append")
    publish.import_star(published, warehouse)
    reports = tables.read(spark, data_dir, "school_infra")
    delivery = tables.read_delivery(spark, data_dir, "school_infra", load_id)
    star = publish.append_to_star(reports, INFRASTRUCTURE, warehouse, delivery)

    [max_existing_id] = published.fact.selectExpr(f"greatest(max({ID}), 0)").first()
    is_new = f"coalesce({ID} > {max_existing_id}, false)"
    return flatten(star).selectExpr(
        ID,
        f"IF({is_new}, NULL, {ID}) AS old_id",
        f"{is_new} AS is_new",
        f"* EXCEPT ({ID})",
    )


def custom_star_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "lineitem",
    model: StarModel = ORDER_LINES,
) -> DataFrame:
    """Build and write a star schema from any wide table and model, and return it denormalized."""
    warehouse = tables.get_target_warehouse(spark, target, "custom_star_load")
    source = tables.read(spark, data_dir, table)
    return flatten(publish.replace_star(source, model, warehouse))
