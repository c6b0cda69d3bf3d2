"""Structured Streaming jobs for the census.

Each job processes the data that arrived in its source table since the last run with the same
``target``, then stops and returns the stored result. Run it on a schedule, or call the underlying
``starmart.streaming`` function with an ``interval`` to run it continuously.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.dashboard.cards import with_dependency_label
from starmart.census.models import (
    CENSUS_YEAR,
    INFRASTRUCTURE,
    INFRASTRUCTURE_FORMAT,
    SCHOOL_ID_FIELD,
    SCHOOL_YEARS,
)
from starmart.functions.sql import utc_date
from starmart.model import Field
from starmart.operators.facts import flatten
from starmart.plans.publish import read_star
from starmart.streaming import ingest, totals

# Streamed fact rows keep their record ID so each can be traced back to its submission.
INFRASTRUCTURE_WITH_RECORD_ID = replace(
    INFRASTRUCTURE,
    fact_columns=(Field("record_id", "bigint"), *INFRASTRUCTURE.fact_columns),
)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage typed records from incoming infrastructure files, processing each file exactly once."""
    warehouse = tables.get_target_warehouse(spark, target, "stream_file_ingest")
    ingest.ingest_files(
        tables.read_stream(spark, data_dir, "infra_files"),
        INFRASTRUCTURE_FORMAT,
        (SCHOOL_ID_FIELD, *INFRASTRUCTURE.fields),
        warehouse,
        recognised_by=INFRASTRUCTURE.fields,
    ).awaitTermination()
    return warehouse.table(ingest.LANDED_RECORDS)


def stream_star_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append streamed reports to the infrastructure star schema and return it denormalized."""
    warehouse = tables.get_target_warehouse(spark, target, "stream_star_append")
    reports = tables.read_stream(spark, data_dir, "school_infra")
    ingest.stream_to_star(
        reports, INFRASTRUCTURE_WITH_RECORD_ID, warehouse
    ).awaitTermination()
    return flatten(read_star(warehouse.release()))


def stream_dashboard_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain school counts by year, region and administration type, deduplicating redeliveries."""
    warehouse = tables.get_target_warehouse(spark, target, "stream_dashboard_counts")
    group_cols = [CENSUS_YEAR, "co_regiao", "dependency"]
    reports = with_dependency_label(tables.read_stream(spark, data_dir, "school_infra"))
    totals.stream_deduplicated_totals(
        reports.select("record_id", *group_cols, "in_internet"),
        group_cols,
        {"n_schools": "count(*)", "n_with_internet": "count_if(in_internet = 1)"},
        warehouse,
        "school_counts",
    ).awaitTermination()
    return warehouse.table("school_counts")


def stream_current_enrolment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain enrolment totals by state and year, with corrections superseding earlier reports."""
    warehouse = tables.get_target_warehouse(spark, target, "stream_current_enrolment")
    columns = [
        *SCHOOL_YEARS.grain,
        *SCHOOL_YEARS.order_by,
        "co_uf",
        "qt_mat_bas",
        "qt_doc_bas",
    ]
    totals.stream_latest_report_totals(
        tables.read_stream(spark, data_dir, "school_enrolment").select(*columns),
        SCHOOL_YEARS,
        [CENSUS_YEAR, "co_uf"],
        {
            "n_schools": "count(*)",
            "n_students": "coalesce(sum(qt_mat_bas), 0)",
            "n_teachers": "coalesce(sum(qt_doc_bas), 0)",
        },
        warehouse,
        "enrolment_totals",
    ).awaitTermination()
    return warehouse.table("enrolment_totals")


def stream_daily_submissions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count total and overdue (earlier census year) submissions by UTC day and region."""
    warehouse = tables.get_target_warehouse(spark, target, "stream_daily_submissions")
    reports = tables.read_stream(spark, data_dir, "school_infra")
    totals.stream_totals(
        reports.selectExpr(
            f"{utc_date('reported_at')} AS report_day", "co_regiao", CENSUS_YEAR
        ),
        ["report_day", "co_regiao"],
        {
            "n_rows": "count(*)",
            "n_overdue": f"count_if({CENSUS_YEAR} < year(report_day))",
        },
        warehouse,
        "daily_submissions",
    ).awaitTermination()
    return warehouse.table("daily_submissions")
