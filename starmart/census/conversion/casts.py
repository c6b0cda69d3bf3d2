"""Type inference and lenient or strict casting for untyped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import INFRASTRUCTURE, SCHOOL_ID_FIELD
from starmart.operators.conform import FAILURES_COLUMN, conform_to_schema
from starmart.operators.profile import infer_types
from starmart.plans.quarantine import convert_or_quarantine

LINE_ID = "line_id"


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all its values and count those that require a wider type."""
    raw_df = tables.read(spark, data_dir, "infra_text").drop(LINE_ID)
    return infer_types(raw_df, raw_df.columns)


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the model's fields leniently: invalid values become null, counted in ``n_failed``."""
    typed_df = conform_to_schema(
        tables.read(spark, data_dir, "infra_text"),
        (SCHOOL_ID_FIELD, *INFRASTRUCTURE.fields),
        keep=[LINE_ID],
        on_bad_value="list",
    )
    return typed_df.selectExpr("*", f"size({FAILURES_COLUMN}) AS n_failed").drop(
        FAILURES_COLUMN
    )


def cast_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast strictly: write valid records, quarantine the rest and return the invalid values."""
    raw_df = tables.read(spark, data_dir, "infra_text")
    warehouse = tables.get_target_warehouse(spark, target, "cast_quarantine")
    return convert_or_quarantine(raw_df, INFRASTRUCTURE.fields, LINE_ID, warehouse)
