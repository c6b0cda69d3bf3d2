"""Inspect, read and stage delimited files whose schema drifts from year to year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import ENROLMENT
from starmart.operators.frames import union_all
from starmart.operators.profile import (
    non_null_counts,
    table_summary,
    with_inferred_types,
)
from starmart.plans.stage import stage_as_parquet, stage_typed
from starmart.sources import inventory
from starmart.sources.delimited import IS_SEPARATED
from starmart.sources.landing import YEAR

# School identity and location columns, followed by a few present only in some files or years.
OVERVIEW_COLUMNS = (
    "nu_ano_censo",
    "co_entidade",
    "no_entidade",
    "no_uf",
    "no_municipio",
    "co_municipio",
    "in_banheiro",
    "qt_mat_bas",
    "qt_mat_bas_indigena",
    "in_item_003",
    "in_item_020",
)


def csv_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the raw header columns of each infrastructure file."""
    return inventory.header_fields(tables.read_infrastructure_files(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows, columns and malformed lines (too few or too many fields)."""
    return inventory.file_shapes(tables.read_infrastructure_files(spark, data_dir))


def schema_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added, retained or dropped in each census year, to inform modelling."""
    return inventory.detect_schema_drift(
        tables.read_infrastructure_files(spark, data_dir)
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which enrolment files a strict load would accept and which columns the rest lack."""
    required_cols = [field.source for field in ENROLMENT.fields]
    files = tables.enrolment_files(spark, data_dir)
    return inventory.check_file_columns(files, required_cols, "all").drop("n_columns")


def csv_glob_scan(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = OVERVIEW_COLUMNS
) -> DataFrame:
    """Read all enrolment files into one DataFrame of strings, aligned by column name."""
    return tables.enrolment_files(spark, data_dir).records(columns).drop(YEAR)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the infrastructure files, casting each to its narrowest lossless type.

    Intended for exploring the data before a model is defined. Files whose header cannot be split
    on the delimiter are skipped.
    """
    files = tables.read_infrastructure_files(spark, data_dir)
    raw_df = files.records_as_named(IS_SEPARATED)
    return with_inferred_types(raw_df, keep=raw_df.columns[: len(files.file_columns)])


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files and archives duplicated under another path, which loads would double-count."""
    table_names = ("infra_files", "enrolment_files", "year_archives")
    return inventory.find_duplicate_files(
        union_all(tables.read(spark, data_dir, name) for name in table_names)
    )


def parquet_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage all columns of the enrolment files as Parquet and return non-null counts per column.

    ``target`` must not exist yet.
    """
    files = tables.enrolment_files(spark, data_dir)
    staged_df = stage_as_parquet(
        files, tables.resolve_target_dir(spark, target, "parquet_stage")
    )
    return non_null_counts(
        staged_df.drop(*staged_df.columns[: len(files.file_columns)])
    )


def typed_folder_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the enrolment files as one Parquet table with an inferred schema and summarize it.

    Each column is cast to the narrowest of int, bigint, double and string that is lossless
    across all files. ``target`` must not exist yet.
    """
    target_dir = tables.resolve_target_dir(spark, target, "typed_folder_stage")
    return table_summary(
        stage_typed(tables.enrolment_files(spark, data_dir), target_dir)
    )
