"""Parquet input tables for the census jobs, each located at ``<data_dir>/<name>.parquet``.

``school_infra``, ``school_enrolment``
    Typed reports, nominally one per school and year. Rows sharing a ``record_id`` are duplicates.
``infra_text``
    Infrastructure records with all fields as strings, keyed by ``line_id``.
``infra_files``, ``enrolment_files``, ``year_archives``
    Landed files, one per row, with their binary content.
``stored_fact``, ``stored_dim_local``, ``stored_dim_codes``
    A previously published infrastructure star schema, with all code dimensions in one table.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.census import models
from starmart.errors import SourceError
from starmart.model import ID, Star, to_ddl, make_fields
from starmart.runtime import new_scratch_path
from starmart.sources.delimited import LandedFiles
from starmart.sources.delivery import Delivery
from starmart.sources.landing import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    CONTENT,
    LANDED_SCHEMA,
    PATH,
    YEAR,
    single_row_batch_session,
    read_landed,
)
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Cap the micro-batch size so that an interruption while processing a backlog loses little work.
_MAX_BATCH_BYTES = 1 << 40

_INFRA = models.INFRASTRUCTURE
_REPORT_DDL = "record_id bigint, reported_at timestamp, co_entidade bigint"
_TEXT_FIELDS = make_fields(
    "string", [models.SCHOOL_ID, *(field.name for field in _INFRA.fields)]
)
_ENROLMENT_INT_FIELDS = make_fields(
    "int", [*models.ENROLMENT_CODES, *models.ENROLMENT_MEASURES]
)

SCHEMAS = {
    "school_infra": (
        f"{_REPORT_DDL}, co_entidade_anterior bigint, no_entidade string, {to_ddl(_INFRA.fields)},"
        " ds_observacao string"
    ),
    "school_enrolment": (
        f"{_REPORT_DDL}, nu_ano_censo int, no_uf string, sg_uf string, co_uf int,"
        f" no_municipio string, co_municipio int, {to_ddl(_ENROLMENT_INT_FIELDS)}"
    ),
    "infra_text": f"line_id bigint, {to_ddl(_TEXT_FIELDS)}",
    "infra_files": LANDED_SCHEMA,
    "enrolment_files": LANDED_SCHEMA,
    "year_archives": LANDED_SCHEMA,
    "stored_fact": f"id bigint, {to_ddl(_INFRA.fact_columns + make_fields('bigint', _INFRA.keys))}",
    "stored_dim_local": f"{to_ddl(models.LOCATION.fields)}, id bigint",
    "stored_dim_codes": "id bigint, field_name string, code int",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if any. Fails fast if the table is missing."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    path = f"{data_dir}/{name}.parquet"
    try:
        return (
            read_landed(spark, path) if _is_file_table(name) else reader.parquet(path)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SourceError(f"{data_dir} has no table {name}") from error


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving Parquet files."""
    read(spark, data_dir, name)
    # A glob pattern allows the path to be either a single file or a directory.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    session = single_row_batch_session(spark) if _is_file_table(name) else spark
    reader = session.readStream.options(
        maxBytesPerTrigger=_MAX_BATCH_BYTES, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.schema(SCHEMAS[name]).parquet(path_glob)


def read_delivery(
    spark: SparkSession, data_dir: str, name: str, load_id: str | None
) -> Delivery:
    """Return a table's current files as one delivery, identified by ``load_id`` or else by path."""
    return Delivery.of_files(spark, f"{data_dir}/{name}.parquet", load_id)


def read_infrastructure_files(spark: SparkSession, data_dir: str) -> LandedFiles:
    """Read the landed infrastructure files."""
    landed = read(spark, data_dir, "infra_files").select(PATH, YEAR, CONTENT)
    return LandedFiles(landed, models.INFRASTRUCTURE_FORMAT)


def enrolment_files(spark: SparkSession, data_dir: str) -> LandedFiles:
    """Read the landed enrolment CSV files, ignoring other files in the same directory."""
    landed = read(spark, data_dir, "enrolment_files").select(PATH, YEAR, CONTENT)
    csv_files = landed.filter(f"endswith({PATH}, '{models.ENROLMENT_SUFFIX}')")
    return LandedFiles(csv_files, models.ENROLMENT_FORMAT)


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the nine dimension tables of the previously published star schema."""
    codes = read(spark, data_dir, "stored_dim_codes")
    dimensions = {models.LOCATION.name: read(spark, data_dir, "stored_dim_local")}
    for name in models.INFRASTRUCTURE_CODES:
        members = codes.filter(f"field_name = '{name}'")
        dimensions[f"dim_{name}"] = members.selectExpr(f"code AS {name}", ID)
    return dimensions


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Load the published star schema. Parquet enforces no constraints, so keys may be invalid."""
    return Star(
        _INFRA, read_dimensions(spark, data_dir), read(spark, data_dir, "stored_fact")
    )


def resolve_target_dir(spark: SparkSession, target: str | None, job_name: str) -> str:
    """Return ``target``, or a new path under the shared scratch directory if it is None."""
    if target is None:
        target = new_scratch_path(spark, job_name)
        log.info("%s writes to %s", job_name, target)
    return str(target)


def get_target_warehouse(
    spark: SparkSession, target: str | None, job_name: str
) -> Warehouse:
    return Warehouse(spark, resolve_target_dir(spark, target, job_name))


def _is_file_table(name: str) -> bool:
    return SCHEMAS.get(name) == LANDED_SCHEMA
