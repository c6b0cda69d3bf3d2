"""Apply corrected reports to tables partitioned by census year."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.census.models import (
    CENSUS_YEAR,
    INFRASTRUCTURE,
    LOCATION,
    SCHOOL_ID,
    SCHOOL_YEARS,
)
from starmart.model import StarModel
from starmart.operators.facts import build_fact
from starmart.operators.frames import aggregate
from starmart.plans.maintain import overwrite_period, upsert
from starmart.sources.warehouse import Warehouse

LOCATION_FACT_TABLE = "fact"
SCHOOL_YEAR_TABLE = "school_years"

_LOCATION_MODEL = StarModel((LOCATION,), INFRASTRUCTURE.fact_columns)
_MODEL_COLUMNS = [field.name for field in INFRASTRUCTURE.fields]


def write_location_fact(
    reports: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> None:
    """Store the reports' measures and location keys by year, unless that fact exists already."""
    if LOCATION_FACT_TABLE not in warehouse.release():
        warehouse.save(
            LOCATION_FACT_TABLE, _build_location_fact(reports, locations), CENSUS_YEAR
        )


def overwrite_year_partition(
    corrections: DataFrame, year: int | None, locations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite one year's partition with corrected reports and return totals for every year.

    If ``year`` is None, nothing is overwritten and only the totals are computed.
    """
    if year is not None:
        overwrite_period(
            _build_location_fact(corrections, locations),
            LOCATION_FACT_TABLE,
            CENSUS_YEAR,
            year,
            warehouse,
        )
    return aggregate(
        warehouse.table(LOCATION_FACT_TABLE).groupBy(CENSUS_YEAR),
        n_rows="count(*)",
        n_located=f"count({LOCATION.key})",
        n_rooms="sum(nu_salas_existentes)",
        was_replaced="false" if year is None else f"{CENSUS_YEAR} <=> {year:d}",
    )


def upsert_reports(batches: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Upsert named batches of reports into a table keyed by school and year, and return it.

    The latest report replaces the entire row, regardless of batch order or duplicate deliveries.
    """
    for batch_name, batch in batches.items():
        reports = batch.select(SCHOOL_ID, *SCHOOL_YEARS.order_by, *_MODEL_COLUMNS)
        upsert(reports, batch_name, SCHOOL_YEARS, SCHOOL_YEAR_TABLE, warehouse)
    return warehouse.table(SCHOOL_YEAR_TABLE).select(
        SCHOOL_ID, "record_id", *_MODEL_COLUMNS
    )


def _build_location_fact(reports: DataFrame, locations: DataFrame) -> DataFrame:
    return build_fact(reports, _LOCATION_MODEL, {LOCATION.name: locations})
