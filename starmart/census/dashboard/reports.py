"""Dashboard cards and precomputed aggregates over the stored star schema, for one or all years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.dashboard import cards
from starmart.census.models import CATEGORY_COLUMNS, CENSUS_YEAR
from starmart.functions.sql import literal_array
from starmart.model import Star
from starmart.operators.totals import cube_totals, rollup_totals, with_share

FILTERS = (CENSUS_YEAR, "co_regiao", *CATEGORY_COLUMNS, "in_internet")
AREA_LEVELS = {"region": "co_regiao", "state": "co_uf", "municipality": "co_municipio"}


def latest_census_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest census year in the fact table."""
    fact = tables.read(spark, data_dir, "stored_fact")
    return fact.selectExpr(f"max({CENSUS_YEAR}) AS latest_year")


def total_schools(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count the school records in the fact table."""
    return _load_star(spark, data_dir, year).fact.selectExpr("count(*) AS n_schools")


def schools_by_region_dependency(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count schools by region and administration type, for the links of a Sankey diagram."""
    return cards.count_schools(
        _load_star(spark, data_dir, year), ["co_regiao", "dependency"]
    )


def schools_by_region(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count schools by region, grouping those with an unknown location under null."""
    return cards.count_schools(_load_star(spark, data_dir, year), ["co_regiao"])


def schools_by_dependency(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute the count and share of schools by administration type."""
    counts = cards.count_schools(_load_star(spark, data_dir, year), ["dependency"])
    return with_share(counts, "n_schools")


def schools_by_computer_count(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count schools by their exact number of computers."""
    return cards.count_schools(_load_star(spark, data_dir, year), ["nu_computador"])


def schools_by_internet(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count schools by internet access: yes (1), no (0) or unreported (null)."""
    return cards.count_schools(_load_star(spark, data_dir, year), ["in_internet"])


def top_municipalities(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the ten municipalities with the most schools."""
    counts = cards.count_schools(_load_star(spark, data_dir, year), ["co_municipio"])
    return cards.rank_municipalities(counts)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute all eight cards in one fact table scan and write them to ``dashboard_cards``."""
    warehouse = tables.get_target_warehouse(spark, target, "dashboard_refresh")
    return cards.refresh_cards(tables.load_star(spark, data_dir), warehouse)


def location_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly school, room, computer and staff totals from municipality to country level."""
    measures = {
        "n_schools": "count(*)",
        "n_rooms": "sum(nu_salas_existentes)",
        "n_rooms_used": "sum(nu_salas_utilizadas)",
        "n_computers": "sum(nu_computador)",
        "n_staff": "sum(nu_funcionarios)",
    }
    area_cols = list(AREA_LEVELS.values())
    totals = rollup_totals(
        tables.load_star(spark, data_dir), [CENSUS_YEAR], area_cols, **measures
    )
    level_expr = f"{literal_array(['country', *AREA_LEVELS])}[depth] AS area_level"
    return totals.selectExpr(CENSUS_YEAR, level_expr, *area_cols, *measures)


def dashboard_filter_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a cube of totals over all filter columns so cards can avoid scanning the fact table."""
    star = tables.load_star(spark, data_dir)
    totals = cube_totals(
        star, FILTERS, n_schools="count(*)", n_computers="sum(nu_computador)"
    )
    warehouse = tables.get_target_warehouse(spark, target, "dashboard_filter_totals")
    return warehouse.save("filter_totals", totals)


def _load_star(spark: SparkSession, data_dir: str, year: int | None) -> Star:
    return cards.filter_by_year(tables.load_star(spark, data_dir), year)
