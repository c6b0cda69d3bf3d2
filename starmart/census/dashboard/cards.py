"""Dashboard metrics for any infrastructure star schema, independent of its storage.

The fact table has no school ID, so school counts are fact row counts: a school is counted once
for each year it reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmart.census.models import CENSUS_YEAR, DEPENDENCY_LABELS
from starmart.functions.labels import decode
from starmart.model import Star
from starmart.operators.frames import aggregate, with_position_and_previous, union_all
from starmart.operators.totals import breakdowns, totals
from starmart.runtime import materialize
from starmart.sources.warehouse import Warehouse

CARDS_TABLE = "dashboard_cards"
TOP_MUNICIPALITIES = 10

_BREAKDOWNS = {
    "years": [CENSUS_YEAR],
    "region_dependency": ["co_regiao", "tp_dependencia"],
    "region": ["co_regiao"],
    "dependency": ["tp_dependencia"],
    "computers": ["nu_computador"],
    "internet": ["in_internet"],
    "top_municipalities": ["co_municipio"],
}


def filter_by_year(star: Star, year: int | None) -> Star:
    """Filter the fact table to one census year, or keep all years if ``year`` is None."""
    if year is None:
        return star
    return replace(star, fact=star.fact.filter(f"{CENSUS_YEAR} = {year:d}"))


def count_schools(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_schools`` by model fields or by ``dependency``, the administration type label."""
    fields = ["tp_dependencia" if name == "dependency" else name for name in group_cols]
    counts = totals(star, fields, n_schools="count(*)")
    if "dependency" not in group_cols:
        return counts
    # Several codes have no label, so re-aggregate to merge their groups.
    return aggregate(
        with_dependency_label(counts).groupBy(*group_cols), n_schools="sum(n_schools)"
    )


def with_dependency_label(df: DataFrame) -> DataFrame:
    """Add a ``dependency`` column with the label for ``tp_dependencia``."""
    return df.withColumn("dependency", decode("tp_dependencia", DEPENDENCY_LABELS))


def rank_municipalities(counts: DataFrame, k: int = TOP_MUNICIPALITIES) -> DataFrame:
    """Return the top ``k`` municipalities by school count, with their rank in ``position``.

    Ties are broken by the lower municipality code.
    """
    non_null_df = counts.filter("co_municipio IS NOT NULL").select(
        "co_municipio", "n_schools"
    )
    top_df = non_null_df.orderBy(desc("n_schools"), "co_municipio").limit(k)
    return with_position_and_previous(top_df, ["-n_schools", "co_municipio"]).select(
        "position", *non_null_df.columns
    )


def compute_cards(star: Star) -> DataFrame:
    """Compute all eight cards in one scan, as ``(card, item, subitem, figure)`` rows."""
    counts = materialize(breakdowns(star, _BREAKDOWNS, n_schools="count(*)"))
    null_item = "string(NULL) AS item"
    null_subitem = "string(NULL) AS subitem"

    kpis = aggregate(
        counts.filter("breakdown = 'years'"),
        latest_year=f"bigint(max({CENSUS_YEAR}))",
        total_schools="coalesce(sum(n_schools), 0)",
    )
    kpi_cards = kpis.unpivot([], None, "card", "figure").selectExpr(
        "*", null_item, null_subitem
    )

    # Columns outside a breakdown's grouping set are null.
    item_expr = "string(coalesce(co_regiao, nu_computador, in_internet))"
    chart_counts = with_dependency_label(
        counts.filter("breakdown NOT IN ('years', 'top_municipalities')")
    )
    chart_rows = chart_counts.selectExpr(
        "breakdown AS card",
        f"IF(breakdown = 'dependency', dependency, {item_expr}) AS item",
        "IF(breakdown = 'region_dependency', dependency, NULL) AS subitem",
        "n_schools",
    )
    chart_cards = aggregate(
        chart_rows.groupBy("card", "item", "subitem"), figure="sum(n_schools)"
    )

    ranking_card = rank_municipalities(counts).selectExpr(
        "'top_municipalities' AS card",
        "string(co_municipio) AS item",
        null_subitem,
        "n_schools AS figure",
    )
    return union_all([chart_cards, kpi_cards, ranking_card])


def refresh_cards(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the cards table with the output of ``compute_cards``."""
    return warehouse.save(CARDS_TABLE, compute_cards(star))
