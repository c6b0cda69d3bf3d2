"""Recommend a model for a new year's files, whose schema differs from that of other years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.plans.advice import recommend_model, store_advice

# Census column prefixes: co_ (code), tp_ (category), in_ (flag), nu_ (number), qt_ (quantity).
NAME_PREFIXES = {
    "co_": "code",
    "tp_": "code",
    "in_": "code",
    "nu_": "measure",
    "qt_": "measure",
}


def suggest_star_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recommend a role, data type, dimension and parent level for each infrastructure column.

    The corresponding model, ready to edit and load, is saved with the recommendations in
    ``target``. Read it with ``plans.advice.read_proposed_model``.
    """
    recommendations = recommend_model(
        tables.read_infrastructure_files(spark, data_dir), NAME_PREFIXES
    )
    return store_advice(
        recommendations,
        tables.get_target_warehouse(spark, target, "suggest_star_model"),
    )
