"""Fact constellations: multiple fact tables with shared dimensions, and drill-across reports.

A dimension is shared by all models that reference it by name. All tables are published atomically
in one release, so readers see either every fact on the same dimensions or the previous release.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from starmart.errors import ModelError, SourceError
from starmart.model import ID, Star, StarModel
from starmart.operators.dimensions import shared_members
from starmart.operators.facts import resolve_keys
from starmart.operators.frames import aggregate
from starmart.operators.integrity import require_valid_keys
from starmart.operators.numbering import number_stamped
from starmart.operators.totals import totals
from starmart.plans.publish import CONSTELLATION_NOTE, drop_star, pin_records
from starmart.plans.stage import drop_stage
from starmart.runtime import run_concurrently
from starmart.sources.warehouse import Release, Warehouse


def replace_constellation(
    sources: Sequence[tuple[DataFrame, StarModel]], warehouse: Warehouse
) -> dict[str, Star]:
    """Build one fact table per (source, model) pair, replacing the warehouse's existing stars.

    Each dimension is written once, with the members from all its sources. Nothing is published
    unless every fact passes key validation. Returns the stored stars keyed by fact table name.
    """
    spark = warehouse.spark
    models = [model for _, model in sources]
    _validate_shared_tables(models)
    records = run_concurrently(
        spark, [partial(pin_records, *source) for source in sources]
    )
    members = shared_members(
        [(df, model.dimensions) for df, model in zip(records, models)]
    )
    sizes = {name: dim.max_bytes for name, dim in members.items()}

    with warehouse.draft() as draft:
        drop_star(draft)
        drop_stage(draft)
        writes = [
            partial(draft.replace, name, dim.rows) for name, dim in members.items()
        ]
        dim_tables = dict(zip(members, run_concurrently(spark, writes)))

        def write_fact(df: DataFrame, model: StarModel) -> None:
            numbered = number_stamped(df)
            fact = resolve_keys(
                numbered, model, dim_tables, keep=[ID], sizes=sizes, distinct=True
            )
            stored_fact = draft.replace(model.fact_name, fact, model.partition_by)
            require_valid_keys(Star(model, dim_tables, stored_fact))

        run_concurrently(
            spark, [partial(write_fact, *args) for args in zip(records, models)]
        )
        configs = [model.to_config() for model in models]
        draft.notes[CONSTELLATION_NOTE] = {"models": configs, "sizes": sizes}
    return read_constellation(draft)


def read_constellation(release: Release) -> dict[str, Star]:
    """Return the stars in a release, keyed by fact table name."""
    if CONSTELLATION_NOTE not in release.notes:
        raise SourceError(
            f"{release.warehouse.folder.uri} holds no facts with shared dimensions"
        )
    metadata = release.notes[CONSTELLATION_NOTE]
    dim_tables = {name: release.table(name) for name in metadata["sizes"]}
    return {
        model.fact_name: Star(
            model, dim_tables, release.table(model.fact_name), metadata["sizes"]
        )
        for model in map(StarModel.from_config, metadata["models"])
    }


def drill_across(
    by: Sequence[str], *reports: tuple[Star, Mapping[str, str]]
) -> DataFrame:
    """Combine the ``totals`` of several stars into one row per group, each with its own measures.

    Facts are aggregated separately and never joined. Null grouping values match across facts. A
    fact's measures are null for groups in which it has no rows.
    """
    unioned, *others = (totals(star, by, **measures) for star, measures in reports)
    for other in others:
        unioned = unioned.unionByName(other, allowMissingColumns=True)
    measure_names = [name for _, measures in reports for name in measures]
    return aggregate(
        unioned.groupBy(*by), **{name: f"sum({name})" for name in measure_names}
    )


def _validate_shared_tables(models: Sequence[StarModel]) -> None:
    dimensions = dict.fromkeys(
        dimension for model in models for dimension in model.dimensions
    )
    names = [dimension.name for dimension in dimensions] + [
        model.fact_name for model in models
    ]
    if conflicts := sorted({name for name in names if names.count(name) > 1}):
        raise ModelError(f"the models mean different tables by {', '.join(conflicts)}")
