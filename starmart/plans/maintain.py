"""Maintenance jobs for stored dimensions and period-partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starmart.errors import IntegrityError
from starmart.functions.sql import all_not_null
from starmart.model import ID, Dimension, Star
from starmart.operators.conform import conform_to_schema
from starmart.operators.dimensions import build_dimensions, new_members
from starmart.operators.facts import flatten
from starmart.operators.frames import aggregate
from starmart.operators.history import Timeline, latest_per_key
from starmart.operators.lookup import Lookup, join_lookups, fits_broadcast
from starmart.plans.buckets import BucketedTable
from starmart.runtime import materialize, run_concurrently
from starmart.sources.warehouse import Draft, Warehouse


def store_dimensions(
    source: DataFrame, dimensions: Sequence[Dimension], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Build dimensions from a wide table, write one table each and return the stored tables."""
    fields = list(dict.fromkeys(field for dim in dimensions for field in dim.fields))
    dim_tables = build_dimensions(conform_to_schema(source, fields), dimensions)
    with warehouse.draft() as draft:
        writes = [
            partial(draft.replace, name, table) for name, table in dim_tables.items()
        ]
        return dict(zip(dim_tables, run_concurrently(warehouse.spark, writes)))


def merge_dimension(
    source: DataFrame, dimension: Dimension, warehouse: Warehouse
) -> DataFrame:
    """Insert new members into a stored dimension, with surrogate keys above the current maximum.

    Returns the merged table. The merge is idempotent.
    """
    name = dimension.name
    with warehouse.draft() as draft:
        existing = {name: draft.table(name)} if name in draft else {}
        inserts = new_members(
            conform_to_schema(source, dimension.fields), [dimension], existing
        )[name]
        if inserts.n_rows or not existing:
            draft.append(name, inserts.rows)
        merged = draft.table(name)
        n_rows, n_ids = aggregate(
            merged, n_rows="count(*)", n_ids=f"count(DISTINCT {ID})"
        ).first()
        if n_rows != n_ids:
            raise IntegrityError(
                f"{name} has {n_rows - n_ids} rows with a null or repeated id"
            )
    return merged


def combine_dimensions(
    star: Star, names: Sequence[str], into: str, warehouse: Warehouse
) -> Star:
    """Rewrite the fact, replacing several foreign keys with one to the junk dimension ``into``.

    The new dimension has one member per observed combination. Null or unmatched keys yield null
    attributes, so the new foreign key is never null.
    """
    model = star.model
    old_dims = [model.dimension(name) for name in names]
    combined = Dimension(
        into, tuple(dict.fromkeys(f for dim in old_dims for f in dim.fields))
    )
    old_keys = [dim.key for dim in old_dims]
    # Denormalize only the distinct key combinations, so the fact itself needs a single lookup.
    combinations = (
        star.fact.select(*old_keys).distinct().selectExpr("*", "array(*) AS _keys")
    )
    flattened = materialize(flatten(replace(star, fact=combinations), old_dims))
    with warehouse.draft() as draft:
        members = draft.replace(into, build_dimensions(flattened, [combined])[into])
        key_map = join_lookups(
            flattened, Lookup(members, combined.columns, match_nulls=True)
        ).selectExpr(
            *(f"_keys[{index}] AS {key}" for index, key in enumerate(old_keys)),
            f"{ID} AS {combined.key}",
        )
        rekeyed = join_lookups(
            star.fact, Lookup(key_map, old_keys, match_nulls=True)
        ).drop(*old_keys)
        fact = draft.replace(model.fact_name, rekeyed, model.partition_by)
    other_dims = [dim for dim in model.dimensions if dim not in old_dims]
    dim_tables = {dim.name: star.dimensions[dim.name] for dim in other_dims}
    return Star(
        replace(model, dimensions=(*other_dims, combined)),
        {**dim_tables, into: members},
        fact,
    )


def overwrite_period(
    corrected: DataFrame,
    table: str,
    period: str,
    value: int | None,
    warehouse: Warehouse,
) -> None:
    """Overwrite one period's partition with ``corrected``, leaving other partitions untouched."""
    with warehouse.draft() as draft:
        draft.replace_partitions(table, corrected, period, [value])


def upsert(
    batch: DataFrame,
    batch_id: str,
    timeline: Timeline,
    table: str,
    warehouse: Warehouse,
) -> None:
    """Upsert reports into a table, keeping only the latest one per entity and period.

    Only the buckets affected by the batch are read and rewritten. Rows with a null entity or
    period go to the table ``<table>_quarantine``. A previously merged ``batch_id`` is skipped.
    """
    has_key = all_not_null(*timeline.grain)
    with warehouse.draft() as draft:
        merged_batches = draft.notes.setdefault("upserts", {}).setdefault(table, [])
        if batch_id not in merged_batches:
            merged_batches.append(batch_id)
            writes = [
                partial(_merge_reports, draft, batch.filter(has_key), timeline, table),
                partial(
                    draft.append,
                    f"{table}_quarantine",
                    batch.filter(f"NOT ({has_key})"),
                ),
            ]
            run_concurrently(warehouse.spark, writes)


def _merge_reports(
    draft: Draft, reports: DataFrame, timeline: Timeline, table: str
) -> None:
    grain = timeline.grain
    target = BucketedTable(draft, table, timeline)
    deduplicate = partial(latest_per_key, key=grain, order_by=timeline.order_by)
    if table not in draft:
        target.append(deduplicate(reports))
        return

    keys = materialize(reports.select(*grain).distinct())
    affected_buckets = target.touched_by(keys)
    existing = target.read(affected_buckets)
    if fits_broadcast(keys):
        # Broadcast the batch keys so that unmatched existing rows skip the deduplication shuffle.
        matched = existing.join(broadcast(keys), grain, "left_semi")
        unmatched = existing.join(broadcast(keys), grain, "left_anti")
        merged = deduplicate(reports.unionByName(matched)).unionByName(unmatched)
    else:
        merged = deduplicate(reports.unionByName(existing))
    target.replace(affected_buckets, merged)
