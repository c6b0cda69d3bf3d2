"""Replace, append to and read a star schema in a warehouse.

The dimensions and the fact belong to one release, which is published atomically after the keys
of the written tables have been validated. Readers see the old star or the new one, never a mix.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starmart.errors import ModelError, SourceError
from starmart.model import ID, Star, StarModel
from starmart.operators.conform import OnBadValue, conform_to_schema
from starmart.operators.dimensions import new_members, next_free_ids
from starmart.operators.facts import resolve_keys
from starmart.operators.integrity import require_valid_keys
from starmart.operators.lookup import sizes_in_memory
from starmart.operators.numbering import number_stamped, with_row_position
from starmart.plans.stage import drop_stage
from starmart.runtime import materialize, run_concurrently
from starmart.sources.delivery import Delivery
from starmart.sources.warehouse import Draft, Release, Warehouse

CONSTELLATION_NOTE = "constellation"
_STAR_NOTE = "star"


def read_star(release: Release) -> Star:
    """Return the star in a release, with the model it was built from."""
    if _STAR_NOTE not in release.notes:
        raise SourceError(f"{release.warehouse.folder.uri} holds no published star")
    metadata = release.notes[_STAR_NOTE]
    model = StarModel.from_config(metadata["model"])
    fact = release.table(model.fact_name)
    return Star(model, _read_dimension_tables(release, model), fact, metadata["sizes"])


def replace_star(
    source: DataFrame,
    model: StarModel,
    warehouse: Warehouse,
    *,
    on_bad_value: OnBadValue = "error",
) -> Star:
    """Build ``model`` from any wide table, replacing the warehouse's existing star.

    A value that cannot be cast to its field's type fails the load, unless ``on_bad_value`` is "null".
    """
    records = pin_records(source, model, on_bad_value)
    with warehouse.draft() as draft:
        drop_star(draft)
        drop_stage(draft)
        extend_star(draft, records, model)
    return read_star(draft)


def append_to_star(
    source: DataFrame,
    model: StarModel,
    warehouse: Warehouse,
    load_id: str | Delivery,
    *,
    on_bad_value: OnBadValue = "error",
) -> Star:
    """Append a delivery to the star, creating it if needed. Existing members and rows never change.

    ``load_id`` is the idempotency key: a delivery that is already loaded is skipped, so an
    interrupted job can safely be rerun. Reusing a name with different files raises an error.
    """
    delivery = Delivery.of(load_id)
    with warehouse.draft() as draft:
        metadata = draft.notes.get(_STAR_NOTE, {})
        fingerprints = dict.fromkeys(metadata.get("loads", ()), "") | metadata.get(
            "fingerprints", {}
        )
        if not delivery.repeats(fingerprints.get(delivery.name)):
            extend_star(draft, pin_records(source, model, on_bad_value), model)
            draft.notes[_STAR_NOTE]["loads"].append(delivery.name)
            draft.notes[_STAR_NOTE].setdefault("fingerprints", {})[
                delivery.name
            ] = delivery.fingerprint
    return read_star(draft)


def import_star(star: Star, warehouse: Warehouse, *, verify: bool = False) -> None:
    """Copy an externally built star into the warehouse, unless it already has one.

    Invalid keys are copied as is, or rejected if ``verify`` is set. Future members get ids above
    every foreign key in the fact, so an orphan key can never match a new member by accident.
    """
    model, spark = star.model, warehouse.spark
    with warehouse.draft() as draft:
        if _STAR_NOTE in draft.notes:
            return
        writes = [
            partial(draft.replace, name, table)
            for name, table in star.dimensions.items()
        ]
        write_fact = partial(
            draft.replace, model.fact_name, star.fact, model.partition_by
        )
        fact, *stored_dims = run_concurrently(spark, [write_fact, *writes])
        dim_tables = dict(zip(star.dimensions, stored_dims))
        if verify:
            require_valid_keys(Star(model, dim_tables, fact))
        min_next_ids, next_ids, sizes = run_concurrently(
            spark,
            [
                fact.selectExpr(
                    *(f"greatest(max({c}) + 1, 0)" for c in [*model.keys, ID])
                ).first,
                partial(next_free_ids, dim_tables),
                partial(sizes_in_memory, dim_tables),
            ],
        )
        for name, next_id in zip(model.table_names, min_next_ids):
            next_ids[name] = max(next_id, next_ids.get(name, 0))
        draft.notes[_STAR_NOTE] = _build_star_note(
            model, next_ids, sizes, own_members=False
        )


def drop_star(draft: Draft) -> None:
    """Drop the current star or constellation from a draft, regardless of its model."""
    configs = draft.notes.pop(CONSTELLATION_NOTE, {}).get("models", [])
    if metadata := draft.notes.pop(_STAR_NOTE, None):
        configs.append(metadata["model"])
    for config in configs:
        for name in StarModel.from_config(config).table_names:
            draft.drop(name)


def extend_star(draft: Draft, records: DataFrame, model: StarModel) -> int:
    """Append new dimension members, then fact rows, and return the number of fact rows added.

    ``records`` must come from ``pin_records``, or likewise be materialized with row positions. The
    existing fact is not read, so the cost scales with the size of the delivery and the dimensions.
    """
    if CONSTELLATION_NOTE in draft.notes:
        raise ModelError(
            "the warehouse holds facts with shared dimensions; replace them instead"
        )
    metadata = draft.notes.setdefault(
        _STAR_NOTE, _build_star_note(model, {}, {}, own_members=True)
    )
    if StarModel.from_config(metadata["model"]) != model:
        raise ModelError("the stored star has another model; replace it instead")
    spark = draft.warehouse.spark
    next_ids = metadata["next_ids"]
    sizes = metadata["sizes"]
    first_fact_id = max(next_ids.get(model.fact_name, 1), 1)

    existing = _read_dimension_tables(draft, model)
    additions, numbered = run_concurrently(
        spark,
        [
            partial(new_members, records, model.dimensions, existing, next_ids),
            partial(number_stamped, records, first_fact_id),
        ],
    )
    inserts = {
        name: new
        for name, new in additions.items()
        if new.n_rows or name not in existing
    }
    run_concurrently(
        spark, [partial(draft.append, name, new.rows) for name, new in inserts.items()]
    )
    for name, new in inserts.items():
        next_ids[name] = next_ids.get(name, 0) + new.n_rows
        sizes[name] = sizes.get(name, 0) + new.max_bytes

    dim_tables = _read_dimension_tables(draft, model)
    is_distinct = metadata["own_members"]
    fact = resolve_keys(
        numbered, model, dim_tables, keep=[ID], sizes=sizes, distinct=is_distinct
    )
    appended = draft.append(model.fact_name, fact, model.partition_by)
    n_appended = require_valid_keys(Star(model, dim_tables, appended, sizes))[
        model.fact_name
    ]
    next_ids[model.fact_name] = first_fact_id + n_appended
    return n_appended


def pin_records(
    source: DataFrame, model: StarModel, on_bad_value: OnBadValue = "error"
) -> DataFrame:
    """Materialize the model's fields so every load step sees the same rows in the same partitions.

    Even a plain scan needs this: Spark splits files differently as executors are added or removed.
    """
    return materialize(
        with_row_position(
            conform_to_schema(source, model.fields, on_bad_value=on_bad_value)
        )
    )


def _build_star_note(
    model: StarModel, next_ids: dict[str, int], sizes: dict[str, int], own_members: bool
) -> dict[str, Any]:
    """Build the release metadata for a star, which lets appends avoid scanning the fact.

    ``own_members`` means the dimensions were built here and are known to be distinct; an imported
    star may have duplicate members.
    """
    state = {"next_ids": next_ids, "sizes": sizes, "own_members": own_members}
    return {"model": model.to_config(), "loads": [], **state}


def _read_dimension_tables(release: Release, model: StarModel) -> dict[str, DataFrame]:
    names = [
        dimension.name for dimension in model.dimensions if dimension.name in release
    ]
    reads = [partial(release.table, name) for name in names]
    return dict(zip(names, run_concurrently(release.warehouse.spark, reads)))
