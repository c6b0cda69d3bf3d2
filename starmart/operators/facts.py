"""Resolve natural keys to surrogate keys, and denormalize fact tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.functions.sql import all_not_null
from starmart.model import ID, Dimension, Star, StarModel
from starmart.operators.conform import OnMissing, find_missing_fields, conform_to_schema
from starmart.operators.frames import aggregate
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    size_in_memory,
    sizes_in_memory,
)

log = logging.getLogger(__name__)

_UNIQUE_MATCH_SQL = f"IF(count(*) = 1, min({ID}), NULL)"


def build_fact(
    source_df: DataFrame,
    model: StarModel,
    tables: Mapping[str, DataFrame],
    *,
    keep: Sequence[str] = (),
    match_nulls: bool = False,
    on_missing: OnMissing = "error",
) -> DataFrame:
    """Build one fact row per source row: ``keep``, the fact columns, then the foreign keys.

    A foreign key is null if no dimension member matches. Null fields never match unless
    ``match_nulls`` enables null-safe equality. Duplicate members resolve to the lowest id.

    With ``on_missing="null"`` the source may be missing fields. A missing fact column is null, as
    is the key of a dimension whose fields are all missing. If only some are missing, the dimension
    is joined on the remaining fields and resolves wherever they identify exactly one member.
    """
    records = conform_to_schema(
        source_df, model.fields, keep=keep, on_missing=on_missing
    )
    missing_fields = [
        field.name for field in find_missing_fields(source_df, model.fields)
    ]
    if missing_fields:
        log.warning("the source lacks the model fields %s", ", ".join(missing_fields))
    return resolve_keys(
        records,
        model,
        tables,
        keep=keep,
        match_nulls=match_nulls,
        absent=missing_fields,
    )


def resolve_keys(
    records: DataFrame,
    model: StarModel,
    tables: Mapping[str, DataFrame],
    *,
    keep: Sequence[str] = (),
    match_nulls: bool = False,
    absent: Sequence[str] = (),
    sizes: Mapping[str, int] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Look up surrogate keys as in ``build_fact``, for records that are already conformed.

    The ``absent`` fields are null placeholders and are excluded from the join keys. Pass ``sizes``
    to skip measuring the tables, and set ``distinct`` to skip deduplication if members are unique.
    """
    sizes = sizes or sizes_in_memory(
        {dim.name: tables[dim.name] for dim in model.dimensions}
    )
    lookups, unresolved_keys = [], []
    for dimension in model.dimensions:
        dimension_df = tables[dimension.name]
        foreign_key = dimension.key
        join_keys = [name for name in dimension.columns if name not in absent]
        if not join_keys:
            unresolved_keys.append(foreign_key)
            continue
        if join_keys != dimension.columns:
            lookup_df = aggregate(
                dimension_df.groupBy(*join_keys), **{foreign_key: _UNIQUE_MATCH_SQL}
            )
        elif distinct:
            lookup_df = dimension_df.selectExpr(*join_keys, f"{ID} AS {foreign_key}")
        else:
            lookup_df = aggregate(
                dimension_df.groupBy(*join_keys), **{foreign_key: f"min({ID})"}
            )
        lookups.append(Lookup(lookup_df, join_keys, match_nulls, sizes[dimension.name]))
    select_exprs = (
        f"CAST(NULL AS BIGINT) AS {c}" if c in unresolved_keys else c
        for c in model.fact_layout
    )
    return join_lookups(records, *lookups).selectExpr(*keep, *select_exprs)


def resolve_partial_key(
    records: DataFrame, dimension: Dimension, dimension_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join on a partial natural key, adding ``n_matches`` and, for unique matches, the key."""
    matches = aggregate(
        dimension_df.groupBy(*on),
        n_matches="count(*)",
        **{dimension.key: _UNIQUE_MATCH_SQL},
    )
    lookup = Lookup(matches, on, max_bytes=size_in_memory(dimension_df))
    return join_lookups(records, lookup).fillna({"n_matches": 0})


def ambiguous_keys(dimension_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the non-null values of ``on`` that match multiple members, with ``n_matches``."""
    non_null_df = dimension_df.filter(all_not_null(*on))
    return aggregate(non_null_df.groupBy(*on), n_matches="count(*)").filter(
        "n_matches > 1"
    )


def flatten(star: Star, dimensions: Sequence[Dimension] | None = None) -> DataFrame:
    """Denormalize the fact table, replacing foreign keys with their dimensions' fields.

    ``dimensions`` defaults to all dimensions. The fields are null where no member matches. A field
    already present in the fact table or an earlier dimension is not added again.
    """
    dimensions = star.model.dimensions if dimensions is None else dimensions
    seen_columns, lookups = set(star.fact.columns), []
    for dimension in dimensions:
        if new_columns := [
            name for name in dimension.columns if name not in seen_columns
        ]:
            lookup_df = star.dimensions[dimension.name].selectExpr(
                f"{ID} AS {dimension.key}", *new_columns
            )
            size_bytes = star.sizes[dimension.name] if star.sizes else None
            lookups.append(Lookup(lookup_df, [dimension.key], max_bytes=size_bytes))
            seen_columns.update(new_columns)
    return join_lookups(star.fact, *lookups).drop(
        *(dimension.key for dimension in dimensions)
    )
