"""Repair the primary and foreign keys of a fact table stored without constraints."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from starmart.model import ID, Star
from starmart.operators.frames import union_all
from starmart.operators.history import latest_per_key
from starmart.operators.integrity import with_failed_dimensions, flag_duplicate_keys
from starmart.operators.numbering import assign_sequential_ids
from starmart.runtime import materialize


def repair_star(star: Star) -> Star:
    """Return the star with unique fact ids and orphaned foreign keys set to null."""
    flagged = with_failed_dimensions(replace(star, fact=with_unique_ids(star.fact)))
    key_exprs = {
        dim.key: f"IF(array_contains(failed_dimensions, '{dim.name}'), NULL, {dim.key})"
        for dim in star.model.dimensions
    }
    columns = (f"{key_exprs.get(name, name)} AS {name}" for name in star.fact.columns)
    return replace(star, fact=flagged.selectExpr(*columns))


def with_unique_ids(df: DataFrame) -> DataFrame:
    """Drop exact duplicates of rows that have an id, and reassign null or conflicting ids.

    When different rows share an id, the one that sorts last by the other columns keeps it. The
    rest, and rows with a null id, get new ids above the current maximum in that sort order.
    """
    data_cols = [name for name in df.columns if name != ID]
    flagged = flag_duplicate_keys(df, [ID])
    valid_df = flagged.filter(f"{ID} IS NOT NULL AND NOT is_repeated").drop(
        "is_repeated"
    )
    versions = materialize(flagged.filter("is_repeated").drop("is_repeated").distinct())
    retained_df = latest_per_key(versions, [ID], data_cols)
    unassigned_df = union_all(
        [versions.exceptAll(retained_df), df.filter(f"{ID} IS NULL")]
    ).drop(ID)
    [next_id] = df.selectExpr(f"greatest(max({ID}) + 1, 1)").first()
    return union_all(
        [
            valid_df,
            retained_df,
            assign_sequential_ids(unassigned_df, data_cols, start=next_id),
        ]
    )
