"""Write invalid rows to quarantine tables so that they can be inspected and resubmitted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.sql import quoted
from starmart.model import Field, Star
from starmart.operators.conform import FAILURES_COLUMN, conform_to_schema, failed_values
from starmart.operators.integrity import find_orphan_rows
from starmart.runtime import materialize, run_concurrently
from starmart.sources.warehouse import Warehouse

CLEAN_RECORDS = "clean_records"
QUARANTINED_RECORDS = "quarantined_records"
ORPHAN_FACTS = "orphan_facts"


def convert_or_quarantine(
    source: DataFrame, fields: Sequence[Field], row_id: str, warehouse: Warehouse
) -> DataFrame:
    """Write valid records typed to ``clean_records`` and the rest raw to ``quarantined_records``.

    A single failed cast quarantines the whole record. Columns not in ``fields`` pass through.
    Returns ``row_id``, ``field_name``, ``raw_value`` and ``reason`` for each failed cast.
    """
    source_cols = {field.source for field in fields}
    aliases = {
        name: f"_given_{name.lower()}"
        for name in source.columns
        if name.lower() in source_cols
    }
    passthrough_cols = [name for name in source.columns if name not in aliases]
    output_cols = [
        *map(quoted, passthrough_cols),
        *(quoted(field.name) for field in fields),
    ]
    converted = conform_to_schema(
        source.withColumnsRenamed(aliases),
        [replace(field, source=f"_given_{field.source}") for field in fields],
        keep=[*passthrough_cols, *aliases.values()],
        on_bad_value="list",
    )
    # Cast the source once for both tables, and retain raw values only for invalid records.
    has_failures = f"size({FAILURES_COLUMN}) > 0"
    raw_exprs = [
        f"IF({has_failures}, {name}, NULL) AS {name}"
        for name in map(quoted, aliases.values())
    ]
    validated = materialize(
        converted.selectExpr(*output_cols, FAILURES_COLUMN, *raw_exprs)
    )
    original_cols = [
        f"{quoted(aliases.get(name, name))} AS {quoted(name)}"
        for name in source.columns
    ]
    valid_df = validated.filter(f"NOT {has_failures}")
    invalid_df = validated.filter(has_failures)
    with warehouse.draft() as draft:
        writes = [
            partial(draft.replace, CLEAN_RECORDS, valid_df.selectExpr(*output_cols)),
            partial(
                draft.replace,
                QUARANTINED_RECORDS,
                invalid_df.selectExpr(*original_cols),
            ),
        ]
        run_concurrently(warehouse.spark, writes)
    return failed_values(validated, [row_id])


def quarantine_orphans(star: Star, warehouse: Warehouse) -> DataFrame:
    """Write fact rows with orphan keys to ``orphan_facts``, listing the unmatched dimensions."""
    return warehouse.save(ORPHAN_FACTS, find_orphan_rows(star))
