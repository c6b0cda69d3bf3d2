"""Select a model's fields from a source and cast them to their declared types."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from starmart.errors import ModelError
from starmart.functions import casts
from starmart.functions.sql import literal, quoted
from starmart.model import Field

FAILURES_COLUMN = "failures"

OnMissing = Literal["error", "null"]
OnBadValue = Literal["error", "null", "list"]


def find_missing_fields(source_df: DataFrame, fields: Sequence[Field]) -> list[Field]:
    """Return the fields with no matching column in ``source_df``, ignoring case."""
    columns = {name.lower() for name in source_df.columns}
    return [field for field in fields if field.source not in columns]


def conform_to_schema(
    source_df: DataFrame,
    fields: Sequence[Field],
    *,
    keep: Sequence[str] = (),
    on_missing: OnMissing = "error",
    on_bad_value: OnBadValue = "error",
) -> DataFrame:
    """Select the ``keep`` columns, then ``fields`` renamed and cast to their declared types.

    A missing field raises ``ModelError``, or is filled with nulls if ``on_missing="null"``. Blank
    strings become null for every non-string type. Any other value that cannot be cast fails the
    job, or becomes null if ``on_bad_value="null"``. With ``"list"`` it becomes null and is also
    recorded in a trailing ``failures`` column, a map from field name to raw value.
    """
    if on_missing not in ("error", "null") or on_bad_value not in (
        "error",
        "null",
        "list",
    ):
        raise ValueError(f"unknown policy among {on_missing!r} and {on_bad_value!r}")
    if on_missing == "error" and (
        missing_fields := find_missing_fields(source_df, fields)
    ):
        raise ModelError(
            f"the source lacks {', '.join(field.source for field in missing_fields)}"
        )

    columns = {column.name.lower(): column for column in source_df.schema}
    cast_exprs, raw_exprs = [], {}
    for field in fields:
        column = columns.get(field.source)
        if column is None:
            cast_sql = f"CAST(NULL AS {field.type})"
        else:
            from_type = column.dataType.simpleString()
            cast_sql = casts.safe_cast(quoted(column.name), from_type, field.type)
            if field.type not in (from_type, "string"):
                raw_exprs[field.name] = f"CAST({quoted(column.name)} AS STRING)"
        cast_exprs.append(f"{cast_sql} AS {quoted(field.name)}")

    passthrough_columns = [quoted(name) for name in keep]
    typed_df = source_df.selectExpr(
        *passthrough_columns,
        *cast_exprs,
        *(f"{sql} AS {_original_column(name)}" for name, sql in raw_exprs.items()),
    )
    names = [field.name for field in fields]
    if on_bad_value == "error":
        checked_exprs = (
            _checked_column_sql(name) if name in raw_exprs else quoted(name)
            for name in names
        )
        return typed_df.selectExpr(*passthrough_columns, *checked_exprs)
    failure_exprs = (
        [_failures_map_sql(list(raw_exprs))] if on_bad_value == "list" else []
    )
    return typed_df.selectExpr(
        *passthrough_columns, *map(quoted, names), *failure_exprs
    )


def failed_values(conformed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``failures`` into rows of ``field_name``, ``raw_value`` and ``reason``."""
    return conformed_df.selectExpr(
        *keep, f"explode({FAILURES_COLUMN}) AS (field_name, raw_value)"
    ).selectExpr("*", f"{casts.cast_failure_reason('raw_value')} AS reason")


def _original_column(name: str) -> str:
    return quoted(f"_original_{name}")


def _cast_failed_sql(name: str) -> str:
    return f"{quoted(name)} IS NULL AND {casts.is_non_blank(_original_column(name))}"


def _checked_column_sql(name: str) -> str:
    message = f"{literal(f'{name} cannot hold the value ')} || {_original_column(name)}"
    return f"IF({_cast_failed_sql(name)}, raise_error({message}), {quoted(name)}) AS {quoted(name)}"


def _failures_map_sql(names: Sequence[str]) -> str:
    empty_map = "CAST(map() AS MAP<STRING, STRING>)"
    if not names:
        return f"{empty_map} AS {FAILURES_COLUMN}"
    entries = ", ".join(
        f"{literal(n)}, IF({_cast_failed_sql(n)}, {_original_column(n)}, NULL)"
        for n in names
    )
    return f"""IF({" OR ".join(map(_cast_failed_sql, names))},
                  map_filter(map({entries}), (name, text) -> text IS NOT NULL),
                  {empty_map}) AS {FAILURES_COLUMN}"""
