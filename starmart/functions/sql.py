"""Quoting and escaping helpers for building per-column SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, spaces or any other character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def literal_array(values: Iterable[str]) -> str:
    """Return ``values`` as a SQL ``ARRAY<STRING>`` literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def all_not_null(*names: str) -> str:
    """Return a SQL predicate that requires all columns to be non-null. Supports predicate pushdown."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null unless the divisor is positive."""
    return f"CASE WHEN {divisor} > 0 THEN {dividend} / {divisor} END"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
