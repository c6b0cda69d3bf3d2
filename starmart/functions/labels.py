"""Expressions that map codes to their labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starmart.functions.sql import literal, quoted


def decode(column: str, labels: Mapping[int, str | bool]) -> Column:
    """Map the codes in ``column`` to their labels. Null and unmapped codes yield null."""
    branches = " ".join(
        f"WHEN {code:d} THEN {literal(label) if isinstance(label, str) else label}"
        for code, label in labels.items()
    )
    return expr(f"CASE {quoted(column)} {branches} END")
