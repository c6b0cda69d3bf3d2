"""SQL expressions for type casting, with a single strict definition of a valid number.

Spark's cast from string silently strips control characters, so integers are validated against
a regex first. Whitespace means ASCII whitespace throughout this module.
"""

from __future__ import annotations

from starmart.functions.sql import literal
from starmart.model import INTEGER_TYPES

_INTEGER_PATTERN = literal(r"\A\s*+[+-]?[0-9]++\s*+\z")
_DECIMAL_PATTERN = literal(
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_NUMBER_PARTS_PATTERN = literal(
    r"\A\s*+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE][+-]?[0-9]{1,2})?\s*+\z"
)
_NON_BLANK_PATTERN = literal(r"\S")

TEXT_CLASSES = ("empty", "int", "bigint", "double", "other")
# Number of significant decimal digits that a double always preserves.
DOUBLE_DIGITS = 15


def safe_cast(value: str, from_type: str, to_type: str) -> str:
    """Return SQL that casts ``value`` to ``to_type``, yielding null if the cast fails."""
    if from_type == to_type:
        return value
    cast = f"try_cast({value} AS {to_type})"
    if from_type == "string" and to_type in INTEGER_TYPES:
        # Fast path: most codes are a single character, which casts correctly without the regex check.
        return f"CASE WHEN octet_length({value}) = 1 OR {value} RLIKE {_INTEGER_PATTERN} THEN {cast} END"
    return cast


def is_non_blank(text: str) -> str:
    """Return a SQL predicate that is true if ``text`` has a non-whitespace character; false for null."""
    return f"({text} IS NOT NULL AND {text} RLIKE {_NON_BLANK_PATTERN})"


def cast_failure_reason(text: str) -> str:
    """Return SQL for why a non-blank string failed to cast: integer overflow or malformed input."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, 'out_of_range', 'malformed')"


def classify_text(text: str) -> str:
    """Return SQL that classifies ``text`` as the first matching entry of ``TEXT_CLASSES``."""
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER_PATTERN} THEN CASE
            WHEN try_cast({text} AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN 'int'
            WHEN try_cast({text} AS BIGINT) IS NOT NULL THEN 'bigint'
            ELSE 'double' END
        WHEN NOT {is_non_blank(text)} THEN 'empty'
        WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN 'double'
        ELSE 'other' END"""


def parse_number_format(text: str) -> str:
    """Return SQL for a struct of ``class``, ``whole`` and ``fraction`` digit counts, and ``has_exponent``.

    Both counts are null unless ``text`` is a decimal number with at most two exponent digits.
    """
    digit_counts = (
        f"length(regexp_extract({text}, {_NUMBER_PARTS_PATTERN}, {group}))"
        for group in (1, 2)
    )
    whole, fraction = (
        f"IF({text} RLIKE {_NUMBER_PARTS_PATTERN}, {count}, NULL)"
        for count in digit_counts
    )
    return f"""struct({classify_text(text)} AS class, {whole} AS whole, {fraction} AS fraction,
                      {text} ILIKE '%e%' AS has_exponent)"""
