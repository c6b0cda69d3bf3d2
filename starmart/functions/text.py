"""Expressions for splitting delimited lines and normalizing names for comparison."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from starmart.functions.sql import literal

_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0].upper()
    for letter in map(chr, range(ord("a"), 0x180))
    if letter.isalpha() and unicodedata.normalize("NFD", letter)[0].isascii()
}


def split_fields(line: str, separator: str, standard_quotes: bool = False) -> str:
    """Return SQL that splits a delimited line into fields, keeping empty ones.

    A field containing the separator is enclosed in double quotes, which are stripped. Any other
    quote is treated as a literal, so an unbalanced quote never consumes the rest of the line. With
    ``standard_quotes``, any field may be quoted, and its embedded quotes are escaped by doubling.
    """
    sep = re.escape(separator)

    def extract_fields(pattern: str) -> str:
        return f"regexp_extract_all({line} || {literal(separator)}, {literal(pattern + sep)}, 1)"

    if standard_quotes:
        quoted_pattern = '"(?:[^"]++|"")*+"'
        is_quoted = f"field RLIKE {literal(f'^{quoted_pattern}$')}"
        unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
        fields = extract_fields(f"({quoted_pattern}|[^{sep}]*+)")
        quote_aware_split = (
            f"transform({fields}, field -> IF({is_quoted}, {unquoted}, field))"
        )
    else:
        inner_segment = f'(?:[^{sep}]*[^{sep}"])?{sep}'
        quoted_pattern = (
            f'(?<="){inner_segment}(?:(?!"){inner_segment})*+[^{sep}]*(?="{sep})'
        )
        quote_aware_split = extract_fields(f'"?({quoted_pattern}|(?<!")[^{sep}]*+)"?')
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, {literal(sep)}, -1))"""


def normalize_nfc(column: Column | str) -> Column:
    """Normalize text to Unicode NFC. This uses a pandas UDF, so apply it to distinct values only."""

    @pandas_udf("string")
    def nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return nfc(column)


def normalize_words(text: str) -> str:
    """Return SQL that tokenizes a name into words, uppercasing Latin letters and stripping accents."""
    letters = literal("".join(_BASE_LETTERS))
    base_letters = literal("".join(_BASE_LETTERS.values()))
    normalized = (
        rf"regexp_replace(translate({text}, {letters}, {base_letters}), r'\p{{M}}', '')"
    )
    return rf"regexp_extract_all({normalized}, r'[\p{{L}}\p{{N}}]+', 0)"
