"""Column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    substring_index,
    trim,
    when,
)

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Common second-level public suffixes under country-code TLDs, such as "co.uk".
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or null if there is none."""
    host = rtrim(regexp_extract(trim(url), _HOST_PATTERN, 1), lit("."))
    return nullif(lower(host), lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Return the registered domain of a host."""
    three_label_domain = when(
        host.rlike(_SECOND_LEVEL_SUFFIX_PATTERN), substring_index(host, ".", -3)
    )
    return three_label_domain.otherwise(substring_index(host, ".", -2))


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host."""
    return substring_index(host, ".", -1)
