"""Select a canonical name for each code from its spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from starmart.functions.sql import all_not_null
from starmart.functions.text import normalize_nfc
from starmart.operators.frames import aggregate


def get_canonical_names(df: DataFrame, code: str, name: str, period: str) -> DataFrame:
    """Return the most frequent cleaned name for each ``code`` in its ``last_period``.

    Names are cleaned by normalizing to Unicode NFC and trimming spaces; ties go to the first in
    code point order. ``n_raw_names`` and ``n_cleaned_names`` count the spellings across all
    periods. Only distinct spellings are cleaned, so Python never processes the full input.
    """
    counts = (
        df.filter(all_not_null(code, name, period)).groupBy(code, name, period).count()
    )
    spellings = aggregate(
        counts.groupBy(code, name),
        last_period=f"max({period})",
        n=f"max_by(count, {period})",
    ).withColumn(name, trim(normalize_nfc(name)))
    cleaned = aggregate(
        spellings.groupBy(code, name, "last_period"), n="sum(n)", n_raw="count(*)"
    )
    return aggregate(
        cleaned.groupBy(code),
        **{name: f"min(struct(-bigint(last_period), -n, {name})).{name}"},
        last_period="max(last_period)",
        n_raw_names="sum(n_raw)",
        n_cleaned_names=f"count(DISTINCT {name})",
    )
