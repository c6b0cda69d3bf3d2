"""Pre-load checks on delimited files: headers, row counts, duplicates and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions.sql import literal_array
from starmart.operators.frames import aggregate, with_position_and_previous
from starmart.operators.lookup import Lookup, join_lookups
from starmart.runtime import materialize
from starmart.sources.delimited import (
    IS_SEPARATED,
    DelimitedFiles,
    Require,
    has_columns,
)
from starmart.sources.landing import CONTENT, PATH, YEAR


def header_fields(files: DelimitedFiles) -> DataFrame:
    """Return 1-based ``position``, ``column_name`` and ``n_columns`` per file and header field."""
    fields = files.headers().selectExpr(
        PATH, "size(header) AS n_columns", "posexplode(header) AS (index, name)"
    )
    return fields.selectExpr(
        PATH, "index + 1 AS position", "nullif(name, '') AS column_name", "n_columns"
    )


def file_shapes(files: DelimitedFiles) -> DataFrame:
    """Count each file's columns, rows, and malformed rows with too few or too many fields."""
    headers = files.headers().selectExpr(
        PATH, YEAR, "size(header) AS n_columns", "CAST(NULL AS INT) AS n_fields"
    )
    records = files.lines(n_columns="size(header)").selectExpr(
        PATH, YEAR, "n_columns", "size(fields) AS n_fields"
    )
    return aggregate(
        headers.union(records).groupBy(PATH, YEAR, "n_columns"),
        n_rows="count(n_fields)",
        n_short="count_if(n_fields < n_columns)",
        n_long="count_if(n_fields > n_columns)",
    )


def check_file_columns(
    files: DelimitedFiles, expected_columns: Sequence[str], require: Require = "all"
) -> DataFrame:
    """Return whether each file is ``accepted``, its ``missing`` columns and unused column count."""
    expected = literal_array(sorted(set(expected_columns)))
    compared = files.headers().selectExpr(
        "*", f"array_except({expected}, names) AS lacking"
    )
    return compared.selectExpr(
        PATH,
        YEAR,
        f"{has_columns(expected_columns, require)} AS accepted",
        "size(names) AS n_columns",
        "size(lacking) AS n_missing",
        "array_join(lacking, ',') AS missing",
        f"size(filter(names, name -> NOT array_contains({expected}, name))) AS n_unused",
    )


def find_duplicate_files(landed_df: DataFrame) -> DataFrame:
    """Return non-empty files with the same content as an earlier file, given in ``original_path``."""
    digests = materialize(
        landed_df.filter(f"length({CONTENT}) > 0").selectExpr(
            PATH, YEAR, "landed_at", f"sha2({CONTENT}, 256) AS sha256"
        )
    )
    originals = aggregate(
        digests.groupBy("sha256"),
        original_path=f"min_by({PATH}, struct(landed_at, {PATH}))",
        n_deliveries="count(*)",
    )
    duplicates = join_lookups(
        digests, Lookup(originals.filter("n_deliveries > 1"), ["sha256"])
    )
    return duplicates.filter(f"{PATH} != original_path").drop("landed_at")


def detect_schema_drift(files: DelimitedFiles) -> DataFrame:
    """Classify each column in each year as 'initial', 'added', 'kept' or 'dropped'.

    A year's schema is the union of its files' columns, and is compared with the most recent earlier
    year that has files. Files whose header is not delimited are skipped.
    """
    # Add an empty sentinel column name to every file; its count is the number of files per year.
    column_counts = materialize(
        files.headers()
        .filter(IS_SEPARATED)
        .selectExpr(YEAR, "explode(array_union(names, array(''))) AS column_name")
        .groupBy(YEAR, "column_name")
        .count()
    )
    files_per_year = aggregate(column_counts.groupBy(YEAR), n_year_files="max(count)")
    year_pairs = with_position_and_previous(files_per_year, [YEAR]).selectExpr(
        f"{YEAR} AS this_year",
        "n_year_files",
        "position = 1 AS is_first",
        f"explode(array({YEAR}, previous.{YEAR})) AS {YEAR}",
    )
    column_presence = aggregate(
        column_counts.join(year_pairs, YEAR).groupBy(
            "this_year", "n_year_files", "is_first", "column_name"
        ),
        n_files=f"sum(IF({YEAR} = this_year, count, 0))",
        was_there=f"bool_or({YEAR} != this_year)",
    )
    drift = """CASE WHEN is_first THEN 'initial' WHEN n_files = 0 THEN 'dropped'
                    WHEN was_there THEN 'kept' ELSE 'added' END"""
    return column_presence.filter("column_name != ''").selectExpr(
        f"this_year AS {YEAR}",
        "column_name",
        f"{drift} AS drift",
        "n_files",
        "n_year_files",
    )
