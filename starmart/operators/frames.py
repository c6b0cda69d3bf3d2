"""DataFrame reshaping and aggregation helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.group import GroupedData

from starmart.errors import SourceError
from starmart.functions.sql import column_list, literal, literal_array, quoted

MAX_PARTITIONS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def aggregate(grouped: GroupedData | DataFrame, **agg_exprs: str) -> DataFrame:
    """Call ``grouped.agg(...)`` with each aggregate given as ``name="SQL expression"``."""
    return grouped.agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def aggregate_cases(
    df: DataFrame, by: Sequence[str], label: str, cases: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per group and case, with the case name in ``label`` and its SQL aggregates.

    All cases are aggregated in one pass and then unpivoted, which avoids exploding the input rows.
    """
    structs = []
    for case, agg_exprs in cases.items():
        struct_fields = (
            f"{sql} AS {name}"
            for name, sql in {label: literal(case), **agg_exprs}.items()
        )
        structs.append(f"struct({', '.join(struct_fields)})")
    aggregated_df = aggregate(df.groupBy(*by), _cases=f"array({', '.join(structs)})")
    return aggregated_df.selectExpr(*by, "inline(_cases)")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value in several columns of the same type, in a single scan.

    Returns ``by``, ``column_name``, ``value`` (including null) and ``n``.
    """
    return (
        df.selectExpr(
            *by, f"posexplode(array({column_list(columns)})) AS (_column, value)"
        )
        .groupBy(*by, "_column", "value")
        .count()
        .selectExpr(
            *by,
            f"{literal_array(columns)}[_column] AS column_name",
            "value",
            "count AS n",
        )
    )


def get_partition_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a partition column, such as a year."""
    rows = (
        df.select(column).dropna().distinct().orderBy(column).take(MAX_PARTITIONS + 1)
    )
    if len(rows) > MAX_PARTITIONS:
        raise SourceError(f"{column} has too many values to divide a table by")
    return [row[0] for row in rows]


def with_position_and_previous(
    summary_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``position`` and the ``previous`` row, ordered by the given SQL expressions.

    All rows are collected into a single task, so use this only for small, bounded summaries, such
    as a top ten or one row per year. For full tables, use ``numbering.assign_sequential_ids``.
    """
    sortable_struct = f"struct(struct({', '.join(order_by)}) AS rank, struct(*) AS row)"
    return (
        summary_df.selectExpr(
            f"sort_array(collect_list({sortable_struct})).row AS rows"
        )
        .selectExpr("rows", "posexplode(rows) AS (index, row)")
        .selectExpr(
            "row.*", "index + 1 AS position", "get(rows, index - 1) AS previous"
        )
    )
