"""Exact column profiling to inform data modeling decisions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from starmart.functions import casts
from starmart.functions.sql import column_list, literal, literal_array, quoted
from starmart.model import Field
from starmart.operators.conform import conform_to_schema
from starmart.operators.frames import aggregate, value_counts

# Integers are bucketed into blocks of this many bits; a window spans one block or one row per block.
_BLOCK_BITS = 16

# Aggregates over a determinant's values, where ``n`` is a value's row count and ``top`` is the
# row count of its most frequent dependent value.
_DEPENDENCY_METRICS = {
    "n_rows": "sum(n)",
    "n_values": "count(value)",
    "n_conflicting": "count_if(n > top)",
    "n_rows_off": "sum(n - top)",
}


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return the total row count ``n_rows`` and non-null count ``n_filled`` for each column."""
    counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    totals = aggregate(
        df, n_rows="count(*)", counts=f"CAST(array({counts}) AS ARRAY<BIGINT>)"
    )
    return totals.selectExpr(
        "n_rows", "posexplode(counts) AS (index, n_filled)"
    ).selectExpr(
        f"{literal_array(df.columns)}[index] AS column_name", "n_rows", "n_filled"
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the null count, distinct count, min, max and sum of numeric ``columns`` per group."""
    return aggregate(
        value_counts(df, columns, by).groupBy(*by, "column_name"),
        n_rows="sum(n)",
        n_null="sum(IF(value IS NULL, n, 0))",
        n_distinct="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        total="sum(value * n)",
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count its values per class."""
    classes = df.selectExpr(
        f"posexplode(array({column_list(columns)})) AS (column_no, value)"
    ).selectExpr("column_no", f"{casts.classify_text('value')} AS class")
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS column_no", "CAST(NULL AS STRING) AS class", "0L AS count"
    )
    counts = classes.groupBy("column_no", "class").count().union(placeholders)
    totals = {
        f"n_{name}": f"sum(IF(class = '{name}', count, 0))"
        for name in casts.TEXT_CLASSES
    }
    type_sql = """CASE WHEN n_other > 0 THEN 'string' WHEN n_double > 0 THEN 'double'
                     WHEN n_bigint > 0 THEN 'bigint' WHEN n_int > 0 THEN 'int' ELSE 'string' END"""
    return aggregate(counts.groupBy("column_no"), **totals).selectExpr(
        f"{literal_array(columns)}[column_no] AS column_name",
        f"{type_sql} AS inferred_type",
        *totals,
    )


def with_inferred_types(
    df: DataFrame, keep: Sequence[str] = (), *, plain: bool = False
) -> DataFrame:
    """Select the ``keep`` columns, then every other column cast to its narrowest lossless type.

    The candidates are int, bigint, double for numbers of up to 15 digits, decimal for longer ones,
    and otherwise string. With ``plain``, longer numbers and scientific notation remain strings.
    Blank values are ignored during inference and become null in numeric columns.
    """
    columns = [name for name in df.columns if name not in keep]
    if not columns:
        return df
    number_formats = (
        value_counts(df, columns)
        .filter(casts.is_non_blank("value"))
        .selectExpr(
            "column_name", f"inline(array({casts.parse_number_format('value')}))"
        )
    )
    precision = "max(whole) + max(fraction)"
    type_sql = f"""CASE
        WHEN every(class = 'int') THEN 'int'
        WHEN every(class IN ('int', 'bigint')) THEN 'bigint'
        WHEN some(whole IS NULL OR {plain} AND has_exponent) THEN 'string'
        WHEN max(whole + fraction) <= {casts.DOUBLE_DIGITS} THEN 'double'
        WHEN NOT some({plain} OR has_exponent) AND {precision} <= 38
            THEN format_string('decimal(%d,%d)', {precision}, max(fraction))
        ELSE 'string' END"""
    types = dict(
        aggregate(number_formats.groupBy("column_name"), narrowest=type_sql).collect()
    )
    fields = [Field(name, types.get(name, "string")) for name in columns]
    return conform_to_schema(df, fields, keep=keep, on_bad_value="null")


def table_summary(df: DataFrame) -> DataFrame:
    """Return the type, non-null count and distinct count of each numeric or string column.

    ``total`` is the sum of a numeric column, and ``n_chars`` the total length of a string column.
    """
    # Adding zero normalizes negative zero, so equal numbers cast to the same string.
    string_df = df.selectExpr(
        *(
            f"STRING({quoted(name)}{'' if dtype == 'string' else ' + 0'}) AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )
    names = literal_array(df.columns)
    types = literal_array(dtype for _, dtype in df.dtypes)
    stored_type = f"map_from_arrays({names}, {types})[column_name] AS stored_type"
    counts = value_counts(string_df, df.columns).selectExpr("*", stored_type)
    return aggregate(
        counts.groupBy("column_name", "stored_type"),
        n_rows="sum(n)",
        n_filled="sum(IF(value IS NULL, 0, n))",
        n_distinct="count(value)",
        total="""coalesce(
            DOUBLE(sum(IF(stored_type LIKE '%int', CAST(value AS DECIMAL(19, 0)) * n, NULL))),
            sum(IF(stored_type = 'string', NULL, DOUBLE(value) * n)))""",
        n_chars="sum(IF(stored_type = 'string', coalesce(length(value), 0) * n, NULL))",
    )


def functional_dependencies(
    df: DataFrame, columns: Sequence[str], *, entity: str | None = None
) -> DataFrame:
    """Measure how well ``determinant`` determines ``dependent`` for each ordered pair of columns.

    Over the ``n_rows`` where both are non-null, ``n_values`` counts distinct determinant values,
    ``n_conflicting`` counts those with multiple dependent values, and ``n_rows_off`` is the
    minimum number of rows to remove for the dependency to hold.

    ``entity`` optionally names the one of ``columns`` with much higher cardinality than the rest,
    such as an entity code. The result is the same, but that column is shuffled only once for all
    its pairs. Even a hot value has at most one row per combination of the other columns.
    """
    combination_counts = aggregate(df.groupBy(*map(quoted, columns)), _n="count(*)")
    other_cols = [name for name in columns if name != entity]
    if entity is None or len(other_cols) < 2:
        return _pairwise_dependencies(combination_counts, columns)
    # Rows are exploded after this shuffle, so set the partition count to stop AQE coalescing it.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_entity = combination_counts.repartition(n_partitions, quoted(entity))
    other_counts = aggregate(by_entity.groupBy(*map(quoted, other_cols)), _n="sum(_n)")
    return _entity_dependencies(by_entity, entity, other_cols).union(
        _pairwise_dependencies(other_counts, other_cols)
    )


def _entity_dependencies(
    by_entity: DataFrame, entity: str, other_cols: Sequence[str]
) -> DataFrame:
    """Measure dependencies in both directions between ``entity`` and each other column.

    ``by_entity`` should already be partitioned by ``entity``.
    """
    # A filter on the entity would be pushed below the shuffle, which the other pairs also reuse.
    values = f"IF({quoted(entity)} IS NULL, NULL, {_string_array_sql(other_cols)})"
    value_pairs = (
        by_entity.selectExpr(
            f"{quoted(entity)} AS a", f"posexplode({values}) AS (j, b)", "_n"
        )
        .filter("b IS NOT NULL")
        .selectExpr("*", "sum(_n) OVER (PARTITION BY a, j, b) AS n_both")
        .selectExpr(
            "*",
            "sum(_n) OVER (PARTITION BY a, j) AS n_of_a",
            "max(n_both) OVER (PARTITION BY a, j) AS top_of_a",
            "row_number() OVER (PARTITION BY a, j ORDER BY b) = 1 AS is_first",
        )
    )
    # Per-entity metrics are final here, so sum them in the same pass as the reverse direction.
    entity_metrics = {
        "entities": "count_if(is_first)",
        "entity_conflicts": "count_if(is_first AND n_of_a > top_of_a)",
        "entity_rows_off": "sum(IF(is_first, n_of_a - top_of_a, 0))",
    }
    per_value = aggregate(
        value_pairs.groupBy("j", "b"), n="sum(_n)", top="max(n_both)", **entity_metrics
    )
    placeholders = by_entity.sparkSession.range(
        len(other_cols), numPartitions=1
    ).selectExpr("INT(id) AS j")
    per_column = aggregate(
        per_value.withColumnRenamed("b", "value")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("j"),
        **_DEPENDENCY_METRICS,
        **{name: f"sum({name})" for name in entity_metrics},
    )
    other_name = f"{literal_array(other_cols)}[j]"
    return per_column.fillna(0).selectExpr(
        f"""stack(2, {literal(entity)}, {other_name}, n_rows, {column_list(entity_metrics)},
                     {other_name}, {literal(entity)}, {column_list(_DEPENDENCY_METRICS)})
            AS (determinant, dependent, {column_list(_DEPENDENCY_METRICS)})"""
    )


def _pairwise_dependencies(
    combination_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure all ordered pairs of ``columns`` from their distinct combinations and count ``_n``."""
    pairs = combinations(range(len(columns)), 2)
    explode_pairs = (
        f"inline(array({', '.join(f'struct({i} AS i, {j} AS j)' for i, j in pairs)}))"
    )
    # Count each column pair once and reuse the counts for both directions.
    value_pairs = (
        combination_counts.selectExpr(f"{_string_array_sql(columns)} AS row", "_n")
        .selectExpr("row", "_n", explode_pairs)
        .selectExpr("i", "j", "row[i] AS a", "row[j] AS b", "_n")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    placeholders = combination_counts.sparkSession.range(1, numPartitions=1).selectExpr(
        explode_pairs,
        "CAST(NULL AS STRING) AS a",
        "CAST(NULL AS STRING) AS b",
        "0L AS n",
    )
    directed = (
        aggregate(value_pairs.groupBy("i", "j", "a", "b"), n="sum(_n)")
        .union(placeholders)
        .selectExpr("stack(2, i, j, a, j, i, b) AS (source, target, value)", "n")
    )
    per_value = aggregate(
        directed.groupBy("source", "target", "value"), n="sum(n)", top="max(n)"
    )
    names = literal_array(columns)
    return aggregate(
        per_value.groupBy("source", "target"), **_DEPENDENCY_METRICS
    ).selectExpr(
        f"{names}[source] AS determinant",
        f"{names}[target] AS dependent",
        *_DEPENDENCY_METRICS,
    )


def _string_array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'CAST({quoted(name)} AS STRING)' for name in columns)})"


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return ``n_values``, ``p<percent>`` and ``mean`` of a 32-bit integer column per group.

    A percentile is the smallest value with at least that share of the rows at or below it. It is
    computed from a two-level cumulative sum of value counts, so no window exceeds 65,536 rows.
    """
    values = df.filter(f"{column} IS NOT NULL").selectExpr(*by, f"{column} AS value")
    counts = aggregate(values.groupBy(*by, "value"), n="count(*)").selectExpr(
        f"struct({column_list(by)}) AS grp",
        f"shiftright(value, {_BLOCK_BITS}) AS block",
        "value",
        "n",
    )
    blocks = aggregate(counts.groupBy("grp", "block"), n="sum(n)").selectExpr(
        "grp",
        "block",
        "sum(n) OVER (PARTITION BY grp ORDER BY block) - n AS n_before",
        "sum(n) OVER (PARTITION BY grp) AS n_all",
    )
    cumulative_counts = counts.join(blocks, ["grp", "block"]).selectExpr(
        "grp.*",
        "value",
        "n",
        "n_all",
        "n_before + sum(n) OVER (PARTITION BY grp, block ORDER BY value) AS n_up_to",
    )
    return aggregate(
        cumulative_counts.groupBy(*by),
        n_values="sum(n)",
        **{
            f"p{p}": f"min(IF(100 * n_up_to >= {p} * n_all, value, NULL))"
            for p in percents
        },
        mean="CAST(sum(CAST(value AS DECIMAL(10, 0)) * n) AS DOUBLE) / sum(n)",
    )
