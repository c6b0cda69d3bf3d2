"""Many-to-one left joins that handle any lookup table size and key skew.

Each lookup table is measured first. A table within the broadcast limit is broadcast, so the left
side is not shuffled. A larger one uses a shuffle join with salting for hot keys: their rows stay
spread across partitions, and the matching lookup row is replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starmart.functions.sql import column_list, quoted
from starmart.operators.frames import union_all
from starmart.operators.sketches import approx_frequent_values
from starmart.runtime import get_bytes_setting

Name = TypeVar("Name")

BROADCAST_LIMIT_SETTING = "spark.starmart.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = "64m"

# Caps the number of salted keys at 2,000, regardless of the partition count.
_MIN_HOT_KEY_SHARE = 0.001
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` with at most one row per value of the join key ``on``.

    The key columns have the same names on both sides of the join. Null keys match nothing, unless
    ``match_nulls`` enables null-safe equality. Pass ``max_bytes`` to skip measuring the table when
    ``sizes_in_memory`` has already measured it or a table it was aggregated from.
    """

    table: DataFrame
    on: Sequence[str]
    match_nulls: bool = False
    max_bytes: int | None = None


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup's non-key columns onto ``rows``, with nulls where nothing matches.

    No row is dropped or duplicated. The lookup tables are read twice, as are the key columns of
    ``rows`` if a table is too large to broadcast; materialize inputs that are costly to recompute.
    """
    if not lookups:
        return rows
    limit = broadcast_limit(rows.sparkSession)
    sizes = {index: lookup.max_bytes for index, lookup in enumerate(lookups)}
    unmeasured = {
        index: lookups[index].table for index, size in sizes.items() if size is None
    }
    sizes |= sizes_in_memory(unmeasured)
    joined = rows
    # Run the shuffle joins first, before the broadcast joins widen the rows.
    for index in sorted(sizes, key=lambda index: sizes[index] <= limit):
        lookup = lookups[index]
        key_aliases = {name: f"_key{index}_{name}" for name in lookup.on}
        table = lookup.table.withColumnsRenamed(key_aliases)
        eq_op = "<=>" if lookup.match_nulls else "="
        conditions = [
            f"{quoted(name)} {eq_op} {quoted(alias)}"
            for name, alias in key_aliases.items()
        ]
        if sizes[index] <= limit:
            table = broadcast(table)
        elif salt_exprs := _build_salt_expressions(rows, key_aliases):
            joined = joined.selectExpr("*", f"{salt_exprs[0]} AS _salt{index}")
            table = table.selectExpr("*", f"explode({salt_exprs[1]}) AS _copy{index}")
            conditions.append(f"_salt{index} = _copy{index}")
        joined = joined.join(table, expr(" AND ".join(conditions)), "left")
    added_cols = [
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name not in lookup.on
    ]
    return joined.selectExpr(*map(quoted, rows.columns + added_cols))


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys``, broadcasting ``keys`` if small enough."""
    return rows.join(
        broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "left_semi"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``having_keys``."""
    return rows.join(
        broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "left_anti"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is small enough to broadcast."""
    return size_in_memory(df) <= broadcast_limit(df.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum bytes of memory one broadcast lookup table may use on each executor."""
    return get_bytes_setting(spark, BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT)


def size_in_memory(df: DataFrame) -> int:
    """Return the uncompressed size of a DataFrame in bytes."""
    return sizes_in_memory({None: df})[None]


def sizes_in_memory(tables: Mapping[Name, DataFrame]) -> dict[Name, int]:
    """Return the uncompressed size of each table in bytes, measured in a single job."""
    if not tables:
        return {}
    row_sizes = union_all(
        table.selectExpr(
            f"{index} AS table_no", f"{row_size_sql(table.schema)} AS n_bytes"
        )
        for index, table in enumerate(tables.values())
    )
    sizes = dict(row_sizes.groupBy("table_no").sum("n_bytes").collect())
    return {name: sizes.get(index, 0) for index, name in enumerate(tables)}


def row_size_sql(schema: StructType) -> str:
    """Return SQL that estimates the size in bytes of a row in a broadcast table."""
    terms = [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(
                f"4L * coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return " + ".join(terms)


def _build_salt_expressions(
    rows: DataFrame, keys: dict[str, str]
) -> tuple[str, str] | None:
    """Return SQL for a left row's salt and a lookup row's salt array, or None if no key is hot.

    A key is hot if it fills half of an average shuffle partition. The salt is the input partition
    id, which spreads out even identical rows and stays the same when a task is retried.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(0.5 / n_partitions, _MIN_HOT_KEY_SHARE)
    key_hash = f"xxhash64({column_list(keys)})"
    frequent = approx_frequent_values(
        rows.selectExpr(f"{key_hash} AS hash"), ["hash"], share, share / 2
    )
    hot_hashes = ", ".join(f"{row.value}L" for row in frequent.collect())
    if not hot_hashes:
        return None
    dtypes = dict(rows.dtypes)
    lookup_key = ", ".join(
        f"try_cast({quoted(alias)} AS {dtypes[name]})" for name, alias in keys.items()
    )
    return (
        f"IF({key_hash} IN ({hot_hashes}), pmod(spark_partition_id(), {n_partitions}), 0)",
        f"sequence(0, IF(xxhash64({lookup_key}) IN ({hot_hashes}), {n_partitions - 1}, 0))",
    )
