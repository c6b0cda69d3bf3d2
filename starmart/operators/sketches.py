"""Single-pass approximate aggregations that shuffle small sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.functions.sql import quoted
from starmart.operators.frames import aggregate, aggregate_cases

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_LOG2_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.1 percentage points.
_QUANTILE_SKETCH_SIZE = 4000
_N_SHARDS = 256


def estimate_distinct_tuples(
    rows: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``name``, ``n_rows`` and a distinct count ``estimate`` per column set, with nulls."""
    sketch_aggs, merge_aggs = {}, {}
    for index, (name, columns) in enumerate(column_sets.items()):
        # Spark's hash functions skip nulls, so hash a null indicator after each value.
        hash_args = ", ".join(
            f"{column}, {column} IS NULL" for column in map(quoted, columns)
        )
        sketch_aggs[f"s{index}"] = (
            f"hll_sketch_agg(xxhash64({hash_args}), {_LOG2_REGISTERS})"
        )
        merge_aggs[name] = {
            "n_rows": "coalesce(sum(n_rows), 0)",
            "estimate": f"hll_sketch_estimate(hll_union_agg(s{index}))",
        }
    return aggregate_cases(
        _aggregate_per_shard(rows, [], **sketch_aggs), [], "name", merge_aggs
    )


def build_distinct_sketches(
    rows: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and a storable HyperLogLog ``sketch`` of ``column`` for each group."""
    shards = _aggregate_per_shard(
        rows, by, sketch=f"hll_sketch_agg({column}, {_LOG2_REGISTERS})"
    )
    return aggregate(
        shards.groupBy(*by), n_rows="sum(n_rows)", sketch="hll_union_agg(sketch)"
    )


def merge_distinct_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge stored sketches into ``n_rows`` and a distinct ``estimate`` per subset of ``by``."""
    return aggregate(
        sketches.cube(*by),
        n_rows="sum(n_rows)",
        estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Return ``column_name``, string ``value`` and count ``estimate`` for frequent non-null values.

    Every value in at least ``share`` of the rows is returned, and none below ``share - tolerance``.
    The estimation error, as a share of the rows, is less than half the ``tolerance``.
    """
    # The sketch overcounts by at most 3.5 / n_tracked of the rows.
    n_tracked = math.ceil(8 / tolerance)
    sketch_aggs, merge_aggs = {}, {}
    for index, name in enumerate(columns):
        sketch_aggs[f"s{index}"] = (
            f"approx_top_k_accumulate({quoted(name)}, {n_tracked})"
        )
        top_k = f"approx_top_k_estimate(approx_top_k_combine(s{index}, {n_tracked}), {n_tracked})"
        merge_aggs[name] = {
            "n_rows": "sum(n_rows)",
            "top": f"CAST({top_k} AS ARRAY<STRUCT<value: STRING, estimate: BIGINT>>)",
        }
    # Grouping skips the merge for empty input, which top-k sketches cannot handle.
    shards = _aggregate_per_shard(rows, [], **sketch_aggs).selectExpr(
        "*", "n_rows > 0 AS has_rows"
    )
    return (
        aggregate_cases(shards, ["has_rows"], "column_name", merge_aggs)
        .selectExpr("column_name", "n_rows", "inline(top)")
        .filter(f"value IS NOT NULL AND estimate >= {share - tolerance / 2} * n_rows")
        .drop("n_rows")
    )


def approx_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_values`` and a quantile ``estimate`` per group, ``column_name`` and ``percent``.

    The columns must be integers, and each estimate is a value present in the data. A column that
    is entirely null within a group produces no row for that group.
    """
    probabilities = f"array({', '.join(f'{percent / 100}D' for percent in percents)})"
    dtypes = dict(rows.dtypes)
    sketch_aggs, merge_aggs = {}, {}
    for index, name in enumerate(columns):
        sketch_aggs[f"n{index}"] = f"count({quoted(name)})"
        sketch_aggs[f"s{index}"] = (
            f"kll_sketch_agg_bigint({quoted(name)}, {_QUANTILE_SKETCH_SIZE})"
        )
        estimates = f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(s{index}), {probabilities})"
        merge_aggs[name] = {
            "n_values": f"sum(n{index})",
            "estimates": f"IF(sum(n{index}) > 0, CAST({estimates} AS ARRAY<{dtypes[name]}>), NULL)",
        }
    merged = aggregate_cases(
        _aggregate_per_shard(rows, by, **sketch_aggs), by, "column_name", merge_aggs
    )
    return merged.selectExpr(
        "*", "posexplode(estimates) AS (index, estimate)"
    ).selectExpr(
        *by,
        "column_name",
        f"array({', '.join(map(str, percents))})[index] AS percent",
        "n_values",
        "estimate",
    )


def _aggregate_per_shard(
    rows: DataFrame, by: Sequence[str], **sketch_aggs: str
) -> DataFrame:
    """Pre-aggregate per shard, so that no single task has to merge a sketch from every partition."""
    sharded = rows.selectExpr("*", f"pmod(spark_partition_id(), {_N_SHARDS}) AS _shard")
    return aggregate(sharded.groupBy(*by, "_shard"), n_rows="count(*)", **sketch_aggs)
