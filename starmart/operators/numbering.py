"""Assign gapless sequential IDs without moving the data to a single partition.

Each row is tagged with its position, and the result is materialized so that recomputation after an
executor failure cannot change it. Per-partition row counts then determine the offset to add to
each partition's positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from starmart.functions.sql import quoted
from starmart.model import ID
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups
from starmart.runtime import materialize

# Maximum number of offsets to inline in the query plan; above this, join them as a lookup table.
RUNS_IN_PLAN = 10_000

_POSITION = "_position"
_RUN = "_run"
_SHIFT = "_shift"
# monotonically_increasing_id stores the row counter in this many low bits, below the partition ID.
_COUNTER_BITS = 33


def assign_sequential_ids(
    rows: DataFrame, order_by: Sequence[str] = (), *, start: int = 1
) -> DataFrame:
    """Prepend an ``id`` column of unique, consecutive values beginning at ``start``.

    With ``order_by``, IDs follow that sort order (nulls first) regardless of input partitioning, at
    the cost of one shuffle. Without it, the rows are not shuffled.
    """
    ordered_df = _sort_with_tiebreaker(rows, order_by) if order_by else rows
    return number_stamped(materialize(with_row_position(ordered_df)), start)


def assign_ids_by_series(
    rows: DataFrame,
    series: str,
    order_by: Sequence[str],
    start_ids: Sequence[int],
    **sum_exprs: str,
) -> tuple[DataFrame, list[Counter[str]]]:
    """Assign IDs to multiple series in one sort. The ``series`` column indexes into ``start_ids``.

    Also returns, for each series, ``n_rows`` and the sum of each SQL expression in ``sum_exprs``.
    """
    positioned_df = materialize(
        with_row_position(_sort_with_tiebreaker(rows, [series, *order_by]))
    )
    return _assign_ids_from_positions(
        positioned_df, quoted(series), start_ids, **sum_exprs
    )


def with_row_position(rows: DataFrame) -> DataFrame:
    """Add a row position column.

    This is the first step of ``assign_sequential_ids``, for jobs that already materialize the rows.
    """
    return rows.selectExpr("*", f"monotonically_increasing_id() AS {_POSITION}")


def number_stamped(stored: DataFrame, start: int = 1) -> DataFrame:
    """Convert row positions to sequential IDs, the second step of ``assign_sequential_ids``.

    ``stored`` must be the complete output of one ``with_row_position`` call, read back from storage.
    """
    return _assign_ids_from_positions(stored, "0", [start])[0]


def _sort_with_tiebreaker(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort with the source partition ID as a tiebreaker, so skewed keys can span many partitions."""
    tagged_df = rows.selectExpr("*", "spark_partition_id() AS _origin")
    return tagged_df.orderBy(*map(quoted, order_by), "_origin").drop("_origin")


def _assign_ids_from_positions(
    positioned_df: DataFrame, series: str, start_ids: Sequence[int], **sum_exprs: str
) -> tuple[DataFrame, list[Counter[str]]]:
    # A run is the rows of one series within one partition. The partition ID and series index are
    # both non-decreasing in row order, so their sum uniquely identifies the run.
    run_id_expr = f"CAST(shiftright({_POSITION}, {_COUNTER_BITS}) + {series} AS INT)"
    run_stats_df = aggregate(
        positioned_df.groupBy(expr(f"{run_id_expr} AS {_RUN}")),
        series=f"min({series})",
        first_position=f"min({_POSITION})",
        n_rows="count(*)",
        **{name: f"sum({sql})" for name, sql in sum_exprs.items()},
    )
    summaries = run_stats_df.take(RUNS_IN_PLAN + 1)
    if len(summaries) <= RUNS_IN_PLAN:
        with_offset_df = positioned_df.selectExpr(
            "*", f"{_offset_array_sql(summaries, start_ids)}[{run_id_expr}] AS {_SHIFT}"
        )
    else:
        run_stats_df = materialize(run_stats_df)
        offset_lookup = Lookup(
            materialize(_build_offset_table(run_stats_df, start_ids)), [_RUN]
        )
        with_offset_df = join_lookups(
            positioned_df.selectExpr("*", f"{run_id_expr} AS {_RUN}"), offset_lookup
        )
        by_series = run_stats_df.groupBy("series")
        summaries = aggregate(
            by_series, **{name: f"sum({name})" for name in ("n_rows", *sum_exprs)}
        ).collect()

    totals: list[Counter[str]] = [Counter() for _ in start_ids]
    for summary in summaries:
        totals[summary.series].update(
            {name: summary[name] for name in ("n_rows", *sum_exprs)}
        )
    data_columns = (quoted(name) for name in positioned_df.columns if name != _POSITION)
    return (
        with_offset_df.selectExpr(f"{_POSITION} + {_SHIFT} AS {ID}", *data_columns),
        totals,
    )


def _offset_array_sql(run_stats: Sequence[Row], start_ids: Sequence[int]) -> str:
    next_ids = list(start_ids)
    offsets = [0] * (max((run[_RUN] for run in run_stats), default=0) + 1)
    for run in sorted(run_stats):
        offsets[run[_RUN]] = next_ids[run.series] - run.first_position
        next_ids[run.series] += run.n_rows
    return f"CAST(split('{','.join(map(str, offsets))}', ',') AS ARRAY<BIGINT>)"


def _build_offset_table(run_stats_df: DataFrame, start_ids: Sequence[int]) -> DataFrame:
    """Compute each run's ID offset. The window covers one row per run, not the full dataset."""
    start = f"array({', '.join(f'{start_id}L' for start_id in start_ids)})[series]"
    preceding_count_expr = (
        f"sum(n_rows) OVER (PARTITION BY series ORDER BY {_RUN}) - n_rows"
    )
    return run_stats_df.selectExpr(
        _RUN, f"{start} + {preceding_count_expr} - first_position AS {_SHIFT}"
    )
