"""Incrementally maintained streaming aggregates.

No watermarks are used, so late records are always counted. ``measures`` are additive SQL
aggregates, such as ``{"n": "count(*)"}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.sql import column_list
from starmart.operators.frames import aggregate, union_all
from starmart.operators.history import Timeline, latest_per_key
from starmart.operators.lookup import having_keys
from starmart.plans.buckets import BucketedTable
from starmart.runtime import materialize, run_concurrently
from starmart.sources.warehouse import Draft, Warehouse
from starmart.streaming.sink import state_on_disk, write_batches


def stream_totals(
    stream_df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, str],
    warehouse: Warehouse,
    table: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals of all rows in ``table``. State holds one row per group."""
    return write_batches(
        aggregate(stream_df.groupBy(*by), **measures),
        warehouse,
        table,
        lambda draft, totals_df: draft.replace(table, totals_df),
        output_mode="complete",
        interval=interval,
    )


def stream_deduplicated_totals(
    stream_df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, str],
    warehouse: Warehouse,
    table: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals of distinct rows in ``table``, however late duplicates arrive.

    State holds one entry per distinct row, so pass only the record ID and the columns to aggregate.
    """
    # dropDuplicates would shuffle all duplicates of a row to one task, whereas an aggregate
    # combines them map-side. A row is new if it was first and last seen in the same batch.
    flagged_df = aggregate(
        stream_df.selectExpr("*", "current_timestamp() AS _batch_time").groupBy(
            *stream_df.columns
        ),
        _is_new="min(_batch_time) = max(_batch_time)",
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _update_totals(draft, table, by, measures, added=batch_df.filter("_is_new"))

    with state_on_disk(stream_df.sparkSession):
        return write_batches(
            flagged_df,
            warehouse,
            table,
            process_batch,
            output_mode="update",
            interval=interval,
        )


def stream_latest_report_totals(
    reports_df: DataFrame,
    timeline: Timeline,
    by: Sequence[str],
    measures: Mapping[str, str],
    warehouse: Warehouse,
    table: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals of the latest report per entity and period in ``table``.

    Each report that becomes current is appended to ``<table>_reports``, and the one it supersedes
    is subtracted from the totals. Writes therefore scale with the batch size, and a batch reads
    only the ``buckets`` containing its entities. One of the ``measures`` should be a row count,
    because a group is removed once all its measures are zero.
    """
    history_table = f"{table}_reports"
    grain = timeline.grain
    get_latest = partial(latest_per_key, key=grain, order_by=timeline.order_by)

    def nest_report(df: DataFrame, alias: str) -> DataFrame:
        rank_expr = f"struct({column_list(timeline.order_by)}) AS {alias}_rank"
        return df.selectExpr(
            *grain, f"struct({column_list(reports_df.columns)}) AS {alias}", rank_expr
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_df = materialize(get_latest(timeline.placed(batch_df)))
        superseded_df = None
        bucketed_table = BucketedTable(draft, history_table, timeline)
        if history_table in draft:
            keys_df = latest_df.select(*grain)
            existing_df = get_latest(
                having_keys(
                    bucketed_table.read(bucketed_table.touched_by(keys_df)), keys_df
                )
            )
            joined_df = nest_report(latest_df, "offer").join(
                nest_report(existing_df, "holder"), grain, "left"
            )
            upserts_df = materialize(
                joined_df.filter("holder IS NULL OR offer_rank > holder_rank")
            )
            latest_df = upserts_df.select("offer.*")
            superseded_df = upserts_df.filter("holder IS NOT NULL").select("holder.*")
        write_steps = [
            partial(bucketed_table.append, latest_df),
            partial(
                _update_totals, draft, table, by, measures, latest_df, superseded_df
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_steps)

    return write_batches(reports_df, warehouse, table, process_batch, interval=interval)


def _update_totals(
    draft: Draft,
    table: str,
    by: Sequence[str],
    measures: Mapping[str, str],
    added: DataFrame,
    removed: DataFrame | None = None,
) -> None:
    subtotal_dfs = [aggregate(added.groupBy(*by), **measures)]
    if removed is not None:
        negated_measures = {name: f"-({sql})" for name, sql in measures.items()}
        subtotal_dfs.append(aggregate(removed.groupBy(*by), **negated_measures))
    if table in draft:
        subtotal_dfs.append(draft.table(table))
    totals_df = aggregate(
        union_all(subtotal_dfs).groupBy(*by),
        **{name: f"sum({name})" for name in measures},
    )
    draft.replace(
        table, totals_df.filter(" OR ".join(f"{name} != 0" for name in measures))
    )
