"""Streaming ingestion of landed files into a typed table, and of records into a star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.model import Field, StarModel
from starmart.plans.publish import extend_star, pin_records
from starmart.plans.stage import REJECTED_FILES
from starmart.runtime import run_concurrently
from starmart.sources.delimited import LandedFiles, TextFormat, has_columns
from starmart.sources.inventory import check_file_columns
from starmart.sources.landing import YEAR
from starmart.sources.warehouse import Draft, Warehouse
from starmart.streaming.sink import write_batches

LANDED_RECORDS = "landed_records"


def ingest_files(
    landing_stream: DataFrame,
    text_format: TextFormat,
    fields: Sequence[Field],
    warehouse: Warehouse,
    *,
    recognised_by: Sequence[Field] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each landing file's records to ``landed_records``, which is divided by year.

    Values that do not fit become null. A file with none of the fields ``recognised_by`` (by
    default all ``fields``) is listed in ``rejected_files`` instead.
    """
    expected = [field.source for field in recognised_by or fields]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        files = LandedFiles(batch_df, text_format)
        records = files.typed_records(fields, has_columns(expected, "any"))
        rejected = (
            check_file_columns(files, expected, "any")
            .filter("NOT accepted")
            .drop("accepted")
        )
        writes = [
            partial(draft.append, LANDED_RECORDS, records, YEAR),
            partial(draft.append, REJECTED_FILES, rejected),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return write_batches(
        landing_stream, warehouse, LANDED_RECORDS, process_batch, interval=interval
    )


def stream_to_star(
    records: DataFrame,
    model: StarModel,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of records to a star schema, inserting new dimension members as needed."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        extend_star(draft, pin_records(batch_df, model), model)

    return write_batches(
        records, warehouse, model.fact_name, process_batch, interval=interval
    )
