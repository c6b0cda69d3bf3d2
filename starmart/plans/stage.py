"""Parse delimited files once and stage them as Parquet for all downstream steps.

The staging area for a model consists of these warehouse tables:

``staged_records``  typed records with their source file, used to build the star schema
``loaded_files``    row and column counts for each accepted file
``rejected_files``  rejected files and the model fields they are missing
``failed_values``   values that failed to cast and were set to null, counted per file and field
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starmart.errors import TargetError
from starmart.functions.sql import quoted
from starmart.model import StarModel
from starmart.operators.conform import failed_values
from starmart.operators.frames import aggregate
from starmart.operators.numbering import with_row_position
from starmart.operators.profile import with_inferred_types
from starmart.runtime import materialize, run_concurrently
from starmart.sources.delimited import (
    IS_SEPARATED,
    DelimitedFiles,
    Require,
    has_columns,
)
from starmart.sources.filesystem import Folder
from starmart.sources.inventory import check_file_columns
from starmart.sources.landing import PATH, YEAR
from starmart.sources.warehouse import Draft

log = logging.getLogger(__name__)

STAGED_RECORDS = "staged_records"
LOADED_FILES = "loaded_files"
REJECTED_FILES = "rejected_files"
FAILED_VALUES = "failed_values"


@dataclass(frozen=True)
class LoadReport:
    """Summary metrics for one load. ``n_columns`` is the maximum column count across its files."""

    n_files: int = 0
    n_rows: int = 0
    n_columns: int = 0
    n_rejected_files: int = 0
    n_failed_values: int = 0


def stage_as_parquet(files: DelimitedFiles, target: str) -> DataFrame:
    """Write every column of every file as text, divided by year, and return it as stored.

    The file columns come first. Files whose header does not split are skipped. An existing target
    is refused untouched.
    """
    spark = files.listing.sparkSession
    _require_target_absent(Folder(spark, target))
    records = files.records_as_named(IS_SEPARATED)
    year_column = records.columns[files.file_columns.index(YEAR)]
    records.write.parquet(target, mode="errorifexists", partitionBy=year_column)
    staged_df = spark.read.schema(records.schema).parquet(target)
    return staged_df.selectExpr(*map(quoted, records.columns))


def stage_typed(files: DelimitedFiles, target: str) -> DataFrame:
    """Write only the data columns to Parquet, with lossless inferred types, and read them back.

    No model is required. Files whose header is not delimited are skipped; if no columns remain,
    nothing is written. If the target already exists, it is left unchanged and ``TargetError`` is
    raised.
    """
    spark = files.listing.sparkSession
    _require_target_absent(Folder(spark, target))
    raw_df = files.records_as_named(IS_SEPARATED)
    raw_df = raw_df.drop(*raw_df.columns[: len(files.file_columns)])
    if not raw_df.columns:
        log.warning("no header has several names; check the separator")
        return raw_df
    with_inferred_types(raw_df, plain=True).write.parquet(target, mode="errorifexists")
    return spark.read.parquet(target)


def _require_target_absent(target: Folder) -> None:
    if target.exists():
        raise TargetError(f"{target.uri} exists already")


def drop_stage(draft: Draft) -> None:
    """Drop the staged records and report tables of previous loads from a draft."""
    for name in (STAGED_RECORDS, LOADED_FILES, REJECTED_FILES, FAILED_VALUES):
        draft.drop(name)


def stage_records(
    draft: Draft, files: DelimitedFiles, model: StarModel, require: Require
) -> DataFrame:
    """Append the files' typed records to the staging table and return them for ``extend_star``."""
    file_filter = has_columns([field.source for field in model.fields], require)
    records = files.typed_records(
        model.fields, file_filter, keep=[PATH], on_bad_value="list"
    )
    return draft.append(STAGED_RECORDS, with_row_position(records))


def report_on_stage(
    draft: Draft,
    staged: DataFrame,
    files: DelimitedFiles,
    model: StarModel,
    require: Require,
) -> LoadReport:
    """Write the three report tables for the records returned by ``stage_records``."""
    source_columns = [field.source for field in model.fields]
    checked = materialize(check_file_columns(files, source_columns, require))
    row_counts = aggregate(staged.groupBy(PATH), n_rows="count(*)")
    accepted = (
        checked.filter("accepted").join(row_counts, PATH, "left").fillna({"n_rows": 0})
    )
    cast_failures = failed_values(staged, [PATH])
    failure_counts = aggregate(
        cast_failures.groupBy(*cast_failures.columns), n_values="count(*)"
    )
    loaded, rejected, failures = run_concurrently(
        staged.sparkSession,
        [
            partial(draft.append, LOADED_FILES, accepted.drop("accepted")),
            partial(
                draft.replace,
                REJECTED_FILES,
                checked.filter("NOT accepted").drop("accepted"),
            ),
            partial(draft.append, FAILED_VALUES, failure_counts),
        ],
    )
    report = _build_load_report(loaded, rejected, failures)
    level = (
        logging.WARNING
        if report.n_rejected_files or report.n_failed_values
        else logging.INFO
    )
    log.log(level, "%s; details are in %s", report, draft.warehouse.folder.uri)
    return report


def _build_load_report(
    loaded: DataFrame, rejected: DataFrame, failures: DataFrame
) -> LoadReport:
    combined_df = (
        loaded.select("n_rows", "n_columns")
        .unionByName(rejected.select(PATH), allowMissingColumns=True)
        .unionByName(failures.select("n_values"), allowMissingColumns=True)
    )
    metrics_df = aggregate(
        combined_df,
        n_files="count(n_rows)",
        n_rows="coalesce(sum(n_rows), 0)",
        n_columns="coalesce(max(n_columns), 0)",
        n_rejected_files=f"count({PATH})",
        n_failed_values="coalesce(sum(n_values), 0)",
    )
    return LoadReport(**metrics_df.first().asDict())
