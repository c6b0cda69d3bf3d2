"""Load delimited files into a star schema through a staging step that also reports on them."""

from __future__ import annotations

from functools import partial

from starmart.errors import SourceError
from starmart.model import StarModel
from starmart.operators.lookup import having_keys
from starmart.plans import stage
from starmart.plans.publish import drop_star, extend_star
from starmart.plans.publish_database import (
    append_to_database_star,
    replace_database_star,
)
from starmart.plans.stage import LOADED_FILES, LoadReport
from starmart.runtime import new_scratch_path, materialize, run_concurrently
from starmart.sources.database import Database
from starmart.sources.delimited import DelimitedFiles, Require
from starmart.sources.delivery import Delivery
from starmart.sources.landing import PATH
from starmart.sources.warehouse import Draft, Warehouse


def replace_star_from_files(
    files: DelimitedFiles,
    model: StarModel,
    warehouse: Warehouse,
    *,
    require: Require = "any",
) -> LoadReport:
    """Rebuild the star from the files that have any or all of its fields, as set by ``require``.

    If every file is rejected, for example because of a wrong separator, the existing star is kept.
    """
    with warehouse.draft() as draft:
        drop_star(draft)
        stage.drop_stage(draft)
        return _raise_if_all_rejected(_load(draft, files, model, require))


def append_files_to_star(
    files: DelimitedFiles,
    model: StarModel,
    warehouse: Warehouse,
    *,
    require: Require = "all",
) -> LoadReport:
    """Incrementally load new files, identified by path, creating the star if it does not exist.

    Loaded files are recorded in the same release as their rows, so a rerun neither loses nor
    duplicates data. Rejected files are retried on every run.
    """
    with warehouse.draft() as draft:
        if LOADED_FILES in draft:
            paths = files.listing.select(PATH)
            new_paths = materialize(
                paths.join(draft.table(LOADED_FILES), PATH, "left_anti")
            )
            if new_paths.isEmpty():
                return LoadReport()
            files = files.narrowed(partial(having_keys, keys=new_paths))
        return _load(draft, files, model, require)


def load_files_to_database(
    files: DelimitedFiles,
    model: StarModel,
    database: Database,
    load_id: str | Delivery | None = None,
    *,
    require: Require = "any",
) -> LoadReport:
    """Rebuild the database's star from the files, or append to it if ``load_id`` is given.

    The staging and report tables are written to a new warehouse in the shared scratch directory.
    """
    with Warehouse(
        database.spark, new_scratch_path(database.spark, "stage")
    ).draft() as draft:
        staged = stage.stage_records(draft, files, model, require)
        report = _raise_if_all_rejected(
            stage.report_on_stage(draft, staged, files, model, require)
        )
    if load_id is None:
        replace_database_star(staged, model.conformed, database)
    else:
        append_to_database_star(staged, model.conformed, database, load_id)
    return report


def _load(
    draft: Draft, files: DelimitedFiles, model: StarModel, require: Require
) -> LoadReport:
    staged = stage.stage_records(draft, files, model, require)
    report, _ = run_concurrently(
        staged.sparkSession,
        [
            partial(stage.report_on_stage, draft, staged, files, model, require),
            partial(extend_star, draft, staged, model),
        ],
    )
    return report


def _raise_if_all_rejected(report: LoadReport) -> LoadReport:
    if report.n_rejected_files and not report.n_files:
        raise SourceError(
            "no file has the model's fields; check the separator and the model"
        )
    return report
