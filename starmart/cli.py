"""Command-line interface with one command per pipeline step, from landed archives to dashboard."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.census import catalog, models
from starmart.census.dashboard import cards
from starmart.errors import ModelError, StarmartError, TargetError
from starmart.model import Star, StarModel
from starmart.operators.conform import conform_to_schema
from starmart.operators.integrity import (
    referential_integrity_report,
    require_valid_keys,
)
from starmart.operators.profile import table_summary
from starmart.plans import advice, load_archives, load_files, publish, publish_database
from starmart.plans.constellation import replace_constellation
from starmart.plans.stage import stage_typed
from starmart.runtime import session_builder
from starmart.sources import inventory
from starmart.sources.database import Database
from starmart.sources.delimited import FolderFiles, Require, TextFormat, has_columns
from starmart.sources.delivery import Delivery
from starmart.sources.landing import list_folder, watch_folder
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import ingest_files

Arguments = argparse.Namespace

_PRESETS = {
    "infrastructure": (models.INFRASTRUCTURE, models.INFRASTRUCTURE_FORMAT),
    "enrolment": (models.ENROLMENT, models.ENROLMENT_FORMAT),
}
_CSV_GLOB = "*.[cC][sS][vV]"
_ZIP_GLOB = "*.[zZ][iI][pP]"

_OPTIONS = {
    "source": {"help": "a file, or a folder that is searched with its subfolders"},
    "target": {"help": "the folder to write to"},
    "star": {"help": "a warehouse folder, or the JDBC URL of a database"},
    "job": {"help": "one of the names that 'starmart jobs' lists"},
    "data_dir": {"help": "the folder of the census's Parquet tables"},
    "--target": {"help": "where a job that writes keeps its tables"},
    "--year": {
        "type": int,
        "action": "append",
        "help": "only this census year; may be repeated",
    },
    "--member": {
        "default": models.SCHOOLS_ARCHIVE_MEMBER,
        "help": "the file wanted from each archive",
    },
    "--model": {
        "default": "infrastructure",
        "help": f"{', '.join(_PRESETS)}, or a JSON file",
    },
    "--separator": {
        "help": "between fields; by default that of the model's deliveries, or '|'"
    },
    "--encoding": {"default": "latin1", "help": "latin1, utf-8 or ascii"},
    "--standard-quotes": {
        "action": "store_true",
        "help": "any field may be enclosed in quotes",
    },
    "--pattern": {"default": _CSV_GLOB, "help": "which file names to read"},
    "--require": {
        "choices": ("any", "all"),
        "help": "how many of the model's fields a file needs; all for enrolment, else any",
    },
    "--parquet": {
        "action": "store_true",
        "help": "the source is a Parquet table, not text files",
    },
    "--dialect": {
        "default": "postgresql",
        "help": "the kind of database, as in a JDBC URL",
    },
    "--fact": {
        "nargs": 2,
        "metavar": ("TABLE", "MODEL"),
        "action": "append",
        "required": True,
        "help": "a Parquet table and its model, which names its fact; may be repeated",
    },
    "--append": {
        "action": "store_true",
        "help": "extend the star instead of replacing it",
    },
    "--load-id": {"help": "names the delivery when appending to a database"},
    "--properties": {
        "type": Path,
        "help": "a JSON file of JDBC properties, such as the password",
    },
    "--interval": {
        "help": "such as '1 minute'; without it, take in what has landed and stop"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 50, "help": "how many rows to print"},
}
_FORMAT_OPTIONS = ("--separator", "--encoding", "--standard-quotes")
_FILE_OPTIONS = (*_FORMAT_OPTIONS, "--pattern")
_STAR_OPTIONS = ("star", "--model", "--properties")
_OUTPUT_OPTIONS = ("--output", "--show")


def extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract one file from each zip archive, skipping those already extracted."""
    archives = list_folder(spark, args.source, _ZIP_GLOB)
    return load_archives.extract_years(archives, args.member, args.target, args.year)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load zip archives into a table partitioned by year, skipping years already loaded."""
    archives = list_folder(spark, args.source, _ZIP_GLOB)
    warehouse = Warehouse(spark, args.target)
    years = load_archives.ingest_years(
        archives, args.member, _get_text_format(args), warehouse, args.year
    )
    print("years loaded:", ", ".join(map(str, years)) or "none")


def columns(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the columns of each delimited file."""
    return inventory.header_fields(_files(spark, args))


def stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert delimited files losslessly into one typed Parquet table, without a model."""
    return table_summary(stage_typed(_files(spark, args), args.target)).orderBy(
        "column_name"
    )


def suggest(spark: SparkSession, args: Arguments) -> None:
    """Print a suggested model for delimited files as JSON, to edit and pass to --model."""
    model = advice.proposed_model(advice.recommend_model(_files(spark, args)))
    if model is None:
        raise ModelError(
            "no column looks like a code, so there is no dimension to propose"
        )
    print(json.dumps(model.to_config(), indent=2))


def preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Dry-run a database load, printing its SQL statements and the row count of each table."""
    model = _get_model(args)
    database = Database(spark, f"jdbc:{args.dialect}:")
    for statement in publish_database.publish_statements(model, database):
        print(f"{statement};")
    summary = publish_database.preview_star(
        _read_records(spark, args, model), model.conformed, database
    )
    return summary.select("table_name", "n_rows").distinct().orderBy("table_name")


def load(spark: SparkSession, args: Arguments) -> None:
    """Load delimited files into a star schema in a warehouse directory or a database."""
    files = _files(spark, args)
    model = _get_model(args)
    database = _get_database(spark, args)
    require = _get_require_mode(args, model)
    if database is None:
        load_fn = (
            load_files.append_files_to_star
            if args.append
            else load_files.replace_star_from_files
        )
        print(load_fn(files, model, Warehouse(spark, args.star), require=require))
        return
    if args.append and not args.load_id:
        raise TargetError("appending to a database needs --load-id")
    delivery = (
        Delivery.of_files(spark, args.source, args.load_id) if args.append else None
    )
    print(
        load_files.load_files_to_database(
            files, model, database, delivery, require=require
        )
    )


def combine(spark: SparkSession, args: Arguments) -> None:
    """Load multiple Parquet tables into one warehouse as fact tables with conformed dimensions."""
    sources = [
        (spark.read.parquet(table), _load_model(model)) for table, model in args.fact
    ]
    print(
        "facts loaded:",
        ", ".join(replace_constellation(sources, Warehouse(spark, args.target))),
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Stream delimited files into a typed staging table as they arrive."""
    file_stream = watch_folder(spark, args.source, args.pattern)
    warehouse = Warehouse(spark, args.target)
    fields = _get_model(args).fields
    query = ingest_files(
        file_stream, _get_text_format(args), fields, warehouse, interval=args.interval
    )
    query.awaitTermination()


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a star schema's primary and foreign keys, and fail on any violation."""
    star = _load_star(spark, args)
    require_valid_keys(star)
    return referential_integrity_report(star).orderBy("table_name")


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the dashboard cards from an infrastructure star schema."""
    return cards.compute_cards(_load_star(spark, args)).orderBy(
        "card", "item", "subitem"
    )


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one census job on a directory of Parquet tables."""
    job = catalog.jobs().get(args.job)
    if job is None:
        raise StarmartError(f"there is no job {args.job}; see 'starmart jobs'")
    if args.target is None:
        return job(spark, args.data_dir)
    if "target" not in inspect.signature(job).parameters:
        raise TargetError(
            f"{args.job} keeps no tables in a folder; use --output for its result"
        )
    return job(spark, args.data_dir, target=args.target)


_COMMANDS: dict[
    Callable[[SparkSession, Arguments], DataFrame | None], tuple[str, ...]
] = {
    extract: ("source", "target", "--year", "--member", *_OUTPUT_OPTIONS),
    ingest: ("source", "target", "--year", "--member", *_FORMAT_OPTIONS),
    columns: ("source", *_FILE_OPTIONS, *_OUTPUT_OPTIONS),
    stage: ("source", "target", *_FILE_OPTIONS, *_OUTPUT_OPTIONS),
    suggest: ("source", *_FILE_OPTIONS),
    preview: (
        "source",
        "--model",
        "--dialect",
        "--parquet",
        *_FILE_OPTIONS,
        "--require",
        *_OUTPUT_OPTIONS,
    ),
    load: (
        "source",
        *_STAR_OPTIONS,
        *_FILE_OPTIONS,
        "--require",
        "--append",
        "--load-id",
    ),
    combine: ("target", "--fact"),
    watch: ("source", "target", "--model", *_FILE_OPTIONS, "--interval"),
    check: (*_STAR_OPTIONS, *_OUTPUT_OPTIONS),
    dashboard: (*_STAR_OPTIONS, *_OUTPUT_OPTIONS),
    run: ("job", "data_dir", "--target", *_OUTPUT_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in catalog.jobs().items():
            print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        result = args.command(spark, args)
    except StarmartError as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starmart", description="Star schemas from wide files."
    )
    parser.add_argument(
        "--spark-log", default="ERROR", help="the level of Spark's own log"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("jobs", help="List the census jobs.").set_defaults(
        command=None
    )
    return parser


def _get_model(args: Arguments) -> StarModel:
    return _load_model(args.model)


def _load_model(name: str) -> StarModel:
    if name in _PRESETS:
        return _PRESETS[name][0]
    try:
        return StarModel.from_config(json.loads(Path(name).read_text(encoding="utf-8")))
    except (OSError, json.JSONDecodeError) as error:
        raise ModelError(f"cannot read the model {name}: {error}") from error


def _get_require_mode(args: Arguments, model: StarModel) -> Require:
    return args.require or ("all" if model == models.ENROLMENT else "any")


def _read_records(spark: SparkSession, args: Arguments, model: StarModel) -> DataFrame:
    """Read the source records that a load would ingest, using the model's column names."""
    if args.parquet:
        return conform_to_schema(spark.read.parquet(args.source), model.fields)
    header_filter = has_columns(
        [field.source for field in model.fields], _get_require_mode(args, model)
    )
    return _files(spark, args).typed_records(model.fields, header_filter, keep=[])


def _get_text_format(args: Arguments) -> TextFormat:
    _, default_format = _PRESETS.get(
        getattr(args, "model", None), _PRESETS["infrastructure"]
    )
    return TextFormat(
        args.separator or default_format.separator, args.encoding, args.standard_quotes
    )


def _files(spark: SparkSession, args: Arguments) -> FolderFiles:
    return FolderFiles.open(spark, args.source, _get_text_format(args), args.pattern)


def _get_database(spark: SparkSession, args: Arguments) -> Database | None:
    if not args.star.startswith("jdbc:"):
        return None
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    return Database(spark, args.star, properties)


def _load_star(spark: SparkSession, args: Arguments) -> Star:
    if database := _get_database(spark, args):
        return publish_database.read_database_star(database, _get_model(args))
    return publish.read_star(Warehouse(spark, args.star).release())
