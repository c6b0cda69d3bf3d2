"""Read the landing zone as a table with one row per file, tagged with its census year."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import SourceError
from starmart.functions.sql import literal
from starmart.sources.filesystem import Folder

PATH = "path"
YEAR = "census_year"
CONTENT = "content"
LANDED_SCHEMA = f"{PATH} string, {YEAR} int, landed_at timestamp, {CONTENT} binary"

# By default, a file stream silently ignores files over a week older than the newest it has seen,
# and moved or restored files keep their timestamps. The trade-off is that Spark tracks every path.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_YEAR_PATTERN = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"


def list_folder(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """List ``path``, ``census_year`` and ``landed_at`` for files whose name matches ``pattern``.

    The listing is recursive. The year is the first one in the path below ``location``, falling back
    to the last one in ``location``. Spark skips empty files and names starting with '.' or '_'.
    """
    folder = _require_folder(spark, location)
    files_df = (
        spark.read.format("binaryFile")
        .options(**folder_options(pattern))
        .load(folder.uri)
    )
    listing = _to_landed_schema(files_df, folder).drop(CONTENT)
    if listing.isEmpty():
        raise SourceError(f"{location} holds no file like {pattern}")
    return listing


def watch_folder(
    spark: SparkSession, location: str, pattern: str = "*", **options: str
) -> DataFrame:
    """Stream the ``list_folder`` rows with each file's ``content`` (up to Spark's 2 GiB limit)."""
    folder = _require_folder(spark, location)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        **folder_options(pattern) | NO_FILE_AGE_LIMIT_OPTIONS | options
    )
    return _to_landed_schema(reader.load(folder.uri), folder)


def single_row_batch_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a Parquet reader batch size of 1, for tables of landed files.

    Otherwise the vectorized reader packs thousands of values into one buffer, which cannot exceed
    2 GiB. Tables read through the original session are unaffected.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_READER_BATCH_SIZE_SETTING, 1)
    return cloned_session


def read_landed(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table of landed files without overflowing the reader buffer on large files."""
    files_df = (
        single_row_batch_session(spark).read.schema(LANDED_SCHEMA).parquet(location)
    )
    # A scan keeps the config of the session that created it; a union uses its left side's session.
    empty_df = spark.sql(
        f"SELECT inline(from_json('[]', 'array<struct<{LANDED_SCHEMA}>>')) LIMIT 0"
    )
    return empty_df.union(files_df)


def folder_options(pattern: str) -> dict[str, str]:
    """Return the reader options that ``list_folder`` uses to select files."""
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def _require_folder(spark: SparkSession, location: str) -> Folder:
    folder = Folder(spark, location)
    if not folder.exists():
        raise SourceError(f"{location} does not exist")
    return folder


def _to_landed_schema(files_df: DataFrame, folder: Folder) -> DataFrame:
    year_regex = rf"\A(?:[^/]*/){{{folder.uri.count('/') + 1}}}.*?{_YEAR_PATTERN}"
    path_year = (
        f"try_cast(regexp_extract(_metadata.file_path, {literal(year_regex)}) AS INT)"
    )
    fallback_year = ["NULL", *re.findall(_YEAR_PATTERN, folder.uri)][-1]
    return files_df.selectExpr(
        f"_metadata.file_path AS {PATH}",
        f"coalesce({path_year}, {fallback_year}) AS {YEAR}",
        "modificationTime AS landed_at",
        CONTENT,
    )
