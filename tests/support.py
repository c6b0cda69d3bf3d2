"""Test helpers for building small inputs, comparing results and injecting job failures."""

import os
import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.census.tables import SCHEMAS
from starmart.sources.filesystem import Folder
from starmart.sources.warehouse import Release


def make_df(spark, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_landed_df(
    spark, files: dict[str, bytes], years: dict[str, int] | None = None
) -> DataFrame:
    rows = [
        (path, (years or {}).get(path, 2021), content)
        for path, content in files.items()
    ]
    return make_df(spark, "path string, census_year int, content binary", rows)


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset of tuples, ignoring order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floats."""

    def get_dtypes(table):
        return [(field.name, field.type) for field in table.schema]

    assert get_dtypes(actual) == get_dtypes(expected)
    float_columns = [
        name for name, dtype in get_dtypes(actual) if pa.types.is_floating(dtype)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = (
        actual.sort_by(sort_keys).to_pydict(),
        expected.sort_by(sort_keys).to_pydict(),
    )
    for name, values in expected.items():
        if name in float_columns:
            values = [
                None if value is None else pytest.approx(value, 1e-11)
                for value in values
            ]
        assert actual[name] == values


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, object]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopped(at_release: int = 1, *, just_after: bool = False):
    """Inject and expect a failure just before or after the job publishes its n-th release."""
    original_create_text = Folder.create_text
    calls = []

    def failing_create_text(folder, relative, text):
        calls.append(relative)
        if len(calls) < at_release or just_after:
            original_create_text(folder, relative, text)
        if len(calls) >= at_release:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(Folder, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def folders_read(table: str):
    """Record which folders of a warehouse table the job reads, excluding those it wrote."""
    original_read = Release._read
    published_folders = set()
    accessed_folders = set()

    def read_spy(release, name, schema, folders):
        if name == table:
            published_folders.update(
                release.warehouse.release()._tables[name]["folders"]
            )
            accessed_folders.update(published_folders.intersection(folders))
        return original_read(release, name, schema, folders)

    with mock.patch.object(Release, "_read", read_spy):
        yield accessed_folders


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def backdate(file, days: int) -> None:
    """Set a file's timestamps ``days`` days in the past to simulate a moved or restored file."""
    timestamp = time.time() - days * 86_400
    os.utime(file, (timestamp, timestamp))


def write_table(folder, name: str, columns: str, rows) -> None:
    """Write a census table with only ``columns`` populated. Requires an active SparkSession."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(folder, f"{name}.parquet")
    )
