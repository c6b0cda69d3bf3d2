"""A folder of Parquet tables with atomic multi-table commits.

Each write goes to its own folder, ``<table>/_write=<random>``. A release is a small JSON manifest
that lists the folders of each table, and readers use the latest one. The manifest is written last,
so a failed job leaves only unreferenced folders. Nothing is overwritten or deleted. A warehouse
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starmart.errors import SourceError, TargetError
from starmart.functions.sql import quoted
from starmart.model import is_valid_identifier
from starmart.sources.filesystem import Folder

_RELEASES_DIR = "_releases"
_WRITE = "_write"
_WRITTEN, _MERGED = "w", "m"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# One or more integer or date partition columns.
PartitionBy = str | list[str] | None


class Release:
    """A snapshot of a warehouse's tables, with job metadata stored in ``notes``."""

    def __init__(
        self, warehouse: Warehouse, number: int, content: dict[str, Any]
    ) -> None:
        self.warehouse = warehouse
        self.number = number
        self.notes: dict[str, Any] = content["notes"]
        self._tables: dict[str, dict[str, Any]] = content["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> DataFrame:
        """Read a table as of this release. Later releases do not affect the DataFrame."""
        if name not in self:
            raise SourceError(
                f"{self.warehouse.folder.uri} has no published table {name}"
            )
        return self._read(name, self._schema(name), self._tables[name]["folders"])

    def partitions(self, name: str, values: Iterable[Any]) -> DataFrame:
        """Read the partitions with the given ``values``. All other folders are pruned."""
        selected = _partition_folders(self.partition_by(name), values)
        folders = [
            path
            for path in self._tables[name]["folders"]
            if _partition_of(path) in selected
        ]
        return self._read(name, self._schema(name), folders)

    def partition_by(self, name: str) -> PartitionBy:
        return self._tables[name]["partition_by"]

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet folders, for tools that read them directly."""
        return [
            self.warehouse.folder / f"{name}/{path}"
            for path in self._tables[name]["folders"]
        ]

    def to_json(self) -> str:
        return json.dumps({"tables": self._tables, "notes": self.notes})

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _read(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        base_path = self.warehouse.folder / name
        reader = self.warehouse.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*map(quoted, schema.names))


class Draft(Release):
    """The next, uncommitted release. Writes run eagerly and return the rows as stored."""

    def replace(
        self, name: str, df: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Replace the entire table with ``df``."""
        schema = _to_nullable_schema(df.schema)
        folders = self._write(name, df, partition_by)
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": folders,
        }
        return self._read(name, schema, folders)

    def append(
        self, name: str, df: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Append ``df``, creating the table if needed. Columns missing on either side are null."""
        return self._extend(name, df, partition_by, replaced=None)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: PartitionBy, values: Iterable[Any]
    ) -> DataFrame:
        """Replace only the partitions in ``values`` (tuples for multiple columns) with ``df``."""
        return self._extend(
            name, df, partition_by, _partition_folders(partition_by, values)
        )

    def merge_recent(self, name: str, min_writes: int) -> None:
        """Compact the appends since the last merge into one write, once there are ``min_writes``.

        Unlike ``Warehouse.compact``, this rewrites each row at most once, so it is cheap enough for
        streaming jobs.
        """
        table = self._tables[name]
        recent = [
            path
            for path in table["folders"]
            if not path.startswith(f"{_WRITE}={_MERGED}")
        ]
        if len({path.partition("/")[0] for path in recent}) >= min_writes:
            df = self._read(name, self._schema(name), recent)
            merged = self._write(name, df, table["partition_by"], _MERGED)
            table["folders"] = sorted(set(table["folders"]) - set(recent)) + merged

    def drop(self, name: str) -> None:
        """Remove a table from this release without deleting its files."""
        self._tables.pop(name, None)

    def _extend(
        self,
        name: str,
        df: DataFrame,
        partition_by: PartitionBy,
        replaced: set[str] | None,
    ) -> DataFrame:
        schema, retained = _to_nullable_schema(df.schema), []
        if name in self:
            if self._tables[name]["partition_by"] != partition_by:
                raise TargetError(
                    f"{name} is divided by {self._tables[name]['partition_by']}"
                )
            schema, retained = (
                _merge_schemas(name, self._schema(name), schema),
                self._tables[name]["folders"],
            )
        folders = self._write(name, df, partition_by)
        if replaced is not None:
            if unexpected := set(map(_partition_of, folders)) - replaced:
                raise TargetError(
                    f"the new rows of {name} also belong to {sorted(unexpected)}"
                )
            retained = [
                folder for folder in retained if _partition_of(folder) not in replaced
            ]
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": retained + folders,
        }
        return self._read(name, _to_nullable_schema(df.schema), folders)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: PartitionBy,
        prefix: str = _WRITTEN,
    ) -> list[str]:
        if not is_valid_identifier(name):
            raise TargetError(
                f"{name!r} cannot name a table: use letters, digits and '_'"
            )
        root = self.warehouse.folder
        folder = f"{_WRITE}={prefix}{uuid.uuid4().hex}"
        df.write.parquet(root / f"{name}/{folder}", partitionBy=partition_by)
        folders = [folder]
        for column in _columns(partition_by):
            entries = (
                (path, child)
                for path in folders
                for child in root.names(f"{name}/{path}")
            )
            folders = [
                f"{path}/{child}"
                for path, child in entries
                if child.startswith(f"{column}=")
            ]
        return folders


class Warehouse:
    """Versioned tables under ``location``, on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._last_seen: int | None = None

    def release(self, number: int | None = None) -> Release:
        """Return release ``number``, or the latest by default. Release 0 is the empty warehouse."""
        return Release(self, *self._load(number))

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest release. Use ``release()`` to read several consistently."""
        return self.release().table(name)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes atomically if the block exits without an error."""
        draft = Draft(self, *self._load(None))
        old_manifest = draft.to_json()
        yield draft
        if (new_manifest := draft.to_json()) != old_manifest:
            draft.number += 1
            self.folder.create_text(_release_path(draft.number), new_manifest)

    def save(
        self, name: str, df: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Replace one table and return it as stored."""
        with self.draft() as draft:
            return draft.replace(name, df, partition_by)

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table to compact the small files left by frequent appends."""
        with self.draft() as draft:
            return draft.replace(name, draft.table(name), draft.partition_by(name))

    def unused_folders(self) -> list[str]:
        """List write folders not referenced by the latest release, for retention cleanup."""
        release = self.release()
        referenced = {
            folder for name in release.table_names for folder in release.folders(name)
        }
        referenced |= {folder.rpartition("/")[0] for folder in referenced}
        write_folders = (
            self.folder / f"{table}/{entry}"
            for table in self.folder.names()
            for entry in self.folder.names(table)
            if entry.startswith(f"{_WRITE}=")
        )
        return [folder for folder in write_folders if folder not in referenced]

    def _newest_number(self) -> int:
        """Return the latest release number.

        Only the first call lists the releases; later calls probe forward from the cached number.
        """
        if self._last_seen is None:
            stems = (
                name.removesuffix(".json") for name in self.folder.names(_RELEASES_DIR)
            )
            self._last_seen = max(map(int, filter(str.isdigit, stems)), default=0)
        number = self._last_seen
        while self.folder.exists(_release_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _load(self, number: int | None) -> tuple[int, dict[str, Any]]:
        if number is None:
            number = self._newest_number()
        if number == 0:
            return 0, {"tables": {}, "notes": {}}
        if not self.folder.exists(_release_path(number)):
            raise SourceError(f"{self.folder.uri} has no release {number}")
        return number, json.loads(self.folder.read_text(_release_path(number)))


def _release_path(number: int) -> str:
    return f"{_RELEASES_DIR}/{number:010d}.json"


def _columns(partition_by: PartitionBy) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else partition_by or []


def _partition_folders(partition_by: PartitionBy, values: Iterable[Any]) -> set[str]:
    def to_partition_path(value: Any) -> str:
        pairs = zip(
            _columns(partition_by), value if isinstance(value, tuple) else [value]
        )
        return "/".join(
            f"{name}={_NULL_PARTITION if v is None else v}" for name, v in pairs
        )

    return set(map(to_partition_path, values))


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _to_nullable_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(column.name, column.dataType) for column in schema]
    ).toNullable()


def _merge_schemas(name: str, stored: StructType, incoming: StructType) -> StructType:
    columns = {column.name.lower(): column for column in stored}
    for column in incoming:
        existing = columns.setdefault(column.name.lower(), column)
        if existing.dataType != column.dataType:
            raise TargetError(
                f"{name}.{existing.name} is stored as {existing.dataType.simpleString()}"
            )
    return StructType(list(columns.values()))
