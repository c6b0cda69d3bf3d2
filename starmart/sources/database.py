"""Read and write relational database tables over JDBC.

Table data is transferred only by Spark tasks. The driver's connection runs DDL and count queries.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import IntegrityError, TargetError
from starmart.model import INTEGER_TYPES
from starmart.operators.frames import union_all
from starmart.runtime import is_local_mode
from starmart.sources.slicing import Slicer

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.starmart.jdbc."
CONNECTIONS_SETTING = f"{SETTINGS_PREFIX}maxConnections"
DEFAULT_CONNECTIONS = 8

_URL_SETTING = f"{SETTINGS_PREFIX}url"
_MAX_WRITE_ATTEMPTS = 3
# Fallback mapping from Spark types to standard SQL types, used when the JDBC dialect has none.
_STANDARD_SQL_TYPES = {
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "timestamp_ntz": "TIMESTAMP",
}


class Transaction:
    """Runs statements on one connection. As in Spark, column names are quoted, table names not."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, sql: str) -> None:
        """Log and execute a SQL statement."""
        log.info("%s", sql)
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def integers(self, query: str) -> list[tuple[int, ...]]:
        """Fetch the small result of an aggregate query as integer tuples. Nulls are read as 0."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(query)
            column_indexes = range(1, result.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result.getLong, column_indexes))
                for _ in iter(result.next, False)
            ]

    def texts(self, query: str) -> list[str]:
        """Fetch the small result of a single-column query as strings."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(query)
            return [result.getString(1) for _ in iter(result.next, False)]

    def column_names(self, table: str) -> set[str]:
        with closing(self._connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return {
                metadata.getColumnName(i + 1).lower()
                for i in range(metadata.getColumnCount())
            }

    def table_names(self) -> set[str]:
        """Return the lowercased names of the tables in the connection's schema."""
        catalog = self._connection.getCatalog()
        schema = self._connection.getSchema()
        with closing(
            self._connection.getMetaData().getTables(catalog, schema, "%", None)
        ) as rows:
            return {
                rows.getString("TABLE_NAME").lower() for _ in iter(rows.next, False)
            }


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` with its connection ``properties``, such as ``user`` and ``password``.

    Each table read or write uses at most ``max_connections`` connections, which defaults to
    ``spark.starmart.jdbc.maxConnections``.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int | None = None
    batch_rows: int = 10_000

    def __post_init__(self) -> None:
        limit = self.max_connections or self.spark.conf.get(CONNECTIONS_SETTING, None)
        limit = str(limit or DEFAULT_CONNECTIONS)
        if not limit.isdigit() or int(limit) < 1:
            raise TargetError(
                f"{CONNECTIONS_SETTING} must be a positive number, not {limit!r}"
            )
        object.__setattr__(self, "max_connections", int(limit))

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.starmart.jdbc.url``, or None if it is unset.

        Other settings with the same prefix become connection properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX) and name != CONNECTIONS_SETTING
        }
        url = settings.pop("url", None)
        return cls(spark, url, settings) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> Database:
        """Return an in-memory Derby database for testing. It lasts until the driver JVM exits."""
        if not is_local_mode(spark):
            raise TargetError(
                f"executors cannot see an embedded database: set {_URL_SETTING}"
            )
        jvm_props = spark._jvm.java.lang.System.getProperties()
        jvm_props.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def read(self, table: str, serial_key: str | None = None) -> DataFrame:
        """Read a full table in parallel, using partitions with roughly equal row counts.

        ``serial_key`` is an auto-increment primary key, which allows partitioning from the index
        alone. Without one, the database must first count rows by value to find partition bounds.
        """
        options = self._read_options()
        if serial_key:
            ranges = self._key_ranges(table, serial_key)
            return self.spark.read.jdbc(
                self.url, table, predicates=ranges, properties=options
            )
        df = self.spark.read.jdbc(
            self.url, _validate_table_name(table), properties=options
        )
        int_columns = [
            self.quote(name) for name, dtype in df.dtypes if dtype in INTEGER_TYPES
        ]
        with self.transaction() as transaction:
            [(n_rows,)] = transaction.integers(f"SELECT COUNT(*) FROM {table}")
            n_partitions = max(1, min(self.max_connections, n_rows // self.batch_rows))
            slicer = Slicer(
                transaction.integers, table, math.ceil(n_rows / n_partitions)
            )
            predicates = slicer.conditions(n_rows, int_columns, n_partitions)
        if len(predicates) == 1:
            return df
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def read_totals(
        self,
        table: str,
        serial_key: str,
        group_by: Sequence[str],
        measures: Sequence[str],
    ) -> DataFrame:
        """Return ``group_by``, ``n_rows`` and the sums of the integer columns in ``measures``.

        The aggregation is pushed down to the database, with one connection per key range. The
        results are partial aggregates, so a group can span several rows.
        """
        group_keys = ", ".join(map(self.quote, group_by))
        sums = "".join(
            f", SUM(CAST({c} AS BIGINT)) AS {c}" for c in map(self.quote, measures)
        )
        select = f"SELECT {group_keys}, COUNT(*) AS {self.quote('n_rows')}{sums} FROM {table}"
        df = union_all(
            self.spark.read.jdbc(
                self.url,
                f"({select} WHERE {predicate} GROUP BY {group_keys}) totals",
                properties=self._read_options(),
            )
            for predicate in self._key_ranges(table, serial_key)
        )
        return df.selectExpr(
            *group_by, *(f"BIGINT({c}) AS {c}" for c in ["n_rows", *measures])
        )

    def overwrite(self, table: str, df: DataFrame, n_rows: int | None = None) -> None:
        """Overwrite a table with the data and schema of ``df``. Pass ``n_rows`` if it is known.

        A task that fails just after committing is retried and duplicates its rows, so the row count
        is verified afterwards and the write is retried on a mismatch.
        """
        expected = df.count() if n_rows is None else n_rows
        options = {
            "batchsize": str(self.batch_rows),
            "numPartitions": str(self.max_connections),
        }
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.write.jdbc(
                self.url,
                _validate_table_name(table),
                "overwrite",
                {**options, **self.properties},
            )
            with self.transaction() as transaction:
                [(written,)] = transaction.integers(f"SELECT COUNT(*) FROM {table}")
            if written == expected:
                return
        raise IntegrityError(f"{table} holds {written} rows instead of {expected}")

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append ``df`` to an existing table. Omitted columns take their defaults."""
        self.overwrite(staging_table_name(table), df)
        with self.transaction() as transaction:
            for statement in self.move_statements(table, df.columns):
                transaction.execute(statement)

    def move_statements(self, table: str, columns: Sequence[str]) -> list[str]:
        """Return the SQL that moves rows from ``staging_table_name(table)`` into ``table``."""
        column_list = ", ".join(map(self.quote, columns))
        return [
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table_name(table)}",
            f"DROP TABLE {staging_table_name(table)}",
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success, or rolls back and re-raises on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def column_type(self, type_name: str) -> str:
        """Map a Spark type name to this database's SQL type."""
        data_type = self.spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
            type_name
        )
        dialect_type = self._dialect().getJDBCType(data_type)
        if dialect_type.isDefined():
            return dialect_type.get().databaseTypeDefinition()
        return _STANDARD_SQL_TYPES.get(type_name, type_name.upper())

    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": str(self.batch_rows), **self.properties}

    def _key_ranges(self, table: str, serial_key: str) -> list[str]:
        key = self.quote(serial_key)
        with self.transaction() as transaction:
            [(low,)], [(high,)] = (
                transaction.integers(
                    f"SELECT {agg_func}({key}) FROM {_validate_table_name(table)}"
                )
                for agg_func in ("MIN", "MAX")
            )
        stride = max(self.batch_rows, (high - low) // self.max_connections + 1)
        starts = range(low, high + 1, stride)
        return [
            f"{key} BETWEEN {start} AND {min(start + stride - 1, high)}"
            for start in starts
        ]

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if class_name := self.properties.get("driver"):
            # JARs added with --jars are visible only to the thread's context class loader.
            driver = (
                java.lang.Thread.currentThread()
                .getContextClassLoader()
                .loadClass(class_name)
            )
            return driver.newInstance().connect(self.url, properties)
        return java.sql.DriverManager.getConnection(self.url, properties)


def staging_table_name(table: str) -> str:
    """Return the name of the staging table used to load rows into ``table`` in one transaction."""
    return f"{_validate_table_name(table)}_incoming"


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table):
        raise TargetError(f"{table!r} cannot name a table: use letters, digits and '_'")
    return table
