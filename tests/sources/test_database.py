import logging
import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from starmart import (
    Database,
    Dimension,
    Field,
    StarModel,
    TargetError,
    flatten,
)
from tests.support import row_multiset

MODEL = StarModel(
    (Dimension("dim_shop", (Field("shop", "string"), Field("opened", "date"))),),
    (Field("price", "decimal(9,2)"), Field("paid", "boolean")),
)
SCHEMA = "price decimal(9,2), paid boolean, shop string, opened date"
FIRST_BATCH = [
    (Decimal("1.50"), True, "São", date(2020, 1, 1)),
    (None, None, None, None),
]
SECOND_BATCH = [(Decimal("2.00"), False, "Abc", date(2021, 1, 1)), FIRST_BATCH[0]]


@pytest.fixture
def database(spark):
    return Database.embedded(spark, f"test_{uuid.uuid4().hex}")


def test_read_partitions_are_balanced_despite_nulls_skew_and_outliers(spark, database):
    key_expr = f"""CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL
                   WHEN id = 2 THEN {2**63 - 1} WHEN id = 5 THEN {-(2**63)} ELSE id END"""
    source_df = spark.range(3000).selectExpr(
        f"{key_expr} AS k", "int(NULL) AS gap", "int(id) AS n"
    )
    database.overwrite("t", source_df)
    loaded_df = replace(database, batch_rows=100).read("t")
    assert row_multiset(loaded_df) == row_multiset(source_df)
    partition_counts = row_multiset(loaded_df.select(spark_partition_id()))
    assert len(partition_counts) <= database.max_connections
    assert max(partition_counts.values()) <= 750
    assert row_multiset(loaded_df.filter("n < 10")) == row_multiset(
        source_df.filter("n < 10")
    )


def test_write_is_redone_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not attempts:
            attempts.append(original_jdbc(writer, url, table, "append", properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.overwrite("t", spark.range(5))
    database.append("t", spark.range(5, 7))
    assert row_multiset(database.read("t")) == row_multiset(spark.range(7))


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(TargetError):
        database.read("t; DROP TABLE u")
