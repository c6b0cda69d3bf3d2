"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from starmart.operators.lookup import fits_broadcast
from starmart.runtime import materialize, materialized_size_bytes

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASK_BYTES = 4 << 20
# Readers load a whole row group, so keep row groups small and check their size after every row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def checkpoint_and_resize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and coalesce it according to its size.

    The session's partition count is tuned for raw text, and most derived tables are far smaller.
    """
    spark = df.sparkSession
    with _shuffle_cleanup(spark):
        stored = materialize(df.select("*"))
    n_tasks = max(
        materialized_size_bytes(stored) // _TASK_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return stored.coalesce(n_tasks)


def materialize_as_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    A more compact alternative to ``checkpoint_and_resize`` for rows that are megabytes each.
    """
    with _shuffle_cleanup(df.sparkSession):
        df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_partitioned(stored: DataFrame, key: str, n_tasks: int) -> Iterator[DataFrame]:
    """Repartition a materialized table by ``key`` and persist it for repeated grouping on that key.

    The data stays on executor disks until the context exits. Lost partitions are recomputed.
    """
    partitioned_df = stored.repartition(n_tasks, key).persist(StorageLevel.DISK_ONLY)
    try:
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, as files otherwise accumulate on disk until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is non-null and not in ``rejected``."""
    rejected_ids = broadcast_if_small(checkpoint_and_resize(rejected.select("doc_id")))
    return (
        docs.filter("doc_id IS NOT NULL")
        .join(rejected_ids, "doc_id", "left_anti")
        .to(docs.schema)
    )


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a checkpointed sample of the ``max_rows`` rows with the lowest hashes of ``keys``."""
    stored = checkpoint_and_resize(df)
    # Prefiltering bounds the number of rows sent to the final task, whatever the partition count.
    prefiltered_df = stored.filter(
        uniform(*keys) * stored.count() <= 2 * max_rows + 100
    )
    return checkpoint_and_resize(
        prefiltered_df.orderBy(uniform(*keys), *keys).limit(max_rows)
    )


def sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` rows from ``get_valid_labels``."""
    return sample_by_hash(get_valid_labels(docs, labels), max_examples, "doc_id")


def get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``label``) row for each labelled document in ``docs``.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    valid_labels = (
        labels.select("doc_id", col("label").try_cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return valid_labels.drop("highest")
