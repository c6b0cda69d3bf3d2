"""Spark session utilities: shared storage, checkpointing and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoint files; streaming queries create new ones every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load overflows the default codegen cache, and streaming queries repeat the load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which casting many fields can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "starmart") -> SparkSession.Builder:
    """Return a session builder with the recommended defaults. Any other session also works."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def get_bytes_setting(spark: SparkSession, name: str, default: str) -> int:
    """Return a size config in bytes, parsed from Spark's notation, e.g. 4096, '64m' or '1GB'."""
    value = spark.conf.get(name, default)
    match = re.fullmatch(r"(\d+)([kmgt]?)b?", value.strip().lower())
    if match is None:
        raise StarmartError(f"{name} must be a size such as {default}, not {value!r}")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t"].index(match[2])


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise StarmartError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/starmart/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialized_size_bytes(materialized_df: DataFrame) -> int:
    """Return the size of the checkpoint files written by ``materialize``, without running a job."""
    spark = materialized_df.sparkSession
    location = (
        materialized_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(path).getLength()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All jobs finish before the first failure is raised, so no writes are left in flight.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
