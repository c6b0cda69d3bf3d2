"""Exactly-once streaming writes to a warehouse.

Each micro-batch is committed as one release, which also records the batch ID. If Spark replays a
batch after a restart, the ID shows whether it was already committed. The checkpoint is stored
inside the warehouse, so it cannot be separated from the data by accident.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.warehouse import Draft, Warehouse

# Compact the small appends from this many batches to keep releases and file listings short.
MERGED_BATCHES = 100

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream ``name``, calling ``process_batch(draft, batch_df)`` for each new batch.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and stops; the next run resumes from the checkpoint.
    """
    # A streaming query runs in its own SparkSession, which is only available from the first batch.
    stream_warehouse: Warehouse | None = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal stream_warehouse
        stream_warehouse = stream_warehouse or Warehouse(
            batch_df.sparkSession, warehouse.folder.uri
        )
        with stream_warehouse.draft() as draft:
            last_batch_ids = draft.notes.setdefault("streams", {})
            if batch_id > last_batch_ids.get(name, -1):
                process_batch(draft, batch_df)
                for table in draft.table_names:
                    draft.merge_recent(table, MERGED_BATCHES)
                last_batch_ids[name] = batch_id
            else:
                # Consume the replayed batch: Spark only updates its state store when it is read.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", warehouse.folder / f"_streams/{name}"
    ).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless set otherwise."""
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
