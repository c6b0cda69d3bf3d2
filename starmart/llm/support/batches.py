"""Helpers for applying vectorized functions to a text column with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.support.arrays import mark_run_starts, lengths_to_offsets

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
BATCH_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps an array of texts to a dict of output column name -> array.
TextBatchFn = Callable[[pa.Array], dict[str, object]]


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on text data, lowering the session's Arrow batch size limit if unset.

    A task holds several off-heap copies of a batch, and Spark's default allows 64 MB each.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, func: TextBatchFn, output_ddl: str) -> DataFrame:
    """Replace the ``text`` column with the outputs of ``func``, declared in ``output_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            passthrough = chunk.drop_columns("text")
            outputs = pa.record_batch(func(chunk["text"]), schema=schema)
            yield pa.record_batch(
                passthrough.columns + outputs.columns,
                passthrough.column_names + schema.names,
            )

    return map_batches(df, apply, extend_schema(df.drop("text"), output_ddl))


def map_texts_to_struct(func: TextBatchFn, output_ddl: str) -> Column:
    """Like ``map_texts``, but return a struct column so that only ``text`` is sent to Python."""
    struct_type = StructType.fromDDL(output_ddl)
    schema = to_arrow_schema(struct_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        outputs = [
            pa.record_batch(func(chunk["text"]), schema=schema) for chunk in chunks
        ]
        return pa.Table.from_batches(outputs, schema).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its output.
    return arrow_udf(apply, struct_type).asNondeterministic()("text")


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields of ``extra_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flattened(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
