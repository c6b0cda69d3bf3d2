"""Tokenize a corpus once and store it in compact blocks, for operators that make two passes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from starmart.llm.support.arrays import serialize_arrays, deserialize_arrays
from starmart.llm.support.batches import to_list_array, map_batches, iter_text_chunks
from starmart.llm.support.tables import checkpoint_and_resize
from starmart.llm.support.text import TextBatch

BLOCK_TOKENS = 1_500_000

Tokenizer = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenBlock:
    """A block of whole documents. ``tokens`` index into ``vocabulary``, the block's word hashes."""

    number: int
    documents: pa.RecordBatch
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int = 0) -> TokenBlock:
        documents = pa.RecordBatch.from_struct_array(rows["documents"][index].values)
        return cls(
            rows["block"][index].as_py(),
            documents,
            *deserialize_arrays(rows["content"][index]),
        )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield TokenBlock.read(batch, index)


def materialize_token_blocks(
    docs: DataFrame, tokenize: Tokenizer, block_tokens: int = BLOCK_TOKENS
) -> tuple[DataFrame, int]:
    """Tokenize ``docs`` and return the checkpointed blocks and the total token count.

    Each row is one ``block`` of about ``block_tokens`` tokens. ``tokenize`` returns a batch's token
    hashes and the token count per text. The columns of ``docs`` other than ``text`` are stored in
    each block's ``documents``.
    """

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for chunk in iter_text_chunks(batches):
            hashes, lengths = tokenize(TextBatch.of(chunk["text"]))
            # take() copies the rows, so the Arrow buffer they share with the texts can be freed.
            documents = chunk.drop_columns("text").take(np.arange(chunk.num_rows))
            buffer.append((documents.to_struct_array(), lengths, hashes))
            buffer_size += len(hashes) + chunk.num_rows
            if buffer_size >= block_tokens:
                yield _serialize_block(*zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield _serialize_block(*zip(*buffer))

    schema = (
        StructType()
        .add("n_tokens", "long")
        .add("documents", ArrayType(docs.drop("text").schema))
        .add("content", "binary")
    )
    blocks_with_ids = map_batches(docs, build_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = checkpoint_and_resize(blocks_with_ids)
    return blocks, blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _serialize_block(documents: tuple, lengths: tuple, hashes: tuple) -> pa.RecordBatch:
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    tokens = encoded.indices.to_numpy()
    # Sort by descending frequency, then hash: small token ids and sorted hashes both compress well.
    order = np.lexsort((vocabulary, -np.bincount(tokens, minlength=len(vocabulary))))
    ranks = np.argsort(order).astype(np.int32)
    doc_rows = pa.concat_arrays(documents)
    return pa.record_batch(
        {
            "n_tokens": [len(tokens)],
            "documents": to_list_array(doc_rows, [len(doc_rows)]),
            "content": [
                serialize_arrays(
                    np.concatenate(lengths), vocabulary[order], ranks[tokens]
                )
            ],
        }
    )
