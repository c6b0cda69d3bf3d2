r"""Render turns as training text with a loss mask, and parse both back.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Every special token starts with ``<|``,
so content is escaped by inserting a backslash between those two characters, or one extra backslash
if some are already there. This prevents content from injecting a turn, leaves all other characters
unchanged, and is fully reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
)

from starmart.llm.support.batches import extend_schema

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# A newline terminates the role, so newlines within a role are encoded as a special token.
_ROLE_NEWLINE_TOKEN = "<|newline|>"
_UNESCAPED = r"<(\\*+)\|"
_ESCAPED = r"<\\(\\*+)\|"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(conversations_df: DataFrame) -> DataFrame:
    """Render each row's ``turns`` and return ``conv_id``, ``formatted`` and ``loss_spans``.

    The spans cover the escaped text of each assistant turn, as zero-based, end-exclusive code point
    offsets. Null roles and texts are treated as empty. Empty or null turns yield empty text and no spans.
    """
    turns_df = conversations_df.select("conv_id", "turns")
    result_schema = (
        "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    return turns_df.mapInArrow(
        _format_batches, extend_schema(turns_df.select("conv_id"), result_schema)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its turns."""

    def parse_turn(segment: Column) -> Column:
        role_and_text = split(substring_index(segment, END, 1), "\n", 2)
        role = replace(role_and_text[0], lit(_ROLE_NEWLINE_TOKEN), lit("\n"))
        return struct(
            unescape(role).alias("role"), unescape(role_and_text[1]).alias("text")
        )

    segments = split(formatted, re.escape(START))
    return transform(F.slice(segments, 2, size(segments)), parse_turn)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = arrow_udf(_slice_spans, "array<string>")(formatted, loss_spans)
    return array_join(transform(span_texts, unescape), "")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPED, "<$1|")


def _escape(text: str | None) -> str:
    return re.sub(_UNESCAPED, r"<\\\1|", text or "")


def _render(
    turns: Iterable[Mapping[str, str | None] | None],
) -> tuple[str, list[tuple[int, int]]]:
    segments, spans, offset = [], [], 0
    for turn in filter(None, turns):
        header = START + _escape(turn["role"]).replace("\n", _ROLE_NEWLINE_TOKEN) + "\n"
        text = _escape(turn["text"])
        if turn["role"] == TRAINED_ROLE:
            spans.append((offset + len(header), offset + len(header) + len(text)))
        segments.append(f"{header}{text}{END}\n")
        offset += len(segments[-1])
    return "".join(segments), spans


def _format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rendered = [_render(turns.as_py() or []) for turns in batch["turns"]]
        texts = pa.array([text for text, _ in rendered], pa.string())
        spans = pa.array([spans for _, spans in rendered], _SPANS_TYPE)
        yield pa.record_batch(
            dict(conv_id=batch["conv_id"], formatted=texts, loss_spans=spans)
        )


def _slice_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Slice spans in Python, since Spark's substring rescans the text from the start for each one."""
    span_texts = [
        [text[span["start"] : span["end"]] for span in row_spans or []]
        for text, row_spans in zip(texts.fill_null("").to_pylist(), spans.to_pylist())
    ]
    return pa.array(span_texts, pa.list_(pa.string()))
