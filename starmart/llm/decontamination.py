"""Detect benchmark items in a corpus, even if their numbers, names or units were changed.

Items and documents are converted to ``templates``, and their token windows (n-grams) are joined on
hash. Windows with the same alignment offset form one match. A match is kept if it is long enough and
its slots are consistent: each value in the item maps to a single value in the document, and distinct
names remain distinct. This distinguishes a re-parameterised question from boilerplate.

A fixed-maximum-size Bloom filter prunes nearly all corpus windows before the join. It has no false
negatives, so its size affects performance but never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from starmart.llm.support.arrays import (
    SpanHasher,
    spans_to_indices,
    lengths_to_offsets,
    expand_runs,
)
from starmart.llm.support.batches import (
    to_list_array,
    map_batches,
    extend_schema,
    iter_text_chunks,
)
from starmart.llm.support.tables import broadcast_if_small, checkpoint_and_resize
from starmart.llm.support.text import TextBatch
from starmart.llm.templates import NAME, WORD, Template, extract_templates
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups

_WINDOW_SCHEMA = (
    "reading int, hash bigint, position bigint, start bigint, end bigint,"
    " types array<tinyint>, values array<bigint>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that define a match.

    A match must cover ``min_tokens`` tokens of an item, or all of a shorter item, using windows of
    ``window_tokens`` tokens. An item shorter than the window size forms a single window. A window
    needs ``min_words`` non-slot tokens, so that a sequence of numbers does not match every table.
    """

    window_tokens: int = 8
    min_tokens: int = 13
    min_words: int = 3
    min_consistency: float = 0.9


def find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find items of ``benchmark_df`` (``item_id``, ``text``) in ``docs_df`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the match's ``start`` and ``end`` as zero-based code point offsets,
    ``n_tokens``, ``consistency`` (0 to 1) and ``n_changed``, the number of changed slots. Both template
    variants (``reading``) of a passage may produce a row. Null texts and items with too few words never
    match. Duplicate rows are counted once, and documents with a null id are dropped.
    """
    items_df = benchmark_df.select("item_id", "text").distinct()
    items_df = items_df.selectExpr(
        "struct(item_id, xxhash64(text) AS version) AS key", "text"
    )
    schema = extend_schema(
        items_df.select("key"), f"{_WINDOW_SCHEMA}, item_tokens bigint"
    )
    item_windows_df = checkpoint_and_resize(
        map_batches(items_df, partial(_hash_item_windows, matching), schema)
    )
    width_counts = dict(item_windows_df.groupBy(size("types")).count().collect())
    bloom_filter = _build_bloom_filter(item_windows_df, sum(width_counts.values()))

    texts_df = docs_df.selectExpr("doc_id AS key", "text").dropna()
    schema = extend_schema(texts_df.select("key"), _WINDOW_SCHEMA)
    doc_windows_df = map_batches(
        texts_df,
        partial(_hash_document_windows, bloom_filter, list(width_counts)),
        schema,
    )
    lookup_df = item_windows_df.selectExpr(
        "reading",
        "hash",
        "key AS item",
        "position AS place",
        "values AS originals",
        "item_tokens",
    )
    tokens_df = doc_windows_df.join(
        broadcast_if_small(lookup_df), ["reading", "hash"]
    ).selectExpr(
        "*",
        "position - place AS shift",
        "posexplode(arrays_zip(types, originals, values)) AS (offset, token)",
    )
    # Each collect_set below is bounded by the token count of a single item.
    aligned_df = aggregate(
        tokens_df.groupBy("key", "item", "item_tokens", "reading", "shift"),
        start="min(start)",
        end="max(end)",
        n_tokens="size(collect_set(place + offset))",
        slots=f"collect_set(IF(token.types != {WORD}, token, NULL))",
    )
    name_slots = f"filter(slots, slot -> slot.types = {NAME})"
    value_consistency = "try_divide(size(array_distinct(slots.originals)), size(slots))"
    name_distinctness = (
        f"try_divide(size(array_distinct({name_slots}.values)), size({name_slots}))"
    )
    return (
        aligned_df.filter(f"n_tokens >= least({matching.min_tokens}, item_tokens)")
        .selectExpr(
            "key AS doc_id",
            "item.item_id",
            "start",
            "end",
            "n_tokens",
            f"least(1D, {value_consistency}, {name_distinctness}) AS consistency",
            "size(filter(slots, slot -> slot.originals != slot.values)) AS n_changed",
        )
        .filter(col("consistency") >= matching.min_consistency)
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``is_contaminated`` and ``n_items`` matched for every row of ``docs_df``.

    ``item_id``, ``n_tokens`` and ``n_changed`` describe the longest match, with ties broken by smallest
    item id, and are null if there is no match. Rows with a null id are never flagged.
    """
    matches_df = aggregate(
        find_matches(docs_df, benchmark_df, matching).groupBy("doc_id"),
        n_items="count(DISTINCT struct(item_id))",
        longest="min(struct(-n_tokens, item_id, -n_changed, n_tokens, n_changed))",
    ).select(
        "doc_id", "n_items", "longest.item_id", "longest.n_tokens", "longest.n_changed"
    )
    return join_lookups(
        docs_df.select("doc_id"), Lookup(checkpoint_and_resize(matches_df), ["doc_id"])
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS is_contaminated",
        "coalesce(n_items, 0) AS n_items",
        *matches_df.columns[2:],
    )


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter of at most 16 MB that sets two bits per hash, one from each 32-bit half."""

    words: np.ndarray

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> 32)]

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return self.words[(bits >> 6) & (len(self.words) - 1)] >> (bits & 63) & 1 == 1


def _build_bloom_filter(windows_df: DataFrame, n_windows: int) -> _BloomFilter:
    n_bits = 1 << min(n_windows.bit_length() + 8, 27)
    bit_positions = f"array(hash & {n_bits - 1}, shiftright(hash, 32) & {n_bits - 1})"
    by_word = windows_df.selectExpr(f"explode({bit_positions}) AS bit").groupBy(
        expr("shiftright(bit, 6)")
    )
    words_df = aggregate(by_word, bits="bit_or(shiftleft(1L, INT(bit & 63)))")
    indices, values = map(np.asarray, words_df.toArrow().columns)
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[indices] = values
    return _BloomFilter(bitset)


def _hash_item_windows(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash item windows with enough words. ``item_tokens`` counts the item's tokens that they cover."""
    for chunk in iter_text_chunks(batches):
        texts = TextBatch.of(chunk["text"])
        for variant, template in enumerate(extract_templates(texts)):
            lengths = texts.count(template.starts)
            widths = np.minimum(lengths, matching.window_tokens)
            item_indices, positions = expand_runs(
                np.where(lengths > 0, lengths - widths + 1, 0)
            )
            starts = lengths_to_offsets(lengths)[item_indices] + positions
            stops = starts + widths[item_indices]
            word_cumsum = lengths_to_offsets(template.types == WORD)
            has_min_words = (
                word_cumsum[stops] - word_cumsum[starts] >= matching.min_words
            )
            item_indices = item_indices[has_min_words]
            starts = starts[has_min_words]
            stops = stops[has_min_words]

            hashes = SpanHasher(template.canonical())(starts, stops).view(np.int64)
            n_covered_tokens = texts.count(
                template.starts[np.unique(spans_to_indices(starts, stops))]
            )
            window_batch = _build_window_batch(
                chunk["key"], texts, template, variant, starts, stops, hashes
            )
            yield window_batch.append_column(
                "item_tokens", pa.array(n_covered_tokens[item_indices])
            )


def _hash_document_windows(
    known: _BloomFilter, widths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = TextBatch.of(chunk["text"])
        for variant, template in enumerate(extract_templates(texts)):
            hasher = SpanHasher(template.canonical())
            doc_indices = texts.owners(template.starts)
            for width in widths:
                end_doc_indices = doc_indices[width - 1 :]
                starts = np.flatnonzero(
                    doc_indices[: len(end_doc_indices)] == end_doc_indices
                )
                hashes = hasher(starts, starts + width).view(np.int64)
                if len(hits := known.passed(hashes)):
                    candidates = (starts[hits], starts[hits] + width, hashes[hits])
                    yield _build_window_batch(
                        chunk["key"], texts, template, variant, *candidates
                    )


def _build_window_batch(
    keys: pa.Array,
    texts: TextBatch,
    template: Template,
    variant: int,
    starts: np.ndarray,
    stops: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    text_indices = texts.owners(template.starts[starts])
    token_indices = spans_to_indices(starts, stops)
    text_offsets = texts.bounds[text_indices]
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "reading": np.full(len(starts), variant, np.int32),
            "hash": hashes,
            "position": starts - np.searchsorted(template.starts, text_offsets),
            "start": template.starts[starts] - text_offsets,
            "end": template.ends[stops - 1] - text_offsets,
            "types": to_list_array(template.types[token_indices], stops - starts),
            "values": to_list_array(
                template.values[token_indices].view(np.int64), stops - starts
            ),
        }
    )
