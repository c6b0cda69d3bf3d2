"""Naive Bayes over hashed character trigrams, for language and domain classification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from starmart.errors import SourceError
from starmart.llm.support.batches import BATCH_BYTES, map_batches, iter_text_chunks
from starmart.llm.support.tables import uniform
from starmart.llm.support.text import LOWER, TextBatch

EXAMPLES_PER_LABEL = 5_000
# Caps the model size at 64 MB, since it is serialized with every task.
MAX_LABELS = 256

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Expected fraction of noise in any text, such as names, quotations and code.
_NOISE_WEIGHT = 0.1
# Each letter appears in three trigrams, so log likelihoods are divided by this to avoid overcounting.
_TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class NgramClassifier:
    """``weights[label, bucket]`` is the log likelihood ratio of a trigram against uniform noise."""

    labels: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: TextBatch) -> np.ndarray:
        """Return log likelihoods of shape (n_texts, n_labels). Texts without letters get zeros."""
        positions, buckets = _hash_trigrams(texts)
        starts = np.searchsorted(positions, texts.bounds[:-1])
        nonempty_indices = np.flatnonzero(texts.count(positions))
        scores = np.zeros((len(texts), len(self.labels)))
        for label_index, weights in enumerate(self.weights):
            scores[nonempty_indices, label_index] = np.add.reduceat(
                weights.take(buckets), starts[nonempty_indices]
            )
        return scores / _TRIGRAM_OVERLAP


def fit_classifier(
    training_df: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL
) -> NgramClassifier:
    """Fit a classifier on the trigram counts of ``training_df`` (``doc_id``, ``text``, ``label``).

    Labels with more than ``examples_per_label`` rows are downsampled to about that many using a
    hash of the ID. Rows with a null label are ignored and null texts contribute no counts. Empty
    input produces a classifier with no labels.
    """
    labeled_df = training_df.selectExpr(
        "doc_id", "text", "STRING(label) AS label"
    ).dropna(subset="label")
    label_counts = dict(
        labeled_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise SourceError(f"a classifier can have at most {MAX_LABELS} labels")
    label_position = array_position(
        lit(list(label_counts)).cast("array<string>"), col("label")
    )
    label_count = lit(list(label_counts.values())).cast("array<bigint>")[col("index")]
    sampled_df = (
        labeled_df.withColumn("index", (label_position - 1).cast("int"))
        .filter(uniform("doc_id") * label_count < examples_per_label)
        .select("index", "text")
    )
    partial_counts_df = map_batches(
        sampled_df, _count_trigrams, "cell bigint, n bigint"
    )
    flat_indices, counts = map(
        np.asarray, partial_counts_df.groupBy("cell").sum("n").toArrow().columns
    )
    counts = np.bincount(flat_indices, counts, len(label_counts) * _N_BUCKETS).reshape(
        -1, _N_BUCKETS
    )

    # As in Witten-Bell smoothing, labels with less data reserve more probability for unseen trigrams.
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True).clip(1)
    ratios = (counts * _N_BUCKETS + n_distinct) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )
    return NgramClassifier(
        tuple(label_counts),
        np.log(_NOISE_WEIGHT + (1 - _NOISE_WEIGHT) * ratios).astype(np.float32),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=1, keepdims=True)


def _hash_trigrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's position and the hash bucket of the trigram centered on it.

    All non-letter characters are treated as the same symbol.
    """
    is_letter = texts.kinds() >= LOWER
    letters = np.pad(texts.lower() * is_letter, 1)
    bigram_hashes = letters[:-2] * _HASH_MULTIPLIER + letters[1:-1]
    trigram_hashes = (bigram_hashes * _HASH_MULTIPLIER + letters[2:]) * _HASH_MULTIPLIER
    positions = np.flatnonzero(is_letter)
    return positions, (trigram_hashes.take(positions) >> (32 - _BUCKET_BITS)).astype(
        np.int64
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BATCH_BYTES):
        texts = TextBatch.of(chunk["text"])
        positions, buckets = _hash_trigrams(texts)
        flat_indices = (
            chunk["index"].to_numpy()[texts.owners(positions)] * _N_BUCKETS + buckets
        )
        yield pa.record_batch(
            list(np.unique(flat_indices, return_counts=True)), ["cell", "n"]
        )
