"""Score document quality with a Bradley-Terry model, thresholded at a corpus quantile.

A document's strength is a weighted sum of its text features. One document is preferred to
another with probability ``sigmoid(strength - other strength)``, so the weights are fitted by
minimising the logistic loss on the feature differences of preference pairs. Pairs give only a
relative order, not absolute quality, so the pass threshold is set at a quantile of all strengths.

Based on Bradley and Terry, "Rank analysis of incomplete block designs", Biometrika 1952.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    floor,
    stddev_pop,
)

from starmart.llm.support.arrays import (
    SpanHasher,
    serialize_arrays,
    sigmoid,
    mask_to_spans,
    deserialize_arrays,
)
from starmart.llm.support.batches import (
    to_list_array,
    flattened,
    map_batches,
    map_texts,
)
from starmart.llm.support.tables import (
    broadcast_if_small,
    checkpoint_and_resize,
    get_valid_labels,
)
from starmart.llm.support.text import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    TextBatch,
)
from starmart.model import ID
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    fits_broadcast,
    size_in_memory,
)
from starmart.operators.numbering import assign_ids_by_series

PASS_SCORE = 0.7

# Each statistic also gets hinge features at these z-scores, so its effect can be piecewise linear.
_KNOTS = (-2.0, -1.0, 0.0, 1.0, 2.0)
_L2_PENALTY = 1.0
_MAX_STEPS = 50
_PAIR_COLUMNS = ("winner", "loser")
_PAIRS_PER_BLOCK = 512
# Strengths are clipped and binned so that their histogram has a fixed size.
_MAX_STRENGTH, _BINS_PER_UNIT = 64, 64
_N_BINS = 2 * _MAX_STRENGTH * _BINS_PER_UNIT + 1


@dataclass(frozen=True)
class Ranker:
    """Linear ranker. ``means`` and ``scales`` standardise statistics; ``weights`` apply to features."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return _build_features((statistics - self.means) / self.scales)

    def strengths(self, texts: pa.Array) -> np.ndarray:
        statistics = compute_text_statistics(TextBatch.of(texts))
        strengths = self.features(statistics) @ self.weights
        has_words = statistics[:, 0] > 0
        return np.where(
            has_words, strengths.clip(1 - _MAX_STRENGTH, _MAX_STRENGTH), -_MAX_STRENGTH
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a ranker to ``labels`` (``doc_id``, ``label``; 1 is good) and score every document.

    Every labelled document is used in the preference pairs, and ``apply_quantile_threshold`` is
    called with the quantile that best separates the labels. Null labels and labels with no
    matching document are ignored. If either class has no examples, only texts with no words fail.
    """
    valid_labels = checkpoint_and_resize(get_valid_labels(docs, labels))
    ranked = checkpoint_and_resize(
        rank_documents(docs, fit_ranker(docs, build_preference_pairs(valid_labels)))
    )
    return apply_quantile_threshold(ranked, find_best_quantile(ranked, valid_labels))


def build_preference_pairs(labels: DataFrame, n_opponents: int = 4) -> DataFrame:
    """Build (``winner``, ``loser``) pairs by sampling opposite-label opponents for each document."""
    indexed_labels, class_sizes = assign_ids_by_series(
        labels.select("doc_id", "label"), "label", ["doc_id"], [0, 0]
    )
    opponents = indexed_labels.selectExpr(
        "doc_id AS rival", "1 - label AS label", f"{ID} AS number"
    )
    n_bad, n_good = (max(size["n_rows"], 1) for size in class_sizes)
    n_candidates_expr = f"IF(label = 1, {n_bad}, {n_good})"
    sample_expr = f"transform(sequence(1, {n_opponents}), draw -> pmod(xxhash64(doc_id, draw), {n_candidates_expr}))"
    sampled = labels.selectExpr("doc_id", "label", f"explode({sample_expr}) AS number")
    return (
        join_lookups(sampled, Lookup(opponents, ["label", "number"]))
        .filter("rival IS NOT NULL")
        .selectExpr("IF(label = 1, doc_id, rival)", "IF(label = 1, rival, doc_id)")
        .toDF(*_PAIR_COLUMNS)
    )


def fit_ranker(docs: DataFrame, preferences: DataFrame) -> Ranker:
    """Fit a ranker to all ``preferences`` (``winner``, ``loser``), collecting only aggregates.

    Pairs with a null or unknown id are ignored; duplicate and contradictory pairs are all used.
    With no pairs, all strengths are equal.
    """
    pairs = checkpoint_and_resize(preferences.select(*_PAIR_COLUMNS).dropna())
    ids = checkpoint_and_resize(
        pairs.select(explode(array(*_PAIR_COLUMNS)).alias("doc_id")).distinct()
    )
    doc_stats = checkpoint_and_resize(_compute_statistics_by_id(docs, ids))
    n_stats = compute_text_statistics(TextBatch.of(pa.array([""]))).shape[1]
    stat_columns = [col("statistics")[index] for index in range(n_stats)]
    moments = doc_stats.select(
        *(array(*map(agg_func, stat_columns)) for agg_func in (avg, stddev_pop))
    )
    means, stddevs = np.nan_to_num(np.array(tuple(moments.first()), float))
    return _minimise_pair_loss(
        _build_pair_blocks(pairs, doc_stats), means, stddevs.clip(0.02)
    )


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return ``doc_id`` and ``strength`` for every row, including duplicates and null ids.

    Null texts and texts with no words get the minimum strength.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: {"strength": ranker.strengths(texts)},
        "strength double",
    )


def apply_quantile_threshold(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add ``score`` and ``is_good`` to materialised strengths, failing the lowest ``quantile``.

    The quantile is computed over all rows at a strength resolution of 1/64. Rows tied at the
    threshold pass, and texts with no words always fail. The score is the probability of being
    preferred to a fixed reference, chosen so that a document at the threshold scores ``PASS_SCORE``.
    """
    counts = _compute_histogram(ranked)
    cumulative_counts = np.append(0, np.cumsum(counts))
    n_failing = cumulative_counts[
        cumulative_counts <= quantile * cumulative_counts[-1] + 1e-6
    ].max()
    edges = np.flatnonzero(cumulative_counts == n_failing)
    threshold = (
        max((edges[0] + edges[-1]) / 2, 1) / _BINS_PER_UNIT - _MAX_STRENGTH - 1e-9
    )
    odds_against = exp(threshold - col("strength")) * ((1 - PASS_SCORE) / PASS_SCORE)
    scored = ranked.withColumn("score", 1 / (1 + odds_against))
    return scored.withColumn("is_good", col("score") >= PASS_SCORE)


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths that misclassifies the fewest labelled documents."""
    labelled_strengths = checkpoint_and_resize(
        ranked.join(broadcast_if_small(labels), "doc_id").distinct()
    )
    bad_counts, good_counts = (
        _compute_histogram(labelled_strengths.filter(col("label") == label))
        for label in (0, 1)
    )
    if not (bad_counts.any() and good_counts.any()):
        return 0.0
    errors = np.append(0, np.cumsum(good_counts - bad_counts))
    best_edges = np.flatnonzero(errors == errors.min())
    counts = _compute_histogram(ranked)
    return float(counts[: best_edges[len(best_edges) // 2]].sum() / counts.sum())


def compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Return one row per text of length, character class, word shape and repetition statistics."""
    char_classes = texts.kinds()
    hasher = SpanHasher(texts.lower())
    starts, ends = mask_to_spans(char_classes != SPACE)
    line_starts, line_ends = mask_to_spans(texts.codes != ord("\n"))
    word_text_idx = texts.owners(starts)
    line_text_idx = texts.owners(line_starts)
    n_words = texts.count(starts)
    n_lines = texts.count(line_starts)
    n_chars = np.diff(texts.bounds)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_idx, values, len(texts)) / n_words.clip(1)

    def count_duplicates(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Count the hashes in each text that duplicate an earlier one."""
        keys = np.sort(text_idx << 40 | (hashes >> np.uint64(24)).view(np.int64))
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts))

    hashes = hasher(starts, ends)
    has_prev_word = np.diff(word_text_idx, prepend=-1) == 0
    bigram_hashes = (hashes * np.uint64(3) + np.roll(hashes, 1))[has_prev_word]
    counted_classes = (SPACE, PUNCTUATION, SYMBOL, DIGIT, UPPER)
    ratios = [
        *(
            texts.count(np.flatnonzero(char_classes == char_class)) / n_chars
            for char_class in counted_classes
        ),
        mean_over_words(ends - starts <= 3),
        mean_over_words(ends - starts >= 20),
        mean_over_words(char_classes[starts] < LOWER),
        mean_over_words(char_classes[ends - 1] == SYMBOL),
        mean_over_words(has_prev_word & (hashes == np.roll(hashes, 1))),
        count_duplicates(word_text_idx, hashes) / n_words.clip(1),
        count_duplicates(word_text_idx[has_prev_word], bigram_hashes) / n_words.clip(1),
        count_duplicates(line_text_idx, hasher(line_starts, line_ends))
        / n_lines.clip(1),
        np.bincount(
            line_text_idx, char_classes[line_ends - 1] == PUNCTUATION, len(texts)
        )
        / n_lines.clip(1),
    ]
    length_stats = [n_words, mean_over_words(ends - starts), n_words / n_lines.clip(1)]
    return np.column_stack([*map(np.log1p, length_stats), *ratios])


def _build_features(z_scores: np.ndarray) -> np.ndarray:
    clipped = z_scores.clip(-6, 6)
    hinges = [
        np.maximum(math.copysign(1, knot) * (clipped - knot), 0) for knot in _KNOTS
    ]
    return np.hstack([clipped, *hinges])


def _compute_statistics_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``statistics``) row for each of ``ids`` that matches a document."""

    def compute_batch_stats(texts: pa.Array) -> dict[str, pa.Array]:
        values = compute_text_statistics(TextBatch.of(texts))
        return {
            "statistics": to_list_array(
                values.ravel(), np.full(len(texts), values.shape[1])
            )
        }

    texts = docs.select("doc_id", "text")
    schema = "statistics array<double>"
    if fits_broadcast(ids):
        doc_stats = map_texts(
            texts.join(broadcast(ids), "doc_id", "left_semi"),
            compute_batch_stats,
            schema,
        )
    else:
        # Compute statistics before the join to avoid shuffling the text column.
        doc_stats = map_texts(texts, compute_batch_stats, schema).join(
            ids, "doc_id", "left_semi"
        )
    return doc_stats.groupBy("doc_id").agg(F.max("statistics").alias("statistics"))


def _build_pair_blocks(pairs: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Checkpoint each pair's winner and loser statistics in serialised blocks for repeated scans."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAIRS_PER_BLOCK):
                columns = batch.slice(start, _PAIRS_PER_BLOCK).columns
                yield pa.record_batch(
                    {"block": [serialize_arrays(*map(flattened, columns))]}
                )

    size_bytes = size_in_memory(doc_stats)
    lookups = [
        Lookup(doc_stats.toDF(key, f"of_{key}"), [key], max_bytes=size_bytes)
        for key in _PAIR_COLUMNS
    ]
    return checkpoint_and_resize(
        map_batches(
            join_lookups(pairs, *lookups).drop(*_PAIR_COLUMNS).dropna(),
            serialize_blocks,
            "block binary",
        )
    )


def _compute_loss_and_step(
    blocks: DataFrame, ranker: Ranker
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularised logistic loss and the Newton step in one pass over all pairs."""
    weights = ranker.weights
    n_weights = len(ranker.weights)
    n_sums = 1 + n_weights + n_weights**2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_sums)
        for block in (block for batch in batches for block in batch["block"]):
            winners, losers = (
                stats.reshape(-1, len(ranker.means))
                for stats in deserialize_arrays(block)
            )
            feature_diffs = ranker.features(winners) - ranker.features(losers)
            margins = feature_diffs @ weights
            error_probs = sigmoid(-margins)
            weighted_diffs = (
                feature_diffs * np.sqrt(error_probs * (1 - error_probs))[:, None]
            )
            block_sums = (
                np.logaddexp(0, -margins).sum(),
                error_probs @ feature_diffs,
                weighted_diffs.T @ weighted_diffs,
            )
            sums += np.concatenate(block_sums, axis=None)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "value": sums[nonzero_idx]})

    aggregated = (
        map_batches(blocks, aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = np.bincount(*map(np.asarray, aggregated.toArrow().columns), n_sums)
    (loss,), neg_gradient, hessian = np.split(totals, [1, 1 + n_weights])
    hessian = hessian.reshape(n_weights, n_weights) + _L2_PENALTY * np.eye(n_weights)
    step = np.linalg.solve(hessian, neg_gradient - _L2_PENALTY * weights)
    return loss + _L2_PENALTY * weights @ weights / 2, step


def _minimise_pair_loss(
    blocks: DataFrame, means: np.ndarray, scales: np.ndarray
) -> Ranker:
    """Run Newton's method, halving any step that increases the loss by more than rounding error."""
    weights = np.zeros_like(_build_features(means))
    loss, step = _compute_loss_and_step(blocks, Ranker(means, scales, weights))
    n_steps = 0
    while n_steps < _MAX_STEPS and np.abs(step).max() >= 1e-6:
        next_loss, next_step = _compute_loss_and_step(
            blocks, Ranker(means, scales, weights + step)
        )
        if next_loss > loss * (1 + 1e-12):
            step = step / 2
        else:
            weights = weights + step
            loss = next_loss
            step = next_step
            n_steps = n_steps + 1
    return Ranker(means, scales, weights + step if n_steps < _MAX_STEPS else weights)


def _compute_histogram(ranked: DataFrame) -> np.ndarray:
    bins = floor((col("strength") + _MAX_STRENGTH) * _BINS_PER_UNIT)
    counts = np.zeros(_N_BINS, np.int64)
    for index, count in ranked.groupBy(bins).count().collect():
        counts[index] = count
    return counts
