"""Document-level toxicity scoring on text normalized by ``deobfuscation``.

The terms of a deobfuscated text are its words and their stems. Spark counts them in the labelled
examples and selects those most associated with the toxic label. A logistic regression over these
terms produces the score. A few abusive words make even a long text toxic, so counts are not
normalized by length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, log

from starmart.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_texts,
)
from starmart.llm.support.arrays import SpanHasher, sigmoid, mask_to_spans, expand_runs
from starmart.llm.support.batches import (
    BATCH_BYTES,
    to_list_array,
    flattened,
    map_texts_to_struct,
    list_lengths,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from starmart.llm.support.tables import sample_labels, checkpoint_and_resize
from starmart.llm.support.text import LOWER, TextBatch
from starmart.operators.frames import aggregate

MAX_EXAMPLES = 20_000
MAX_TERMS = 1_000
DEFAULT_THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
# Cap the per-text count so that one repetitive text cannot turn a term into a toxicity marker.
_MAX_TERM_COUNT = 3
# Prior mean weight, in log odds per occurrence, for a term with marker probability 1.
_MARKER_WEIGHT = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` covers the sorted term hashes, then length and intercept."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        deobfuscated = self.characters.restore(TextBatch.of(column))
        return sigmoid(
            _SparseTermMatrix.of(deobfuscated, self.terms).times(self.weights)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 is toxic).

    The character model is fitted on all texts. The classifier uses at most ``max_examples``
    labelled texts, sampled by hash, and only their counts for at most ``max_terms`` terms are
    collected to the driver. Examples are deduplicated. Null labels and labels without a matching
    document are ignored. No terms are selected unless both classes are present, and with no
    examples at all every score is 0.5.
    """
    char_model = fit_character_model(docs)
    sampled_labels = broadcast(sample_labels(docs, labels, max_examples))
    deobfuscated = deobfuscate_texts(
        docs.join(sampled_labels, "doc_id", "left_semi"), char_model
    )
    examples = (
        deobfuscated.join(sampled_labels, "doc_id")
        .selectExpr("restored AS text", "label")
        .distinct()
    )
    examples = checkpoint_and_resize(examples)
    terms, marker_probs = _select_toxic_terms(examples, max_terms)

    def count_terms(texts: pa.Array) -> dict[str, object]:
        counts = _SparseTermMatrix.of(TextBatch.of(texts), terms)
        lengths = np.bincount(counts.rows, minlength=len(texts))
        list_columns = {
            name: to_list_array(getattr(counts, name), lengths)
            for name in ("columns", "values")
        }
        return list_columns | {"n_words": counts.n_words}

    schema = "columns array<int>, values array<tinyint>, n_words bigint"
    table = map_texts(examples, count_terms, schema).toArrow()
    counts = _SparseTermMatrix(
        expand_runs(list_lengths(table["columns"]))[0],
        flattened(table["columns"]),
        flattened(table["values"]),
        table["n_words"].to_numpy(),
    )
    return ToxicityModel(
        char_model,
        terms,
        _fit_logistic_regression(counts, table["label"].to_numpy(), marker_probs),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``is_toxic`` (``score >= threshold``) for each row.

    Null text is scored as an empty string, which has no terms. Duplicate rows and rows with a null
    id are scored like any other. No shuffle is required.
    """
    scored_df = docs.select("doc_id", _score_column(model).alias("score"))
    return scored_df.withColumn("is_toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``score_toxicity`` does not flag as toxic."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return map_texts_to_struct(
        lambda texts: {"score": model.scores(texts)}, "score double"
    )["score"]


@dataclass(frozen=True)
class _SparseTermMatrix:
    """A sparse document-term matrix with two extra columns for length and intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, terms: np.ndarray) -> _SparseTermMatrix:
        text_idx, hashes, n_words = _extract_terms(texts)
        # Prefiltering on the low 16 hash bits rejects most terms more cheaply than a full lookup.
        prefilter = np.bincount(terms.astype(np.uint16), minlength=1 << 16) > 0
        match_idx = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
        match_idx = match_idx[np.isin(hashes[match_idx], terms)]
        flat_idx = text_idx[match_idx] * len(terms) + np.searchsorted(
            terms, hashes[match_idx]
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        rows, columns = np.divmod(flat_idx, max(len(terms), 1))
        values = np.minimum(counts, _MAX_TERM_COUNT).astype(np.int8)
        return cls(rows, columns.astype(np.int32), values, n_words)

    @property
    def lengths(self) -> np.ndarray:
        return np.log1p(self.n_words / 100)

    def times(self, weights: np.ndarray) -> np.ndarray:
        term_products = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.n_words)
        )
        return term_products + self.lengths * weights[-2] + weights[-1]

    def transposed_times(self, row_values: np.ndarray, n_terms: int) -> np.ndarray:
        term_products = np.bincount(
            self.columns, self.values * row_values[self.rows], n_terms
        )
        return np.append(term_products, [self.lengths @ row_values, row_values.sum()])


def _extract_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem (proper prefix), and words per text."""
    starts, ends = mask_to_spans(texts.kinds() >= LOWER)
    hasher = SpanHasher(texts.lower())
    text_idx = texts.owners(starts)
    lengths = ends - starts
    all_text_idx = [text_idx]
    hashes = [~hasher(starts, ends)]
    for stem_length in _STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths > stem_length)
        all_text_idx.append(text_idx[word_idx])
        hashes.append(hasher(starts[word_idx], starts[word_idx] + stem_length))
    return (
        np.concatenate(all_text_idx),
        np.concatenate(hashes).view(np.int64),
        texts.count(starts),
    )


def _count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BATCH_BYTES):
        text_idx, hashes, _ = _extract_terms(TextBatch.of(chunk["text"]))
        terms, term_idx = np.unique(hashes, return_inverse=True)
        flat_idx, counts = np.unique(
            term_idx * chunk.num_rows + text_idx, return_counts=True
        )
        term_idx, text_idx = np.divmod(flat_idx, chunk.num_rows)
        counts = np.minimum(counts, _MAX_TERM_COUNT)
        toxic_counts = counts * chunk["label"].to_numpy()[text_idx]
        toxic, total = (
            np.bincount(term_idx, weights).astype(np.int64)
            for weights in (toxic_counts, counts)
        )
        yield pa.record_batch({"term": terms, "toxic": toxic, "clean": total - toxic})


def _select_toxic_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted term hashes most associated with toxicity and their marker probabilities."""
    partial_counts = map_batches(
        examples, _count_by_label, "term bigint, toxic bigint, clean bigint"
    )
    counts = checkpoint_and_resize(
        aggregate(
            partial_counts.groupBy("term"), toxic="sum(toxic)", clean="sum(clean)"
        )
    )
    base_rate = counts.selectExpr("try_divide(sum(toxic), sum(toxic + clean))").first()[
        0
    ]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    toxic, clean = col("toxic"), col("clean")
    term_rate = toxic / (toxic + clean + 0.5)
    log_likelihood_ratio = toxic * log(term_rate / base_rate) + clean * log(
        (1 - term_rate) / (1 - base_rate)
    )
    candidates = counts.filter(
        (toxic >= 2) & (toxic * (1 - base_rate) >= 4 * clean * base_rate)
    )
    top_terms = (
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    count_pairs = zip(top_terms["toxic"].to_pylist(), top_terms["clean"].to_pylist())
    marker_probs = np.array(
        [_marker_probability(*pair, base_rate) for pair in count_pairs]
    )
    return top_terms["term"].to_numpy(), marker_probs


def _marker_probability(toxic: int, clean: int, base_rate: float) -> float:
    """Return the posterior probability that a term is a toxicity marker.

    Compares two beta-binomial models. A priori, one term in a thousand is a marker, with 90% of
    its occurrences in toxic texts. Other terms vary around ``base_rate``, the toxic fraction of
    all term occurrences, because that fraction differs by topic and language.
    """

    def log_likelihood(mean: float, concentration: float = 10) -> float:
        a = mean * concentration
        b = (1 - mean) * concentration
        log_rising_factorials = [
            math.lgamma(x + n) - math.lgamma(x) for x, n in ((a, toxic), (b, clean))
        ]
        return sum(log_rising_factorials)

    return sigmoid(log_likelihood(0.9) - log_likelihood(base_rate) - math.log(1000))


def _fit_logistic_regression(
    counts: _SparseTermMatrix,
    labels: np.ndarray,
    marker_probs: np.ndarray,
    n_steps: int = 500,
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior using accelerated gradient descent.

    A weight's prior mean and variance grow with the term's marker probability. Markers therefore
    keep their weight even when other terms already explain the few examples they appear in.
    """
    prior_means = np.append(_MARKER_WEIGHT * marker_probs, [0, 0])
    precisions = np.append(0.25 / (marker_probs + 0.01), [1, 0.05])
    # Row sums give a diagonal upper bound on the Hessian, and so a safe step size for each weight.
    row_sums = counts.times(np.ones(len(prior_means)))
    step_sizes = 1 / (
        counts.transposed_times(row_sums, len(marker_probs)) / 4 + precisions
    )
    weights = lookahead = prior_means
    for step in range(n_steps):
        errors = sigmoid(counts.times(lookahead)) - labels
        gradient = counts.transposed_times(errors, len(marker_probs)) + precisions * (
            lookahead - prior_means
        )
        weights, prev_weights = lookahead - step_sizes * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
