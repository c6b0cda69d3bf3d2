"""Upsample and downsample documents so that each domain reaches its target share of tokens.

Classifier posteriors give each document a soft domain assignment, so at sampling rate ``r`` it
contributes an expected ``r * n_tokens * posterior`` tokens to each domain. The rates minimize

    sum over domains of (expected tokens - target tokens) ** 2 / tokens in the corpus

subject to ``r >= 0``, using projected gradient descent initialized at a rate of 1. Scaling steps by
token count makes a step size of 1 stable for any corpus. Each iteration is one aggregation over a
narrow checkpointed table and collects only one value per domain to the driver. Those values are
enough to replay the descent for any document, so applying the mixture needs no join or shuffle of
the text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
)

from starmart.llm.ngram_classifier import NgramClassifier, softmax
from starmart.llm.support.arrays import mask_to_spans
from starmart.llm.support.batches import to_list_array, map_texts_to_struct
from starmart.llm.support.tables import checkpoint_and_resize, uniform
from starmart.llm.support.text import SPACE, TextBatch

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
TOLERANCE = 1e-4

_ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class MixtureModel:
    """A fitted mixture: gradient descent ``steps`` and the checkpointed input ``memberships``."""

    classifier: NgramClassifier
    memberships: DataFrame
    max_rate: float
    seed: int
    steps: tuple[list[float], ...] = ()

    def rates(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``domain`` and ``rate`` per fitted row.

        ``domain`` is the most probable label, or the first one on a tie. ``n_copies`` is the rate
        after stochastic rounding, using a hash of the ID.
        """
        labels = lit(list(self.classifier.labels)).cast("array<string>")
        argmax_position = array_position("posteriors", array_max("posteriors")).cast(
            "int"
        )
        return self._rated(self.memberships).select(
            "doc_id",
            "n_tokens",
            map_from_arrays(labels, "posteriors").alias("posteriors"),
            when(col("n_tokens") > 0, get(labels, argmax_position - 1)).alias("domain"),
            "rate",
            "n_copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` by emitting each row unchanged ``n_copies`` times."""
        wrapped_df = docs.select("doc_id", "text", struct("*").alias("row"))
        rates_df = self._rated(_with_memberships(wrapped_df, self.classifier))
        return rates_df.select(inline(array_repeat("row", "n_copies")))

    def _rated(self, df: DataFrame) -> DataFrame:
        steps = lit(list(self.steps)).cast("array<array<double>>")
        rate = aggregate(
            steps, self.first_rate(), lambda rate, residuals: self.step(rate, residuals)
        )
        n_copies = floor(col("rate") + uniform(lit(self.seed), "doc_id")).cast("int")
        return df.withColumn("rate", rate).withColumn("n_copies", n_copies)

    def first_rate(self) -> Column:
        return when(col("n_tokens") > 0, min(1.0, self.max_rate)).otherwise(0.0)

    def step(self, rate: Column, residuals: Column) -> Column:
        """Apply one projected gradient step.

        ``residuals`` holds each domain's token surplus as a fraction of its corpus token count.
        """
        domain_indices = range(len(self.classifier.labels))
        gradient = sum(
            col("posteriors")[index] * residuals[index] for index in domain_indices
        )
        return greatest(least(rate - gradient, lit(self.max_rate)), lit(0.0))


def fit_mixture(
    docs: DataFrame,
    classifier: NgramClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> MixtureModel:
    """Fit sampling rates for ``docs`` (``doc_id``, ``text``) to the target domain ``weights``.

    Tokens are whitespace-delimited words. ``total_tokens`` is the target size of the mixture and
    defaults to the corpus size. Domains missing from ``weights`` get weight 0. Weights of domains
    unknown to the classifier are redistributed among the rest; if all are unknown, the rates stay
    at 1. Infeasible targets are approximated as closely as possible and log a warning. A null or
    empty text has no tokens, no domain and a rate of 0. Duplicate rows and rows with a null ID are
    counted like any other row.

    Upsampling of rare domains is unbounded unless ``max_rate`` is set.
    """
    if any(weight < 0 for weight in weights.values()) or max_rate <= 0:
        raise ValueError("weights cannot be negative, and max_rate must be positive")
    memberships_df = checkpoint_and_resize(
        _with_memberships(docs.select("doc_id", "text"), classifier)
    )
    model = MixtureModel(classifier, memberships_df, float(max_rate), seed)
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.labels], np.float64
    )
    return (
        _run_descent(model, domain_weights / domain_weights.sum(), total_tokens)
        if domain_weights.any()
        else model
    )


def _with_memberships(df: DataFrame, classifier: NgramClassifier) -> DataFrame:
    def classify(text_array: pa.Array) -> dict[str, object]:
        texts = TextBatch.of(text_array)
        n_tokens = texts.count(mask_to_spans(texts.kinds() != SPACE)[0])
        posteriors = softmax(classifier.log_likelihoods(texts)) * (
            n_tokens[:, None] > 0
        )
        lengths = np.full(len(texts), posteriors.shape[1])
        return {
            "n_tokens": n_tokens,
            "posteriors": to_list_array(posteriors.ravel(), lengths),
        }

    classified_df = df.withColumn(
        "found",
        map_texts_to_struct(classify, "n_tokens long, posteriors array<double>"),
    )
    return classified_df.select(*df.drop("text").columns, "found.*")


def _run_descent(
    model: MixtureModel, target_shares: np.ndarray, total_tokens: float | None
) -> MixtureModel:
    def compute_expected_tokens(rate_sql: str) -> np.ndarray:
        sum_exprs = (
            f"sum({rate_sql} * n_tokens * posteriors[{index}])"
            for index in range(len(target_shares))
        )
        return np.array(
            [total or 0.0 for total in rates_df.selectExpr(*sum_exprs).first()]
        )

    rates_df = model.memberships.withColumn("rate", model.first_rate())
    corpus_tokens = compute_expected_tokens("1")
    targets = target_shares * (
        corpus_tokens.sum() if total_tokens is None else total_tokens
    )
    tolerance = TOLERANCE * targets.sum()
    expected = corpus_tokens * min(1.0, model.max_rate)
    max_delta = np.inf
    while np.abs(expected - targets).max() > tolerance:
        if len(model.steps) == MAX_ITERATIONS or max_delta <= tolerance / 100:
            log.warning(
                "the mix has %s tokens, not %s", expected.round(), targets.round()
            )
            break
        residuals = ((expected - targets) / corpus_tokens.clip(1)).tolist()
        model = replace(model, steps=(*model.steps, residuals))
        rates_df = rates_df.withColumn("rate", model.step(col("rate"), lit(residuals)))
        if len(model.steps) % _ITERATIONS_PER_CHECKPOINT == 0:
            rates_df = checkpoint_and_resize(rates_df)
        expected, previous = compute_expected_tokens("rate"), expected
        max_delta = np.abs(expected - previous).max()
    return model
