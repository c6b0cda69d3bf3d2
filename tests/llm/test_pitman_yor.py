import math
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import pitman_yor, seating
from starmart.llm.pitman_yor import SamplerConfig, score_documents
from starmart.llm.support.parcels import deliver
from starmart.operators.lookup import size_in_memory
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents
from tests.support import get_physical_plan

FAST_SAMPLER = SamplerConfig(burn_in=1, n_samples=2)


def tokens(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), None]


def enumerate_seatings(n_customers):
    """Yield the table sizes of every Chinese restaurant process seating of distinct customers."""
    if n_customers == 0:
        yield []
        return
    for sizes in enumerate_seatings(n_customers - 1):
        yield [*sizes, 1]
        for table in range(len(sizes)):
            yield [size + (index == table) for index, size in enumerate(sizes)]


def test_sampled_table_counts_match_enumerated_distribution():
    discount, rate, weights = 0.7, 2.0, np.zeros(7)
    for sizes in enumerate_seatings(6):
        seating_weight = math.prod(
            n_seated - discount for size in sizes for n_seated in range(1, size)
        )
        weights[len(sizes)] += seating_weight * (discount * rate) ** len(sizes)
    customers = np.full(100_000, 6)
    rates = np.full(100_000, rate)
    samples = seating.sample_table_counts(
        customers, rates, discount, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


@pytest.mark.parametrize("rate", [0.01, 3, 60, 400, 1e5])
@pytest.mark.parametrize("discount", [0.5, 0.8])
def test_large_count_approximation_matches_exact_mean_and_std(discount, rate):
    n_customers = seating.MAX_EXACT_CUSTOMERS + 44
    table_counts = np.arange(n_customers + 1)
    log_weights = seating.log_stirling(n_customers, discount)[
        -1
    ] + table_counts * np.log(discount * rate)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_pmf @ table_counts
    std = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    samples = seating.sample_table_counts(
        np.full(20_000, n_customers),
        np.full(20_000, rate),
        discount,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(mean, abs=0.15 * std)
    assert samples.std() == pytest.approx(std, rel=0.1)


@pytest.fixture(scope="module")
def corpus():
    """Return training rows plus two held-out rows (negative IDs) with the same words in opposite order."""
    training_rows = [
        (doc_id, "A b c d" if doc_id % 3 else "a c e") for doc_id in range(600)
    ]
    return [*training_rows, (-1, "a b c d"), (-2, "d c b a")]


@pytest.fixture(scope="module")
def scored(spark, corpus):
    docs = documents(spark, corpus)
    scores = score_documents(
        docs, col("doc_id") >= 0, FAST_SAMPLER, block_tokens=1, tile_tokens=500
    )
    return collect_by_id(scores)


def test_word_order_affects_model_score_but_not_base_score(scored):
    original_order = scored[-1]
    reversed_order = scored[-2]
    assert original_order.base_score == pytest.approx(reversed_order.base_score)
    assert original_order.score > original_order.base_score > reversed_order.score
    assert original_order.perplexity == pytest.approx(10 ** (-original_order.score / 5))


def test_scores_are_independent_of_block_size_and_partitioning(spark, corpus, scored):
    docs = documents(spark, corpus[::-1]).coalesce(1)
    assert (
        collect_by_id(
            score_documents(docs, col("doc_id") >= 0, FAST_SAMPLER, tile_tokens=500)
        )
        == scored
    )


def test_sweep_does_not_shuffle_singleton_bigrams(spark):
    docs = documents(
        spark, [(1, "a b a b"), (2, " ".join(f"w{n}" for n in range(5000)))]
    )
    tile_input_sizes = []

    def deliver_spy(messages, rows, key, *args):
        if key == "tile" and not tile_input_sizes:
            tile_input_sizes.append(size_in_memory(messages) + size_in_memory(rows))
        return deliver(messages, rows, key, *args)

    with mock.patch.object(pitman_yor, "deliver", deliver_spy):
        score_documents(docs, lit(True), SamplerConfig(burn_in=0, n_samples=1))
    assert tile_input_sizes[0] < 1000


def test_sweep_shuffles_weights_but_not_tiles(spark):
    calls = []

    def deliver_spy(messages, rows, key, *args):
        result_df = deliver(messages, rows, key, *args)
        if key == "tile":
            calls.append((rows, get_physical_plan(result_df)))
        return result_df

    docs = documents(spark, [(1, "a b a b")])
    with mock.patch.object(pitman_yor, "deliver", deliver_spy):
        score_documents(
            docs, lit(True), SamplerConfig(burn_in=0, n_samples=1), tile_tokens=2
        )
    tiles, plan = calls[0]
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert not tiles.storageLevel.useDisk


def test_seeded_scores_are_reproducible_when_few_tiles_and_stripes_need_sampling(spark):
    rare_words = " ".join(f"w{n}" for n in range(40))
    rows = [
        (1, "a b " * 300),
        (2, "a c"),
        (2, "a c"),
        (3, None),
        (4, ""),
        (5, rare_words),
        (None, "c a"),
    ]
    result_df = score_documents(
        documents(spark, rows), col("doc_id") > 0, FAST_SAMPLER, tile_tokens=30
    )
    scores = [row.score for row in result_df.orderBy("doc_id").collect()]
    expected = [-5.09839, -18.8573, -3.93722, -3.93722, -1.01652, -1.01652, -60.58257]
    assert scores == pytest.approx(expected, abs=1e-5)


def test_singleton_only_corpus_matches_closed_form_predictive_rule(spark):
    """Every training bigram and word occurs once, so its table count is 1 in every sweep."""
    rows = [(1, "a b"), (2, "b a"), (3, "x")]
    by_id = collect_by_id(
        score_documents(documents(spark, rows), col("doc_id") == 1, FAST_SAMPLER)
    )
    p_unknown = (10 + 0.6 * 3) / 4 / (10 + 3)
    p_known = p_unknown + (1 - 0.6) / (10 + 3)
    backoff_weight = (10 + 0.8) / (10 + 1)
    assert by_id[1].score == pytest.approx(
        3 * math.log10((1 - 0.8) / 11 + backoff_weight * p_known)
    )
    assert by_id[2].score == pytest.approx(3 * math.log10(backoff_weight * p_known))
    assert by_id[3].score == pytest.approx(
        math.log10(backoff_weight * p_unknown * p_known)
    )


def test_edge_case_counts_and_base_scores_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "THE thé\x0b\x1cthe\0"),
        (2, "x" * 300_000),
        (3, "the\0"),
    ]
    docs = documents(spark, rows, "score", "block", "is_training")
    result_df = score_documents(
        docs, col("doc_id") % 2 == 1, SamplerConfig(burn_in=0, n_samples=1)
    )
    counts = Counter(
        t for doc_id, text in rows if (doc_id or 0) % 2 for t in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    results = result_df.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in results:
        token_counts = [counts[token] for token in tokens(dict(rows)[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "a b")])
    config = SamplerConfig(burn_in=0, n_samples=1)
    [row] = score_documents(docs, lit(None).cast("boolean"), config).collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(docs.limit(0), lit(True), config).isEmpty()
