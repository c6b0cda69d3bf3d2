import pytest

from starmart.llm.mixing import fit_mixture
from starmart.llm.ngram_classifier import fit_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, generate_prose
from tests.support import row_multiset, make_df, get_physical_plan


def expected_tokens(rates):
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)
        for domain in ("de", "en", "fr")
    }


def test_soft_domain_assignments_meet_token_targets(spark, classifier):
    languages = ["en"] * 200 + ["de"] * 100 + ["fr"] * 60
    texts = [
        generate_prose(n, 30, language) for n, language in enumerate(languages)
    ] + ["taxi"] * 900
    docs = documents(spark, enumerate(texts), "rate", "n_tokens", "n_copies", "row")
    mixture = fit_mixture(
        docs, classifier, {"en": 1, "de": 1, "fr": 2, "xx": 9}, total_tokens=8000
    )
    rates = mixture.rates().collect()
    assert expected_tokens(rates) == pytest.approx(
        {"en": 2000, "de": 2000, "fr": 4000}, abs=1
    )
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rates)
    by_id = {row.doc_id: row for row in rates}
    assert max(by_id[1000].posteriors.values()) < 0.6
    assert by_id[0].rate < by_id[1000].rate < by_id[359].rate

    mixed_df = mixture.apply(docs)
    assert "Join" not in get_physical_plan(mixed_df)
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df.select("doc_id")) == row_multiset(
        r[:1] for r in rates for _ in range(r.n_copies)
    )
    assert sum(row.n_copies * row.n_tokens for row in rates) == pytest.approx(
        8000, rel=0.1
    )


def test_upsamples_rare_domains_to_target_weights(spark, classifier):
    languages = ["en"] * 480 + ["de", "fr"] * 10
    docs = documents(
        spark,
        [(n, generate_prose(n, 30, language)) for n, language in enumerate(languages)],
    )
    mixture = fit_mixture(docs, classifier, {"en": 0.4, "de": 0.3, "fr": 0.3})
    targets = {"en": 6000, "de": 4500, "fr": 4500}
    assert expected_tokens(mixture.rates().collect()) == pytest.approx(targets, abs=2)
    sampled_languages = [languages[row.doc_id] for row in mixture.apply(docs).collect()]
    assert {
        name: 30 * sampled_languages.count(name) for name in targets
    } == pytest.approx(targets, rel=0.1)


def test_clamps_rates_when_targets_are_infeasible(spark, classifier, caplog):
    rows = [(1, generate_prose(1, 100, "en")), (2, generate_prose(2, 10, "fr"))]
    rates = collect_by_id(
        fit_mixture(documents(spark, rows), classifier, {"fr": 1.0}, max_rate=3).rates()
    )
    assert (rates[1].rate, rates[2].rate) == pytest.approx((0, 3), abs=1e-6)
    assert "the mix has" in caplog.text


def test_handles_edge_case_rows_and_empty_tables(spark, classifier):
    docs = documents(spark, EDGE_CASE_ROWS)
    mixture = fit_mixture(docs, classifier, {"en": 1.0})
    assert row_multiset(mixture.rates().select("doc_id", "n_copies")) == row_multiset(
        [(9001, 0), (9002, 0), (9003, 0), (9004, 1), (9005, 1), (9005, 1), (None, 1)]
    )
    assert row_multiset(mixture.apply(docs).select("doc_id")) == {
        (9004,): 1,
        (9005,): 2,
        (None,): 1,
    }
    assert fit_mixture(docs.limit(0), classifier, {"en": 1.0}).rates().isEmpty()
    untrained = fit_classifier(
        make_df(spark, "doc_id int, text string, label string", [])
    )
    assert collect_by_id(fit_mixture(docs, untrained, {"en": 1.0}).rates())[9005][
        1:
    ] == (40, {}, None, 1.0, 1)
