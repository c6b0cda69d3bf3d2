"""Validate jobs on the input tables against SQL, held-out labels or a reference implementation."""

import html
import re

import pytest

from starmart.llm import jobs
from tests.support import assert_same_table, query_duckdb


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def column(sf_dir, sql):
    return dict(zip(*query_duckdb(sf_dir, sql).to_pydict().values()))


def test_language_model_counts_match_sql_and_held_out_score_beats_baseline(
    spark, tables
):
    scores = jobs.language_model_scores(spark, tables).toArrow()
    expected = query_duckdb(tables, jobs.load_sql_statement("unigram_base_scores"))
    assert_same_table(scores.select(expected.column_names), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_nearest_embeddings_match_reference_sql(spark, tables):
    expected = query_duckdb(tables, jobs.load_sql_statement("nearest_embeddings"))
    assert_same_table(jobs.nearest_embeddings(spark, tables).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels(spark, tables, job, label):
    scores = job(spark, tables).toArrow().to_pandas()
    assert len(scores) == query_duckdb(tables, "SELECT doc_id FROM documents").num_rows
    labelled = scores[scores.held_out].merge(
        query_duckdb(tables, "SELECT * FROM labels").to_pandas()
    )
    assert (labelled.predicted == labelled[label]).groupby(
        labelled[label]
    ).mean().min() >= 0.85


def test_detected_languages_match_document_labels_and_page_urls(spark, tables):
    lang_by_doc = column(tables, "SELECT doc_id, lang FROM documents")
    lang_by_page = column(tables, "SELECT page_id, split_part(url, '/', 4) FROM pages")
    results = jobs.languages(spark, tables).collect()
    assert len(results) == len(lang_by_doc) + len(lang_by_page)
    is_correct = [
        row.language == lang_by_doc.get(row.doc_id, lang_by_page.get(row.page_id))
        for row in results
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, tables):
    contains_item_sql = (
        "SELECT doc_id, bool_or(contains(d.text, b.text)) FROM documents d, benchmark b"
    )
    expected = column(tables, f"{contains_item_sql} GROUP BY doc_id")
    result_df = jobs.contaminated_documents(spark, tables).select(
        "doc_id", "is_contaminated"
    )
    assert any(expected.values())
    assert dict(result_df.collect()) == expected


def test_mixing_rates_match_target_weights(spark, tables):
    rates = jobs.mixing_rates(spark, tables).drop("posteriors").toArrow().to_pandas()
    shares = (rates.rate * rates.n_tokens).groupby(
        rates.domain
    ).sum() / rates.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(jobs.TARGET_WEIGHTS, abs=0.002)


def test_extracted_text_matches_article_element(spark, tables):
    def extract_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = column(tables, "SELECT page_id, html FROM pages")
    results = jobs.page_articles(spark, tables).collect()
    assert {row.page_id: row.text for row in results} == {
        n: extract_expected_text(p) for n, p in pages.items()
    }
    assert all(row.n_chars == len(row.text) for row in results)
