import pytest
from pyspark.sql.functions import col

from starmart.llm.language_id import extract_declared_language, identify_languages
from starmart.llm.ngram_classifier import fit_classifier
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, generate_prose
from tests.support import row_multiset, make_df, settings

SCHEMA = "doc_id bigint, text string, url string, declared string"


@pytest.mark.parametrize("limits", [{}, {BROADCAST_LIMIT_SETTING: 0}])
def test_each_metadata_signal_resolves_ambiguous_text(spark, classifier, limits):
    hosts = {"de": "a.blatt.example", "en": "news.example", "fr": "journal.example"}
    rows = [
        (
            100 + n,
            generate_prose(n, 30, language),
            f"https://{hosts[language]}/{n}",
            language,
        )
        for n, language in enumerate(list(hosts) * 20)
    ]
    cases = {
        1: ("taxi", None, None, "und"),
        2: ("taxi", None, "FR-ca", "fr"),
        3: ("taxi", "http://journal.example/x", None, "fr"),
        4: ("taxi", "http://new.blatt.example/", None, "de"),
        5: ("taxi", "http://unknown.de/", "xx", "de"),
        6: (generate_prose(6, 30, "fr"), "http://news.example/", "en", "fr"),
        7: ("Совсем другой язык", "http://news.example/", "en", "und"),
        8: ("12 + 34", "http://news.example/", "en", "und"),
    }
    rows += [(doc_id, *case[:3]) for doc_id, case in cases.items()]
    rows += [(*row, None, None) for row in EDGE_CASE_ROWS]
    docs = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS votes", "3 AS language"
    )
    with settings(spark, limits):
        results = identify_languages(docs, classifier).collect()
    lang_by_id = {row.doc_id: row.language for row in results}
    assert len(results) == len(rows)
    assert {doc_id: lang_by_id[doc_id] for doc_id in cases} == {
        n: case[3] for n, case in cases.items()
    }
    assert [lang_by_id[doc_id] for doc_id, _ in EDGE_CASE_ROWS] == ["und"] * 3 + [
        "en"
    ] * 4
    assert all(0 <= row.probability <= 1 for row in results)


def test_language_declared_by_all_pages_is_uninformative(spark, classifier):
    languages = ["de", "en", "fr"] * 60
    rows = [
        (n, generate_prose(n, 20, language), None, "en")
        for n, language in enumerate(languages)
    ]
    result_df = identify_languages(
        make_df(spark, SCHEMA, [*rows, (-1, "taxi", None, "en")]), classifier
    )
    assert collect_by_id(result_df)[-1].language == "und"


def test_extracts_declared_language_from_html(spark):
    cases = {
        "<HTML class=x xml:lang='pt-BR'>": "pt-BR",
        '<html><meta content="de" http-equiv="Content-Language">': "de",
        '<html data-lang="fr"><p lang="es">': None,
        None: None,
    }
    result_df = make_df(spark, "html string", zip(cases)).select(
        "html", extract_declared_language(col("html"))
    )
    assert dict(result_df.collect()) == cases


def test_handles_untrained_classifier_and_empty_input(spark, classifier):
    docs = make_df(spark, SCHEMA, [(1, "text", "example.org", "en")])
    untrained = fit_classifier(docs.selectExpr("*", "declared AS label").limit(0))
    assert row_multiset(
        identify_languages(docs, untrained).select("language")
    ) == row_multiset([("und",)])
    assert identify_languages(docs.limit(0), classifier).isEmpty()
