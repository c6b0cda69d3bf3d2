"""The documents, including the toxic ones, are synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import row_multiset, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_ITEM = generate_prose("item", 30)


@pytest.fixture
def tables(spark, tmp_path):
    """Write the input tables. IDs below 100 are clean; each later range of 100 targets one filter stage."""
    languages = ["en", "en", "de", "fr"] * 20
    rows = [
        (n, generate_prose(n, 90, lang), lang, f"src{n % 3}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (100 + n, f"{generate_prose(-n, 60)} idiot moron loser", "en", "src0")
        for n in range(1, 21)
    ]
    rows += [
        (150, f"1d10t m o r o n l0000ser {generate_prose(150, 60)}", "en", None),
        (200, "Совсем другой язык", None, "src1"),
        (300, rows[0][1], "en", "src1"),
        (301, f"{rows[1][1]} Anhe.", "en", "src1"),
        (400, f"{generate_prose(400, 70)} {BENCHMARK_ITEM}", "en", "src2"),
        *((*row, None, None) for row in EDGE_CASE_ROWS),
    ]
    input_tables = {
        "documents": make_df(spark, SCHEMA, rows).selectExpr(
            "*",
            "length(text) AS n_chars",
            "1 AS score",
            "2 AS language",
            "3 AS class_id",
        ),
        "labels": make_df(
            spark, "doc_id bigint, toxic int", [(n, int(n > 100)) for n in range(121)]
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_from_previous_output(
    spark, tables, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs)
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_df = corpus_pipeline.run(spark, tables)

    ids = [row_multiset(docs.select("doc_id")) for docs in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        row_multiset(zip([*range(101, 121), 150])),
        row_multiset(zip([200, 9001, 9002, 9003, None])),
        row_multiset(zip([300, 301, 9005])),
        row_multiset(zip([400])),
    ]
    assert all(
        docs.dtypes == stage_inputs[0].dtypes for docs in [*stage_inputs, mixed_df]
    )
    assert set(row_multiset(mixed_df)) <= set(row_multiset(stage_inputs[-1]))

    def count_tokens(docs):
        return sum(len(row.text.split()) for row in docs.collect())

    # With no Spanish documents, the targets for German and French are each 25% of the tokens.
    for language in ("de", "fr"):
        language_df = mixed_df.filter(mixed_df.lang == language)
        assert count_tokens(language_df) == pytest.approx(
            count_tokens(stage_inputs[-1]) / 4, rel=0.03
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output_with_same_schema(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter("doc_id < 0")
    result_df = stage(spark, docs, tables)
    assert result_df.dtypes == docs.dtypes and result_df.isEmpty()
