import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import quality
from starmart.llm.support.tables import uniform
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    labels,
    generate_prose,
)
from tests.support import row_multiset, make_df, get_physical_plan, settings

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def corrupt_text(text, kind):
    """Return a deliberately corrupted version of the text as synthetic test data."""
    words = text.split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)][
        kind % 3
    ]


def test_rejects_held_out_corrupted_text_and_accepts_prose(spark):
    texts = {
        n: (
            generate_prose(n, 20 + n)
            if n % 4
            else corrupt_text(generate_prose(n, 20 + n), n)
        )
        for n in range(240)
    }
    label_rows = [(n, int(n % 4 > 0)) for n in range(0, 240, 5)] + [
        (9005, 1),
        (3, None),
        (None, 0),
    ]
    docs = documents(
        spark, [*texts.items(), *EDGE_CASE_ROWS], "strength", "label", "score"
    )
    scores = quality.score_quality(docs, labels(spark, label_rows))
    by_id = collect_by_id(scores)
    assert scores.count() == 240 + len(EDGE_CASE_ROWS)
    assert [n for n in texts if by_id[n].is_good != (n % 4 > 0)] == []
    assert [by_id[n].is_good for n in (9001, 9002, 9003, None)] == [
        False,
        False,
        False,
        True,
    ]
    assert all(
        0 <= row.score <= 1 and row.is_good == (row.score >= 0.7)
        for row in by_id.values()
    )


def test_strength_difference_matches_preference_log_odds(spark):
    texts = [generate_prose(1, 50), corrupt_text(generate_prose(2, 50), 0)]
    pairs = [(0, 1)] * 300 + [(1, 0)] * 100 + [(0, None), (0, 99)]
    ranker = quality.fit_ranker(
        documents(spark, enumerate(texts)),
        make_df(spark, "winner bigint, loser bigint", pairs),
    )
    good_strength, bad_strength = ranker.strengths(pa.array(texts))
    assert good_strength - bad_strength == pytest.approx(np.log(3), abs=0.01)


def test_ranker_uses_all_pairs_in_large_preference_set(spark):
    texts = [generate_prose(1, 50), corrupt_text(generate_prose(2, 50), 0)]
    pairs = spark.range(120_000).selectExpr(
        "INT(id % 4 = 0) AS winner", "INT(id % 4 > 0) AS loser"
    )
    ranker = quality.fit_ranker(documents(spark, enumerate(texts)), pairs)
    good_strength, bad_strength = ranker.strengths(pa.array(texts))
    assert good_strength - bad_strength == pytest.approx(np.log(3), abs=1e-5)


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_learns_negative_labels_under_extreme_class_imbalance(spark, joins):
    ids = spark.range(21_000).toDF("doc_id")
    # Pick the IDs that hash-based sampling would drop first.
    bad_ids = [row.doc_id for row in ids.orderBy(uniform("doc_id").desc()).take(3)]
    good_text = generate_prose(1, 12)
    bad_text = corrupt_text(generate_prose(2, 12), 0)
    docs = documents(
        spark,
        [(n, bad_text if n in bad_ids else good_text) for n in range(21_000)]
        + [(-1, bad_text)],
    )
    labels_df = labels(spark, [(n, int(n not in bad_ids)) for n in range(21_000)])
    with settings(spark, joins):
        rejected_df = (
            quality.score_quality(docs, labels_df)
            .filter("NOT is_good")
            .select("doc_id")
        )
        assert row_multiset(rejected_df) == row_multiset(zip([*bad_ids, -1]))


def test_pairs_every_labelled_document_without_window_function(spark):
    labels_df = labels(spark, [(n, int(n % 10 > 0)) for n in range(500)]).repartition(3)
    pairs = quality.build_preference_pairs(labels_df)
    winners, losers = zip(*pairs.collect())
    assert len(winners) == 4 * 500
    assert set(losers) == set(range(0, 500, 10)) == set(range(500)) - set(winners)
    assert "Window" not in get_physical_plan(pairs)


def test_rejects_lowest_quantile_and_keeps_ties_at_threshold(spark):
    strengths = [-3.0, -2.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    ranked_df = make_df(spark, "doc_id bigint, strength double", enumerate(strengths))
    for quantile, n_rejected in [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]:
        rejected_df = (
            quality.apply_quantile_threshold(ranked_df, quantile)
            .filter("NOT is_good")
            .select("doc_id")
        )
        assert row_multiset(rejected_df) == row_multiset(zip(range(n_rejected)))


def test_rejects_only_empty_texts_when_a_label_class_is_missing(spark):
    docs = documents(spark, [(1, "One text."), (2, "| | |"), (3, None)])
    scores = quality.score_quality(docs, labels(spark, [(1, 1)]))
    assert row_multiset(scores.select("doc_id", "is_good")) == row_multiset(
        [(1, True), (2, True), (3, False)]
    )
    assert quality.score_quality(docs.limit(0), labels(spark, [])).isEmpty()
