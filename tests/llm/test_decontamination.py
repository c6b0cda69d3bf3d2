"""The benchmark questions are synthetic test data."""

import pytest

from starmart.llm.decontamination import find_matches, flag_contamination
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import row_multiset, make_df, settings

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to school and meets {1} there. After lunch {0} gives {1} {4} apples."
    " How far has {0} walked, and how many apples does {1} have?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 12, "km", "three")
REWORDED_ITEM = QUESTION_TEMPLATE.format("Mary Jo", "Li", "1,250.5", "miles", 40)
SHORT_ITEM = "what colour are ripe lemons?"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, None),
    (4, ""),
    (5, "1, 2, 3, 4, 5, 6, 7, 8, 9"),
]


def benchmark(spark, rows=ITEMS):
    return make_df(spark, "item_id bigint, text string", rows).selectExpr(
        "*", "0 AS key"
    )


@pytest.mark.parametrize("limits", [{}, {BROADCAST_LIMIT_SETTING: 0}])
def test_flags_copies_and_consistent_rewordings(spark, limits):
    cases = {
        1: (f"{generate_prose(1, 30)} {ITEM}\n{generate_prose(2, 30)}", 1),
        2: (REWORDED_ITEM, 1),
        3: (ITEM.upper().replace(" ", " \n"), 1),
        4: (f"{generate_prose(4, 50_000)} {' '.join(ITEM.split()[5:20])}", 1),
        5: (f"So, {SHORT_ITEM}", 2),
        6: (
            "Al walks 5 km to school and meets Bo there. After lunch Cy gives Di 2 apples.",
            None,
        ),
        7: (QUESTION_TEMPLATE.format("Sam", "Sam", 1, "m", 2), None),
        8: (" ".join(ITEM.split()[:10]), None),
        9: ("4, 8, 15, 16, 23, 42, 7, 7, 7, 7", None),
        10: (SHORT_ITEM[:12], None),
        11: (SHORT_ITEM[12:], None),
    }
    rows = (
        [(doc_id, text) for doc_id, (text, _) in cases.items()]
        + EDGE_CASE_ROWS
        + [(2, REWORDED_ITEM)]
    )
    with settings(spark, limits):
        docs = documents(spark, rows, "item_id", "hash", "n_items")
        results = flag_contamination(docs, benchmark(spark)).collect()
    expected_item_ids = [cases.get(doc_id, ("", None))[1] for doc_id, _ in rows]
    assert row_multiset(
        (row.doc_id, row.item_id, row.is_contaminated, row.n_items) for row in results
    ) == row_multiset(
        (doc_id, item_id, bool(item_id), int(bool(item_id)))
        for (doc_id, _), item_id in zip(rows, expected_item_ids)
    )


def test_match_reports_offsets_and_change_count(spark):
    text = f"é😀 before: {REWORDED_ITEM} after"
    duplicate_items = benchmark(spark, [(7, ITEM), (None, ITEM)])
    matches = find_matches(documents(spark, [(1, text)]), duplicate_items).collect()
    assert {match.item_id for match in matches} == {7, None}
    for match in matches:
        assert text[match.start : match.end] == REWORDED_ITEM.rstrip("?")
        assert (match.n_tokens, match.consistency, match.n_changed) == (29, 1.0, 5)


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, [(1, ITEM)])
    assert row_multiset(flag_contamination(docs, benchmark(spark, []))) == row_multiset(
        [(1, False, 0, *[None] * 3)]
    )
    assert flag_contamination(docs.limit(0), benchmark(spark)).isEmpty()
