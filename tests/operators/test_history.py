import pytest

from starmart.operators.history import Timeline
from starmart.operators.names import get_canonical_names
from tests.support import row_multiset, make_df

TIMELINE = Timeline("school", "year", order_by=("sent",))
REPORTS = [
    (1, 2015, 1, None),
    (1, 2016, 1, 7),
    (1, 2016, 2, None),
    (1, 2018, 1, 5),
    (1, 2019, 1, None),
    (2, 2015, 1, 5),
    (2, 2015, 1, 5),
    (2, 2018, 1, 5),
    (3, 2016, 1, 0),
    (None, 2016, 1, 0),
    (4, None, 1, 0),
]


@pytest.fixture(scope="module")
def reports(spark):
    return make_df(spark, "school int, year int, sent int, kind int", REPORTS)


def test_reverted_value_starts_new_version_but_year_gap_does_not(reports):
    assert row_multiset(TIMELINE.versions(reports, ["kind"])) == row_multiset(
        [
            (1, 1, None, 2015, 2018, False),
            (1, 2, 5, 2018, 2019, False),
            (1, 3, None, 2019, None, True),
            (2, 1, 5, 2015, None, True),
            (3, 1, 0, 2016, None, True),
        ]
    )


def test_latest_report_is_returned_without_filling_nulls(reports):
    assert row_multiset(TIMELINE.newest(reports, ["kind"])) == row_multiset(
        [(1, None, 2015, 2019, 4), (2, 5, 2015, 2018, 2), (3, 0, 2016, 2016, 1)]
    )


def test_transitions_pair_only_consecutive_years(reports):
    assert row_multiset(TIMELINE.transitions(reports, ["kind"])) == row_multiset(
        [(2016, "kind", None, None, 1), (2019, "kind", 5, None, 1)]
    )


def test_turnover_compares_with_previous_available_year(reports):
    assert row_multiset(TIMELINE.turnover(reports)) == row_multiset(
        [
            (2015, 2, 2, 0, 0, 0),
            (2016, 2, 1, 1, 0, 1),
            (2018, 2, 0, 1, 1, 1),
            (2019, 1, 0, 1, 0, 1),
        ]
    )


def test_canonical_name_is_most_frequent_normalized_name_in_latest_year(spark):
    rows = [(1, "Old", 2020)] * 5 + [
        (1, "São ", 2021),
        (1, "São", 2021),
        (1, "Abc", 2021),
    ]
    names = get_canonical_names(
        make_df(spark, "c int, name string, y int", rows), "c", "name", "y"
    )
    assert row_multiset(names) == row_multiset([(1, "São", 2021, 4, 3)])
