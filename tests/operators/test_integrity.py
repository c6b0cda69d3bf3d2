import pytest

from starmart import Dimension, Field, IntegrityError, Star, StarModel
from starmart.operators import integrity
from starmart.operators.repair import repair_star
from tests.support import row_multiset, make_df

MODEL = StarModel((Dimension.of_code("kind"),), (Field("n"),))


def star(spark, member_ids, facts):
    dim_df = make_df(spark, "kind int, id bigint", enumerate(member_ids))
    fact_df = make_df(spark, "id bigint, n int, id_dim_kind bigint", facts)
    return Star(MODEL, {"dim_kind": dim_df}, fact_df)


def test_bitmap_boundary_ids_and_null_foreign_keys_are_valid(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    facts = [(key, 0, key) for key in ids] + [(5, 0, None)]
    assert integrity.require_valid_keys(star(spark, ids, facts)) == {
        "dim_kind": 8,
        "fact": 9,
    }


@pytest.mark.parametrize(
    ("member_ids", "facts", "message"),
    [
        ([63, 63], [], "dim_kind has 1 rows with a null or repeated id"),
        ([None, 1], [], "dim_kind has 1 rows with a null or repeated id"),
        ([1], [(7, 0, 1), (7, 1, 1), (None, 0, 1)], "fact has 2 rows"),
        ([1], [(1, 0, 65), (2, 0, 63)], "names 2 ids that dim_kind lacks"),
        ([], [(1, 0, 0)], "names 1 ids that dim_kind lacks"),
    ],
)
def test_invalid_keys_raise_integrity_error(spark, member_ids, facts, message):
    with pytest.raises(IntegrityError, match=message):
        integrity.require_valid_keys(star(spark, member_ids, facts))


@pytest.mark.parametrize(("size", "n_scans"), [(100, 1), (2**40, 2)])
def test_primary_and_foreign_key_checks_share_scan_only_for_small_dimensions(
    spark, size, n_scans
):
    base_star = star(spark, [1], [(1, 0, 1), (2, 0, None)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    fact_df = base_star.fact.mapInArrow(count_rows, base_star.fact.schema)
    counts = integrity.require_valid_keys(
        Star(MODEL, base_star.dimensions, fact_df, {"dim_kind": size})
    )
    assert counts == {"dim_kind": 1, "fact": 2}
    assert rows_read.value == 2 * n_scans


def test_shared_scan_reports_primary_and_foreign_key_violations_separately(spark):
    def validate_keys(member_ids, facts):
        base_star = star(spark, member_ids, facts)
        sized_star = Star(
            MODEL, base_star.dimensions, base_star.fact, {"dim_kind": 100}
        )
        return integrity.require_valid_keys(sized_star)

    assert validate_keys([], []) == {"dim_kind": 0, "fact": 0}
    with pytest.raises(
        IntegrityError, match="dim_kind has 2 rows.*names 1 ids.*fact has 2 rows"
    ):
        validate_keys(
            [1, 1, 2, None], [(1, 0, 1), (1, 0, 1), (None, 0, 9), (9, 0, None)]
        )


def test_primary_key_report_distinguishes_duplicates_from_conflicts(spark):
    rows = [
        (1, None),
        (1, None),
        (1, None),
        (2, 5),
        (2, None),
        (3, 5),
        (None, 1),
        (None, 1),
    ]
    report = integrity.primary_key_report(make_df(spark, "id bigint, n int", rows))
    assert report.first().asDict() == {
        "n_rows": 8,
        "n_null_keys": 2,
        "n_duplicate_keys": 2,
        "n_conflicting_keys": 1,
        "n_surplus_rows": 3,
        "is_valid": False,
    }


def test_find_orphan_rows_returns_only_unmatched_foreign_keys(spark):
    facts = [(1, 0, 1), (2, 0, None), (3, 0, 9)]
    [orphan] = integrity.find_orphan_rows(star(spark, [1], facts)).collect()
    assert (orphan.id, orphan.failed_dimensions) == (3, ["dim_kind"])


def test_repair_keeps_every_distinct_row(spark):
    facts = [
        (1, 10, 5),
        (1, 10, 5),
        (2, 20, 5),
        (2, 21, 9),
        (None, 30, 5),
        (None, 30, 5),
    ]
    assert row_multiset(repair_star(star(spark, [5], facts)).fact) == row_multiset(
        [(1, 10, 5), (2, 21, None), (3, 20, 5), (4, 30, 5), (5, 30, 5)]
    )
