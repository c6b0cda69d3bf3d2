import pytest

from starmart import Dimension, Field, IntegrityError, Star, StarModel, flatten
from starmart.operators.history import Timeline
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from starmart.plans import maintain, quarantine
from starmart.plans.buckets import DEFAULT_BUCKETS, drop_bucket_column
from tests.support import (
    row_multiset,
    get_file_mtimes,
    folders_read,
    make_df,
    settings,
    stopped,
)

KIND = Dimension.of_code("kind")


def test_merge_dimension_is_idempotent(spark, warehouse):
    warehouse.save(
        "dim_kind", make_df(spark, "kind int, id bigint", [(None, 40), (1, 7)])
    )
    source_df = make_df(spark, "kind int", [(None,), (2,), (2,)])
    with stopped():
        maintain.merge_dimension(source_df, KIND, warehouse)
    for _ in range(2):
        merged_df = maintain.merge_dimension(source_df, KIND, warehouse)
        assert row_multiset(merged_df) == row_multiset([(None, 40), (1, 7), (2, 41)])
    assert warehouse.release().number == 2


def test_merge_dimension_rejects_target_with_duplicate_ids(spark, warehouse):
    warehouse.save("dim_kind", make_df(spark, "kind int, id bigint", [(1, 7), (2, 7)]))
    with pytest.raises(IntegrityError):
        maintain.merge_dimension(make_df(spark, "kind int", [(3,)]), KIND, warehouse)
    assert warehouse.table("dim_kind").count() == 2


def test_combine_dimensions_preserves_rows_and_attribute_values(spark, warehouse):
    model = StarModel(tuple(map(Dimension.of_code, "abc")), (Field("n"),))
    dimensions = {
        f"dim_{name}": make_df(spark, f"{name} int, id long", [(5, 0)])
        for name in "abc"
    }
    rows = [(1, 10, 0, 0, 0), (1, 10, 0, 0, 0), (2, 20, None, 9, 0)]
    fact_df = make_df(
        spark, "id long, n int, id_dim_a long, id_dim_b long, id_dim_c long", rows
    )
    star = Star(model, dimensions, fact_df)
    combined = maintain.combine_dimensions(
        star, ["dim_a", "dim_b"], "dim_ab", warehouse
    )
    assert combined.fact.columns == ["id", "n", "id_dim_c", "id_dim_ab"]
    assert combined.fact.filter("id_dim_ab IS NULL").isEmpty()
    assert row_multiset(flatten(combined).select("id", "n", *"abc")) == row_multiset(
        flatten(star)
    )


@pytest.mark.parametrize("limits", [{}, {BROADCAST_LIMIT_SETTING: 0}])
def test_upsert_keeps_latest_report_and_leaves_other_partitions_untouched(
    spark, warehouse, tmp_path, limits
):
    def upsert_batch(batch_name, rows):
        batch_df = make_df(spark, "school int, year int, sent int, rooms int", rows)
        with settings(spark, limits):
            maintain.upsert(
                batch_df,
                batch_name,
                Timeline("school", "year", ("sent",)),
                "t",
                warehouse,
            )

    upsert_batch(
        "first", [(1, 2020, 5, 1), (1, 2021, 5, 1), (2, 2021, 5, 1), (3, 2021, 5, 1)]
    )
    second_batch = [
        (1, 2021, 6, None),
        (2, 2021, 4, 2),
        (4, 2021, 1, 2),
        (None, 2021, 1, 2),
    ]
    with stopped():
        upsert_batch("second", second_batch)
    upsert_batch("second", second_batch)
    upsert_batch("second", second_batch)
    assert row_multiset(drop_bucket_column(warehouse.table("t"))) == row_multiset(
        [
            (1, 2020, 5, 1),
            (1, 2021, 6, None),
            (2, 2021, 5, 1),
            (3, 2021, 5, 1),
            (4, 2021, 1, 2),
        ]
    )
    assert row_multiset(warehouse.table("t_quarantine")) == row_multiset(
        [(None, 2021, 1, 2)]
    )
    assert (
        len(
            {
                file.parent
                for file in get_file_mtimes(tmp_path)
                if "year=2020" in file.parts
            }
        )
        == 1
    )


def test_single_row_upsert_reads_and_rewrites_one_bucket(spark, warehouse):
    timeline = Timeline("school", "year", ("sent",))
    initial_df = spark.range(400).selectExpr(
        "id AS school", "2021 AS year", "1 AS sent"
    )
    maintain.upsert(initial_df, "year", timeline, "t", warehouse)
    buckets_before = set(warehouse.release().folders("t"))
    correction_df = initial_df.filter("school = 7").replace(1, 2, "sent")
    with folders_read("t") as buckets_read:
        maintain.upsert(correction_df, "correction", timeline, "t", warehouse)
    assert (len(buckets_before), len(buckets_read)) == (DEFAULT_BUCKETS, 1)
    assert len(buckets_before - set(warehouse.release().folders("t"))) == 1
    assert row_multiset(warehouse.table("t").select("sent")) == {(1,): 399, (2,): 1}


def test_each_record_is_either_clean_or_quarantined_unchanged(spark, warehouse):
    rows = [(1, " 07 ", None, "x"), (2, "1.5", " 2 ", "y"), (3, "x", "9" * 12, "z")]
    source_df = make_df(spark, "row int, A string, b string, other string", rows)
    failures_df = quarantine.convert_or_quarantine(
        source_df, [Field("a"), Field("b")], "row", warehouse
    )
    assert failures_df.count() == 3
    assert row_multiset(warehouse.table("clean_records")) == row_multiset(
        [(1, "x", 7, None)]
    )
    assert warehouse.table("quarantined_records").columns == source_df.columns
    assert row_multiset(warehouse.table("quarantined_records")) == row_multiset(
        rows[1:]
    )
