from itertools import count

import pytest

from starmart import Dimension, Field, StarModel, flatten, read_star
from starmart.operators.history import Timeline
from starmart.streaming import ingest, sink, totals
from tests.support import row_multiset, folders_read, make_df, stopped

MEASURES = {"n": "count(*)", "total": "coalesce(sum(size), 0)"}


@pytest.fixture
def feed(spark, tmp_path):
    """Stream three batches, failing just after the first publish and just before the second."""
    batch_ids = count()

    def run_with_failures(schema, start_query, batches):
        def write_batch(rows):
            make_df(spark, schema, rows).write.parquet(
                str(tmp_path / "in" / str(next(batch_ids)))
            )

        def run_query():
            start_query(
                spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
            ).awaitTermination()

        first_batch, second_batch, third_batch = batches
        write_batch(first_batch)
        with stopped(just_after=True):
            run_query()
        write_batch(second_batch)
        with stopped():
            run_query()
        write_batch(third_batch)
        run_query()
        run_query()

    return run_with_failures


def test_surrogate_keys_are_stable_across_batches(feed, warehouse):
    model = StarModel((Dimension.of_code("kind"),), (Field("size"),))
    batches = [[(1, 9), (1, 9)], [(2, None), (3, 9)], [(4, 1), (5, None)]]
    feed(
        "size int, kind int",
        lambda df: ingest.stream_to_star(df, model, warehouse),
        batches,
    )
    star = read_star(warehouse.release())
    assert row_multiset(star.dimensions["dim_kind"]) == row_multiset(
        [(9, 0), (None, 1), (1, 2)]
    )
    assert row_multiset(flatten(star).drop("id")) == row_multiset(sum(batches, []))
    assert sorted(row.id for row in star.fact.collect()) == [1, 2, 3, 4, 5, 6]


def test_late_rows_update_group_totals(feed, warehouse):
    feed(
        "day int, size int",
        lambda df: totals.stream_totals(df, ["day"], MEASURES, warehouse, "t"),
        [[(1, 5), (1, 5)], [(2, 1), (None, None)], [(1, 7)]],
    )
    assert row_multiset(warehouse.table("t")) == row_multiset(
        [(1, 3, 17), (2, 1, 1), (None, 1, 0)]
    )


def test_deduplicates_within_and_across_batches(spark, feed, warehouse):
    feed(
        "record int, place int, size int",
        lambda df: totals.stream_deduplicated_totals(
            df, ["place"], MEASURES, warehouse, "t"
        ),
        [
            [(1, 1, 5), (1, 1, 5)],
            [(1, 1, 5), (2, 1, 5)],
            [(2, 1, 5), (1, 1, 5), (3, None, None)],
        ],
    )
    assert row_multiset(warehouse.table("t")) == row_multiset(
        [(1, 2, 10), (None, 1, 0)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_totals_apply_corrections_and_ignore_stale_reports(feed, warehouse):
    timeline = Timeline("school", "year", ("sent",))
    feed(
        "school int, year int, sent int, state int, size int",
        lambda df: totals.stream_latest_report_totals(
            df, timeline, ["state"], MEASURES, warehouse, "t"
        ),
        [
            [(1, 2021, 5, 11, 100), (2, 2021, 5, 12, 7), (None, 2021, 5, 12, 7)],
            [(1, 2021, 6, 12, None), (2, 2021, 5, 12, 7)],
            [(1, 2021, 4, 13, 1), (2, 2021, 7, 12, 8), (1, 2020, 1, None, 3)],
        ],
    )
    assert row_multiset(warehouse.table("t")) == row_multiset(
        [(12, 2, 8), (None, 1, 3)]
    )


def test_correction_reads_one_bucket_and_small_appends_are_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    def process_batch(rows):
        make_df(spark, schema, rows).write.parquet(str(tmp_path / "in"), mode="append")
        stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        query = totals.stream_latest_report_totals(
            stream_df, timeline, ["year"], MEASURES, warehouse, "t"
        )
        query.awaitTermination()

    schema = "school int, year int, sent int, size int"
    timeline = Timeline("school", "year", ("sent",))
    monkeypatch.setattr(sink, "MERGED_BATCHES", 3)
    process_batch([(school, 2021, 1, 1) for school in range(400)])
    n_buckets = len(warehouse.release().folders("t_reports"))
    with folders_read("t_reports") as accessed_folders:
        process_batch([(7, 2021, 2, 101)])
    assert n_buckets > len(accessed_folders) == 1

    process_batch([(7, 2021, 3, 11)])
    assert len(warehouse.release().folders("t_reports")) == n_buckets
    assert row_multiset(warehouse.table("t")) == row_multiset([(2021, 400, 410)])
