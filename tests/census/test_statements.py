"""Test that each job with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from starmart.census import catalog
from tests.support import assert_same_table, get_physical_plan, query_duckdb, settings

JOBS = catalog.jobs()
STATEMENTS = catalog.load_sql_statements()

# Fact IDs are assigned in no particular order, so these statements omit them.
ID_FREE_VARIANTS = {
    "infrastructure_star_load": "infrastructure_facts_without_ids",
    "enrolment_star_load": "enrolment_facts_without_ids",
    "custom_star_load": "order_line_facts_without_ids",
    "stream_star_append": "streamed_facts_without_ids",
    "publish_star_append": "appended_facts_without_ids",
}


def test_every_statement_belongs_to_a_job():
    assert set(STATEMENTS) - set(JOBS) == set(ID_FREE_VARIANTS.values())


@pytest.mark.parametrize("folder", ["census_dir", "odd_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_reference_sql(outcome, name):
    assert "CartesianProduct" not in outcome.plan
    assert "NestedLoopJoin" not in outcome.plan
    assert_same_table(outcome.rows, query_duckdb(outcome.data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("folder", ["census_dir", "odd_dir"])
@pytest.mark.parametrize("name", ID_FREE_VARIANTS)
def test_load_matches_reference_sql_with_contiguous_ids(outcome, name):
    expected = query_duckdb(outcome.data_dir, STATEMENTS[ID_FREE_VARIANTS[name]])
    assert_same_table(outcome.rows.drop_columns("id"), expected)
    rows = outcome.rows.to_pylist()
    existing_rows = [row for row in rows if not row.get("is_new", True)]
    new_ids = sorted(row["id"] for row in rows if row.get("is_new", True))
    first_new_id = max((row["id"] or 0 for row in existing_rows), default=0) + 1
    assert new_ids == list(range(first_new_id, first_new_id + len(new_ids)))
    assert all(row["id"] == row["old_id"] for row in existing_rows)


def test_daily_submissions_are_independent_of_session_time_zone(spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        actual = JOBS["stream_daily_submissions"](spark, odd_dir).toArrow()
    assert_same_table(
        actual, query_duckdb(odd_dir, STATEMENTS["stream_daily_submissions"])
    )


def test_dashboard_card_pushes_down_year_filter_and_prunes_columns_and_dimensions(
    spark, census_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            JOBS["schools_by_region"](spark, census_dir, year=2013)
        )
    assert "EqualTo(nu_ano_censo,2013)" in plan
    assert "ReadSchema: struct<nu_ano_censo:int,id_dim_local:bigint>" in plan
    assert "stored_dim_codes" not in plan
