import pytest

from starmart import SourceError, TargetError
from starmart.sources.filesystem import Folder
from tests.support import (
    row_multiset,
    get_file_mtimes,
    make_df,
    get_physical_plan,
    stopped,
)


def years(spark, *rows):
    return make_df(spark, "year int, n int", rows)


def test_draft_publishes_tables_atomically(spark, warehouse):
    original_df = warehouse.save("a", years(spark, (1, 1)))
    with stopped(), warehouse.draft() as draft:
        draft.replace("a", years(spark, (2, 2)))
        draft.replace("b", years(spark, (2, 2)))
    assert warehouse.release().table_names == ["a"]
    assert row_multiset(warehouse.table("a")) == row_multiset([(1, 1)])

    warehouse.save("a", years(spark, (3, 3)))
    assert row_multiset(warehouse.table("a")) == row_multiset([(3, 3)])
    assert (
        row_multiset(original_df)
        == row_multiset(warehouse.release(1).table("a"))
        == row_multiset([(1, 1)])
    )
    assert len(warehouse.unused_folders()) == 3


def test_replace_partitions_leaves_existing_files_unmodified(
    spark, warehouse, tmp_path
):
    warehouse.save("t", years(spark, (2020, 1), (2021, 2), (None, 3), (-1, 4)), "year")
    mtimes_before = get_file_mtimes(tmp_path)
    with warehouse.draft() as draft:
        draft.replace_partitions("t", years(spark, (2021, 20)), "year", [2021, None])
    assert row_multiset(warehouse.table("t")) == row_multiset(
        [(2020, 1), (2021, 20), (-1, 4)]
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        warehouse.table("t").filter("year = 2020")
    )
    with pytest.raises(TargetError, match="year=2020"), warehouse.draft() as draft:
        draft.replace_partitions("t", years(spark, (2020, 9)), "year", [2021])


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(
    spark, warehouse
):
    with warehouse.draft() as draft:
        draft.append("t", years(spark, (2020, 1)), "year")
        appended_df = draft.append(
            "t", make_df(spark, "note string, year int", [("x", 2021)]), "year"
        )
        with pytest.raises(TargetError, match="t.n is stored as int"):
            draft.append("t", make_df(spark, "year int, n string", []), "year")
        with pytest.raises(TargetError, match="divided by year"):
            draft.append("t", years(spark))
    assert row_multiset(appended_df) == row_multiset([("x", 2021)])
    assert row_multiset(warehouse.table("t")) == row_multiset(
        [(2020, 1, None), (2021, None, "x")]
    )


def test_compaction_merges_folders_and_preserves_rows(spark, warehouse):
    with warehouse.draft() as draft:
        for n in range(3):
            draft.append("t", years(spark, (2020, n)), "year")
    assert row_multiset(warehouse.compact("t")) == row_multiset(
        (2020, n) for n in range(3)
    )
    assert len(warehouse.release().folders("t")) == 1


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    warehouse.save("t", years(spark), "year")
    assert warehouse.table("t").dtypes == [("year", "int"), ("n", "int")]
    assert warehouse.table("t").isEmpty()


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(
        TargetError, match="another job"
    ), warehouse.draft() as stale_draft:
        stale_draft.replace("t", years(spark, (1, 1)))
        warehouse.save("t", years(spark, (2, 2)))
    assert row_multiset(warehouse.table("t")) == row_multiset([(2, 2)])


def test_invalid_table_or_release_raises_descriptive_error(spark, warehouse):
    with pytest.raises(SourceError, match="no published table t"):
        warehouse.table("t")
    with pytest.raises(SourceError, match="no release 3"):
        warehouse.release(3)
    with pytest.raises(TargetError, match="cannot name a table"):
        warehouse.save("../t", years(spark))


def test_scratch_folder_is_deleted_on_failure(spark):
    with pytest.raises(RuntimeError), Folder.scratch(spark, "test") as scratch:
        scratch.create_text("note", "")
        raise RuntimeError
    assert not scratch.exists()
