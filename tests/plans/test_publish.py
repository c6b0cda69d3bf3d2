from dataclasses import replace

import pytest

from starmart import (
    Dimension,
    Field,
    IntegrityError,
    ModelError,
    SourceError,
    Star,
    StarModel,
)
from starmart.operators.facts import flatten
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from starmart.plans import publish
from tests.support import row_multiset, make_df, settings, stopped

MODEL = StarModel((Dimension.of_code("kind"),), (Field("year"),), partition_by="year")
OLD_ROWS = [(2020, 5), (2020, 5), (None, None)]
NEW_ROWS = [(2021, 5), (2021, 3)]


def source(spark, rows):
    return make_df(spark, "year int, kind int", rows)


def read_published_rows(warehouse):
    return flatten(publish.read_star(warehouse.release()))


def test_interrupted_replace_keeps_old_star_and_can_be_retried(spark, warehouse):
    publish.replace_star(source(spark, OLD_ROWS), MODEL, warehouse)
    with stopped():
        publish.replace_star(source(spark, NEW_ROWS), MODEL, warehouse)
    assert row_multiset(read_published_rows(warehouse).drop("id")) == row_multiset(
        OLD_ROWS
    )
    star = publish.replace_star(source(spark, NEW_ROWS), MODEL, warehouse)
    assert row_multiset(read_published_rows(warehouse).drop("id")) == row_multiset(
        NEW_ROWS
    )
    assert row_multiset(star.dimensions["dim_kind"]) == row_multiset([(3, 0), (5, 1)])
    assert row_multiset(star.fact.select("id")) == row_multiset([(1,), (2,)])


def test_star_with_invalid_foreign_keys_is_not_published(spark, warehouse, monkeypatch):
    original_resolve_keys = publish.resolve_keys
    monkeypatch.setattr(
        publish,
        "resolve_keys",
        lambda *args, **kwargs: original_resolve_keys(*args, **kwargs).replace(
            1, 99, "id_dim_kind"
        ),
    )
    with pytest.raises(IntegrityError, match="dim_kind lacks"):
        publish.replace_star(source(spark, NEW_ROWS), MODEL, warehouse)
    with pytest.raises(SourceError, match="no published star"):
        read_published_rows(warehouse)


@pytest.mark.parametrize("just_after", [False, True])
def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, warehouse, just_after
):
    rows_before = row_multiset(
        flatten(
            publish.append_to_star(source(spark, OLD_ROWS), MODEL, warehouse, "old")
        )
    )
    with stopped(just_after=just_after):
        publish.append_to_star(source(spark, NEW_ROWS), MODEL, warehouse, "new")
    star = publish.append_to_star(source(spark, NEW_ROWS), MODEL, warehouse, "new")
    added_rows = row_multiset(flatten(star)) - rows_before
    assert row_multiset(row[1:] for row in added_rows.elements()) == row_multiset(
        NEW_ROWS
    )
    assert sorted(row[0] for row in added_rows) == [4, 5]
    assert row_multiset(star.dimensions["dim_kind"]) == row_multiset(
        [(None, 0), (5, 1), (3, 2)]
    )


def test_new_dimension_members_do_not_reuse_orphan_keys(spark, warehouse):
    dim_df = make_df(spark, "kind int, id bigint", [(5, 0)])
    fact_df = make_df(
        spark,
        "id bigint, year int, id_dim_kind bigint",
        [(7, 2019, 1), (None, 2019, 0)],
    )
    with pytest.raises(IntegrityError):
        publish.import_star(
            Star(MODEL, {"dim_kind": dim_df}, fact_df), warehouse, verify=True
        )
    publish.import_star(Star(MODEL, {"dim_kind": dim_df}, fact_df), warehouse)
    publish.append_to_star(source(spark, [(2021, 3)]), MODEL, warehouse, "new")
    assert row_multiset(read_published_rows(warehouse)) == row_multiset(
        [(7, 2019, None), (None, 2019, 5), (8, 2021, 3)]
    )


def test_model_change_is_allowed_on_replace_but_not_on_append(spark, warehouse):
    publish.replace_star(source(spark, OLD_ROWS), MODEL, warehouse)
    other_model = replace(
        MODEL, dimensions=(Dimension("dim_text", (Field("kind", "string"),)),)
    )
    with pytest.raises(ModelError, match="another model"):
        publish.append_to_star(source(spark, NEW_ROWS), other_model, warehouse, "new")
    publish.replace_star(source(spark, NEW_ROWS), other_model, warehouse)
    assert warehouse.release().table_names == ["dim_text", "fact"]


def test_missing_field_raises_before_any_write(spark, warehouse):
    with pytest.raises(ModelError, match="lacks kind"):
        publish.replace_star(source(spark, OLD_ROWS).drop("kind"), MODEL, warehouse)
    assert not warehouse.folder.exists()


def test_dimension_too_large_to_broadcast_produces_same_star(spark, warehouse):
    rows = [(2021, kind) for kind in [*range(200), *[7] * 100, *[None] * 100]]
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        star = publish.replace_star(source(spark, rows), MODEL, warehouse)
        assert row_multiset(flatten(star).drop("id")) == row_multiset(rows)
