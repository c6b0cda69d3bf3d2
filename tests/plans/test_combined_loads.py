from dataclasses import replace

import pytest

from starmart import (
    Dimension,
    Field,
    ModelError,
    StarModel,
    drill_across,
    read_constellation,
    replace_constellation,
)
from starmart.operators.history import Timeline
from starmart.plans.point_in_time import (
    load_versioned_fact,
    with_historical_and_current_attributes,
)
from tests.support import row_multiset, make_df, stopped

SHOP = Dimension.of_code("shop")
REASON = Dimension.of_code("reason")
SALES = StarModel((SHOP,), (Field("amount"),), fact_name="sales")
RETURNS = StarModel((REASON, SHOP), (), fact_name="returns")


def test_facts_share_conformed_dimensions_and_publish_atomically(spark, warehouse):
    sources = [
        (make_df(spark, "shop int, amount int", [(1, 5), (1, 5), (None, 7)]), SALES),
        (make_df(spark, "shop int, reason int", [(2, 9), (None, 9)]), RETURNS),
    ]
    with stopped():
        replace_constellation(sources, warehouse)
    assert warehouse.release().table_names == []

    replace_constellation(sources, warehouse)
    assert warehouse.release().table_names == [
        "dim_reason",
        "dim_shop",
        "returns",
        "sales",
    ]
    assert row_multiset(warehouse.table("dim_shop")) == row_multiset(
        [(None, 0), (1, 1), (2, 2)]
    )
    assert row_multiset(warehouse.table("dim_reason")) == row_multiset([(9, 0)])
    stars = read_constellation(warehouse.release())
    result = drill_across(
        ["shop"],
        (stars["sales"], {"sold": "sum(amount)"}),
        (stars["returns"], {"n": "count(*)"}),
    )
    assert row_multiset(result) == row_multiset(
        [(1, 10, None), (2, None, 1), (None, 7, 1)]
    )


def test_rejects_models_with_conflicting_tables(spark, warehouse):
    df = make_df(spark, "shop int, amount int, reason int", [])
    string_shop_model = replace(
        RETURNS, dimensions=(Dimension("dim_shop", (Field("shop", "string"),)),)
    )
    for other_model, table_name in [(string_shop_model, "dim_shop"), (SALES, "sales")]:
        with pytest.raises(ModelError, match=table_name):
            replace_constellation([(df, SALES), (df, other_model)], warehouse)


def test_facts_join_to_point_in_time_dimension_version(spark, warehouse):
    timeline = Timeline("school", "year", ("sent",))
    reports = [(1, 2015, 1, 10), (1, 2016, 1, 10), (1, 2019, 1, 30), (1, 2019, 2, None)]
    schools = make_df(spark, "school int, year int, sent int, town int", reports)
    versions = timeline.versions(schools, ["town"])
    school_years = [(1, year) for year in (2014, 2018, 2018, 2019, 2030, None)]
    facts = make_df(
        spark, "school int, year int", [*school_years, (2, 2019), (None, 2019)]
    )
    star = load_versioned_fact(versions, facts, timeline, warehouse, "dim_school")
    assert row_multiset(
        with_historical_and_current_attributes(star, timeline, ["town"]).drop("id")
    ) == row_multiset(
        [
            (1, 2014, None, None, None),
            (1, 2018, 2015, 10, None),
            (1, 2018, 2015, 10, None),
            (1, 2019, 2019, None, None),
            (1, 2030, 2019, None, None),
            (1, None, None, None, None),
            (2, 2019, None, None, None),
            (None, 2019, None, None, None),
        ]
    )
