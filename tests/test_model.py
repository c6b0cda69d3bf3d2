import pytest

from starmart import Dimension, Field, ModelError, StarModel
from starmart.census.models import ENROLMENT, INFRASTRUCTURE


def test_from_config_normalizes_case_and_type_aliases():
    model = StarModel.from_config(
        {
            "dimensions": {
                "DIM_PLACE": {"fields": [{"field": "STATE", "type": "Integer"}]}
            },
            "code_fields": ["KIND"],
            "fact_columns": [
                "YEAR",
                {"field": "Price", "type": "DECIMAL(9, 2)", "as": "amount"},
            ],
            "partition_by": "YEAR",
        }
    )
    assert model.table_names == ["dim_place", "dim_kind", "fact"]
    assert model.fact_layout == ["year", "amount", "id_dim_place", "id_dim_kind"]
    assert model.fact_columns[1] == Field("amount", "decimal(9,2)", source="price")
    assert model.conformed.fact_columns[1].source == "amount"
    assert StarModel.from_config(model.to_config()) == model


@pytest.mark.parametrize(
    ("model", "n_fields", "n_dimensions", "n_fact_columns"),
    [(INFRASTRUCTURE, 18, 9, 17), (ENROLMENT, 31, 12, 28)],
)
def test_census_models_match_documented_shape(
    model, n_fields, n_dimensions, n_fact_columns
):
    assert len(model.fields) == n_fields
    assert len(model.dimensions) == n_dimensions
    assert len(["id", *model.fact_layout]) == n_fact_columns


def test_field_can_be_shared_by_two_dimensions():
    state = Field("state")
    model = StarModel(
        (Dimension("a", (state, Field("town"))), Dimension("b", (state,))), ()
    )
    assert [field.name for field in model.fields] == ["state", "town"]
    assert model.owner("state").name == "a"


@pytest.mark.parametrize(
    ("config", "message"),
    [
        ({}, "at least one dimension"),
        ({"code_fields": ["a"], "measures": []}, "unknown model setting measures"),
        ({"dimensions": {"d": {"fields": []}}}, "no fields"),
        ({"dimensions": {"d": ["a"]}}, "expected a mapping"),
        ({"dimensions": {"d": {"fields": [{"type": "int"}]}}}, "lacks field"),
        (
            {"dimensions": {"d": {"fields": [{"field": "a", "type": "number"}]}}},
            "unknown type",
        ),
        ({"dimensions": {"../d": {"fields": ["a"]}}}, "cannot name a table"),
        ({"code_fields": ["a", "a"]}, "more than one table"),
        ({"code_fields": ["a"], "fact_columns": ["id"]}, "more than one column"),
        (
            {"code_fields": ["a"], "fact_columns": [{"field": "a", "type": "date"}]},
            "more than one",
        ),
        ({"code_fields": ["a"], "partition_by": "a"}, "no integer or date fact column"),
    ],
)
def test_invalid_config_raises_model_error(config, message):
    with pytest.raises(ModelError, match=message):
        StarModel.from_config(config)
