import pytest
from pyspark.errors import SparkRuntimeException

from starmart import Field, ModelError
from starmart.functions.sql import literal
from starmart.operators.conform import conform_to_schema, failed_values
from tests import brute_force
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import row_multiset, make_df, settings


@pytest.mark.parametrize("ansi", [True, False])
def test_casts_only_in_range_ascii_integers(spark, ansi):
    texts = [*EDGE_CASE_STRINGS, *map(chr, range(256)), "-2147483648", " 12 "]
    source_df = make_df(spark, "text string", [(text,) for text in texts])
    fields = [Field("narrow", "int", "text"), Field("wide", "bigint", "text")]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert row_multiset(
            conform_to_schema(source_df, fields, keep=["text"], on_bad_value="null")
        ) == row_multiset(
            (text, brute_force.integer(text), brute_force.integer(text, 64))
            for text in texts
        )


def test_cast_failures_report_raw_value_and_reason(spark):
    source_df = make_df(
        spark, "row int, a string, b string", [(1, " x ", "3000000000"), (2, " ", None)]
    )
    typed_df = conform_to_schema(
        source_df, [Field("a"), Field("b")], keep=["row"], on_bad_value="list"
    )
    assert row_multiset(failed_values(typed_df, ["row"])) == row_multiset(
        [(1, "a", " x ", "malformed"), (1, "b", "3000000000", "out_of_range")]
    )


def test_strict_cast_error_includes_field_and_value(spark):
    assert row_multiset(
        conform_to_schema(make_df(spark, "a string", [(" ",)]), [Field("a")])
    ) == row_multiset([(None,)])
    with pytest.raises(SparkRuntimeException, match="a cannot hold the value 1.5"):
        conform_to_schema(
            make_df(spark, "a string", [("1.5",)]), [Field("a")]
        ).collect()
    with pytest.raises(SparkRuntimeException, match="3000000000"):
        conform_to_schema(
            make_df(spark, "a bigint", [(3_000_000_000,)]), [Field("a")]
        ).collect()


def test_missing_fields_raise_or_become_typed_nulls(spark):
    source_df = make_df(spark, "`Odd Name.` double", [(1.9,)])
    fields = [Field("a", "int", "odd name."), Field("b", "date")]
    with pytest.raises(ModelError, match="lacks b"):
        conform_to_schema(source_df, fields)
    conformed_df = conform_to_schema(source_df, fields, on_missing="null")
    assert conformed_df.dtypes == [("a", "int"), ("b", "date")]
    assert row_multiset(conformed_df) == row_multiset([(1, None)])


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\ \\n \n ${env:HOME} %_ \\u0041 ç"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
