"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from starmart.census import models
from starmart.census.estimates import sketches
from tests.support import query_duckdb


def test_dimension_sizes_are_within_five_percent(spark, data_dir):
    rows = query_duckdb(data_dir, "SELECT * FROM school_enrolment").to_pylist()
    dimension_columns = {
        **{
            dimension.name: dimension.columns
            for dimension in models.ENROLMENT.dimensions
        },
        "dim_all_codes": models.ENROLMENT_CODES,
        "dim_school": ["co_entidade"],
        "dim_school_year": ["co_entidade", "nu_ano_censo"],
    }
    estimates = sketches.approx_dimension_sizes(spark, data_dir).collect()
    assert sorted(row.dimension for row in estimates) == sorted(dimension_columns)
    for name, n_rows, estimate in estimates:
        exact_count = len(
            {tuple(row[column] for column in dimension_columns[name]) for row in rows}
        )
        assert n_rows == len(rows)
        assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_distinct_schools_are_within_five_percent_at_every_level(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        """SELECT nu_ano_censo, co_uf, count(*), count(DISTINCT co_entidade) FROM school_infra
           WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL AND co_uf IS NOT NULL
           GROUP BY CUBE (1, 2)""",
    )
    exact_counts = {row[:3]: row[3] for row in zip(*exact_counts.to_pydict().values())}
    estimates = sketches.approx_distinct_schools(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        assert abs(row.approx_schools - exact_counts[row[:3]]) <= max(
            2, 0.05 * exact_counts[row[:3]]
        )


def test_quantiles_are_within_half_a_percentage_point(spark, data_dir):
    value_lists = query_duckdb(
        data_dir,
        """SELECT nu_ano_censo, name, list(v ORDER BY v)
           FROM school_infra UNPIVOT (v FOR name IN (COLUMNS('^nu_(salas|comp|func)')))
           GROUP BY ALL""",
    )
    sorted_values = {row[:2]: row[2] for row in zip(*value_lists.to_pydict().values())}
    estimates = sketches.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(sorted_values)
    for year, measure, percentile, n_values, estimate in estimates:
        values = sorted_values[year, measure]
        assert n_values == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) <= (percentile + 0.5) / 100 * n_values + 1
        assert bisect_right(values, estimate) >= (percentile - 0.5) / 100 * n_values - 1


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    key_columns = "co_uf, co_municipio, co_entidade, no_entidade"
    table = query_duckdb(data_dir, f"SELECT {key_columns} FROM school_infra")
    exact_counts = Counter(
        (column, str(value))
        for column, values in table.to_pydict().items()
        for value in values
        if value is not None
    )
    estimates = {
        row[:2]: row[2] for row in sketches.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * table.num_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * table.num_rows
        assert abs(estimate - exact_counts[key]) <= 0.005 * table.num_rows
