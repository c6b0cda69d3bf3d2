"""Test reports and data quality checks on small inputs against hand-computed results."""

from datetime import datetime

import pytest

from starmart.census import catalog
from tests.support import row_multiset, write_table

JOBS = catalog.jobs()
EARLY = datetime(2021, 1, 1)
LATE = datetime(2021, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each input table as ``(populated_columns, *rows)``."""

    def run_job(name, **tables):
        for table, (columns, *rows) in tables.items():
            write_table(tmp_path, table, columns, rows)
        return JOBS[name](spark, tmp_path)

    return run_job


# Includes a duplicate row, an orphan foreign key (99) and a key from the wrong dimension (20).
STAR_TABLES = {
    "stored_fact": (
        "nu_ano_censo nu_computador id_dim_local id_dim_tp_dependencia id_dim_in_internet",
        (2013, 5, 1, 20, 30),
        (2013, 5, 1, 20, 30),
        (2014, -1, 2, 21, 20),
        (2014, None, 99, None, 31),
    ),
    "stored_dim_local": (
        "id co_uf co_municipio co_regiao",
        (1, 11, 1101, 1),
        (2, 21, None, 2),
    ),
    "stored_dim_codes": (
        "id field_name code",
        (20, "tp_dependencia", 2),
        (21, "tp_dependencia", 9),
        (30, "in_internet", 1),
        (31, "in_internet", 9),
    ),
}
EXPECTED_CARDS = {
    "latest_census_year": [(2014,)],
    "total_schools": [(4,)],
    "schools_by_region": [(1, 2), (2, 1), (None, 1)],
    "schools_by_region_dependency": [(1, "State", 2), (2, None, 1), (None, None, 1)],
    "schools_by_dependency": [("State", 2, 0.5), (None, 2, 0.5)],
    "schools_by_computer_count": [(5, 2), (-1, 1), (None, 1)],
    "schools_by_internet": [(1, 2), (9, 1), (None, 1)],
    "top_municipalities": [(1, 1101, 2)],
    "dashboard_refresh": [
        ("latest_year", None, None, 2014),
        ("total_schools", None, None, 4),
        ("region_dependency", "1", "State", 2),
        ("region_dependency", "2", None, 1),
        ("region_dependency", None, None, 1),
        ("region", "1", None, 2),
        ("region", "2", None, 1),
        ("region", None, None, 1),
        ("dependency", "State", None, 2),
        ("dependency", None, None, 2),
        ("computers", "5", None, 2),
        ("computers", "-1", None, 1),
        ("computers", None, None, 1),
        ("internet", "1", None, 2),
        ("internet", "9", None, 1),
        ("internet", None, None, 1),
        ("top_municipalities", "1101", None, 2),
    ],
    "location_drilldown_totals": [
        (2013, "country", None, None, None, 2, None, None, 10, None),
        (2013, "region", 1, None, None, 2, None, None, 10, None),
        (2013, "state", 1, 11, None, 2, None, None, 10, None),
        (2013, "municipality", 1, 11, 1101, 2, None, None, 10, None),
        (2014, "country", None, None, None, 2, None, None, -1, None),
        (2014, "region", 2, None, None, 1, None, None, -1, None),
        (2014, "state", 2, 21, None, 1, None, None, -1, None),
        (2014, "municipality", 2, 21, None, 1, None, None, -1, None),
        (2014, "region", None, None, None, 1, None, None, None, None),
        (2014, "state", None, None, None, 1, None, None, None, None),
        (2014, "municipality", None, None, None, 1, None, None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_CARDS)
def test_dashboard_card(run, name):
    assert row_multiset(run(name, **STAR_TABLES)) == row_multiset(EXPECTED_CARDS[name])


def test_filter_totals_distinguish_null_values_from_unset_filters(run):
    totals = row_multiset(run("dashboard_filter_totals", **STAR_TABLES))
    assert len({row[0] for row in totals}) == 32
    assert {row for row in totals if row[0] in ("", "co_regiao,in_internet")} == {
        ("", None, None, None, None, None, 4, 9),
        ("co_regiao,in_internet", None, 1, None, None, 1, 2, 10),
        ("co_regiao,in_internet", None, 2, None, None, None, 1, -1),
        ("co_regiao,in_internet", None, None, None, None, 9, 1, None),
    }


def test_top_municipalities_group_and_break_ties_by_code(run):
    dim_rows = [(code, code) for code in range(1, 13)] + [(13, 12)]
    top_df = run(
        "top_municipalities",
        stored_fact=("id_dim_local", *((key,) for key, _ in dim_rows)),
        stored_dim_local=("id co_municipio", *dim_rows),
        stored_dim_codes=("id",),
    )
    assert row_multiset(top_df) == row_multiset(
        [(1, 12, 2), *((code + 1, code, 1) for code in range(1, 10))]
    )


def test_decode_labels_inverts_absence_flags_and_maps_unknown_codes_to_null(run):
    columns = (
        "record_id tp_dependencia tp_localizacao in_energia_inexistente in_internet"
    )
    reports = (columns, (1, 4, 2, 0, 0), (2, 1, 1, 1, 1), (3, 9, None, 9, 9))
    assert row_multiset(run("decode_labels", school_infra=reports)) == row_multiset(
        [
            (1, "Private", "Rural", True, None, None, None, None, False),
            (2, "Federal", "Urban", False, None, None, None, None, True),
            (3, None, None, None, None, None, None, None, None),
        ]
    )


def test_students_per_teacher_requires_both_counts_and_positive_denominator(run):
    columns = (
        "nu_ano_censo qt_mat_bas qt_doc_bas qt_mat_inf qt_doc_inf qt_mat_med qt_doc_med"
    )
    reports = (columns, (2020, 30, 2, 5, 0, 4, -1), (2020, 15, 4, 9, None, None, 3))
    assert row_multiset(
        run("students_per_teacher", school_enrolment=reports)
    ) == row_multiset(
        [
            (2020, None, None, "bas", 2, 45, 6, 7.5),
            (2020, None, None, "inf", 1, 5, 0, None),
            (2020, None, None, "fund", 0, 0, 0, None),
            (2020, None, None, "med", 1, 4, -1, None),
        ]
    )


def test_students_per_computer_joins_latest_reports(run):
    key_columns = "record_id reported_at co_entidade nu_ano_censo"
    ratios_df = run(
        "students_per_computer",
        school_infra=(
            f"{key_columns} co_regiao nu_comp_aluno nu_salas_utilizadas",
            (9, EARLY, 1, 2020, 1, 50, 50),
            (2, LATE, 1, 2020, None, 0, 4),
            (3, LATE, 2, 2020, 1, 7, 7),
        ),
        school_enrolment=(
            f"{key_columns} qt_mat_bas",
            (1, LATE, 1, 2020, 999),
            (2, LATE, 1, 2020, 100),
        ),
    )
    assert row_multiset(ratios_df) == row_multiset(
        [(2020, None, None, 1, 100, 0, 4, None, 25.0)]
    )


def test_coverage_trend_compares_only_consecutive_years(run):
    flags = [(2018, 1), (2018, 0), (2018, 9), (2019, None), (2021, 1), (None, 1)]
    reports = (
        "nu_ano_censo in_internet co_uf tp_localizacao",
        *((*row, 11, 1) for row in flags),
    )
    coverage_df = run("facility_coverage_trend", school_infra=reports).filter(
        "facility = 'internet'"
    )
    assert row_multiset(coverage_df) == row_multiset(
        [
            (2018, 11, 1, "internet", 2, 1, 0.5, None),
            (2019, 11, 1, "internet", 0, 0, None, 0.5),
            (2021, 11, 1, "internet", 1, 1, 1.0, None),
        ]
    )


def test_infrastructure_rules_deduplicate_and_do_not_overflow(run):
    columns = (
        "record_id in_computador nu_computador nu_comp_administrativo nu_comp_aluno"
    )
    max_int = 2**31 - 1
    reports = (
        columns,
        *[(1, 0, 3, max_int, max_int)] * 2,
        (2, 9, None, -1, 5),
        (3, 1, 2, 1, 1),
    )
    assert row_multiset(
        run("measure_consistency_check", school_infra=reports)
    ) == row_multiset(
        [
            (1, "computer_flag", None),
            (1, "computer_total", None),
            (2, "unknown_code", None),
            (2, "negative_measure", None),
        ]
    )


def test_enrolment_rules_allow_teachers_in_multiple_stages(run):
    reports = (
        "record_id qt_mat_bas qt_mat_inf qt_mat_fund qt_mat_med qt_doc_bas qt_doc_inf qt_doc_med",
        (1, 9, 3, 3, 3, 2, 2, 2),
        (2, 9, 4, 3, 3, 0, 1, None),
        (3, 1, 5, None, 0, 1, 0, 0),
    )
    assert row_multiset(
        run("enrolment_consistency_check", school_enrolment=reports)
    ) == row_multiset(
        [(2, "stage_total", None), (2, "teacher_total", None), (2, "no_teachers", None)]
    )


def test_grain_check_distinguishes_duplicate_matching_and_conflicting_reports(run):
    rooms = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 5),
        (3, 1, None),
        (4, 2, 5),
        (5, None, 5),
        (6, None, 5),
    ]
    columns = "record_id co_entidade nu_salas_existentes nu_ano_censo"
    reports = (columns, *((*row, 2020) for row in rooms))
    assert row_multiset(run("check_fact_grain", school_infra=reports)) == row_multiset(
        [(1, 2020, 4, 3, 2)]
    )


def test_only_large_tenfold_changes_between_consecutive_years_are_implausible(run):
    staff = [
        (2015, 6),
        (2016, 60),
        (2017, 7),
        (2019, 700),
        (2020, 0),
        (2021, 2),
        (2022, 40),
    ]
    reports = (
        "co_entidade nu_ano_censo nu_funcionarios",
        *((1, *row) for row in staff),
    )
    assert row_multiset(
        run("implausible_changes", school_infra=reports)
    ) == row_multiset([(1, 2016, "nu_funcionarios", 6, 60)])


def test_reconciliation_accounts_for_every_row(run):
    reports = (
        "nu_ano_censo co_regiao co_uf co_municipio nu_salas_existentes",
        *[(2020, 1, 11, 1101, 4)] * 2,
        (2020, 1, 11, 1102, 3),
        (2020, 1, None, 1101, 2),
        (2020, None, 11, 1101, None),
    )
    assert row_multiset(
        run("load_reconciliation", school_infra=reports, **STAR_TABLES)
    ) == row_multiset([(2020, 1, 4, 2, 1, 1, 13, 8), (2020, None, 1, 0, 1, 0, 0, 0)])


def test_schema_drift_compares_with_last_year_that_has_valid_files(run):
    files = [
        ("a", 2015, b"A|B"),
        ("b", 2016, b"A;C"),
        ("c", 2018, b"c|a"),
        ("d", 2018, b"A||D"),
    ]
    drift_df = run(
        "schema_drift_by_year", infra_files=("path census_year content", *files)
    )
    assert row_multiset(drift_df) == row_multiset(
        [
            (2015, "a", "initial", 1, 1),
            (2015, "b", "initial", 1, 1),
            (2018, "a", "kept", 2, 2),
            (2018, "b", "dropped", 0, 2),
            (2018, "c", "added", 1, 2),
            (2018, "d", "added", 1, 2),
        ]
    )


def test_duplicate_deliveries_treat_earliest_as_original_and_ignore_empty_files(run):
    columns = "path landed_at content"
    duplicates_df = run(
        "duplicate_deliveries",
        infra_files=(columns, ("z", EARLY, b"x"), ("a", LATE, b"x"), ("e", LATE, b"")),
        enrolment_files=(
            columns,
            ("n", LATE, b"y"),
            ("m", LATE, b"y"),
            ("f", LATE, b""),
        ),
        year_archives=(columns,),
    )
    assert row_multiset(
        duplicates_df.select("path", "original_path", "n_deliveries")
    ) == row_multiset([("a", "z", 2), ("n", "m", 2)])
