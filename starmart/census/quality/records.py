"""Validate and profile school reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import models, tables
from starmart.census.models import CENSUS_YEAR
from starmart.operators import integrity, profile


def _unknown_code_condition(code_cols: tuple[str, ...]) -> str:
    allowed_values = {
        "tp_dependencia": tuple(models.DEPENDENCY_LABELS),
        "tp_localizacao": tuple(models.LOCATION_TYPE_LABELS),
    }
    return " OR ".join(
        f"{name} NOT IN {allowed_values.get(name, (0, 1))}" for name in code_cols
    )


# Each rule is a predicate that is true on violation, so a null comparison is not a violation.
INFRASTRUCTURE_RULES = {
    "unknown_code": _unknown_code_condition(models.INFRASTRUCTURE_CODES),
    "negative_measure": " OR ".join(
        f"{name} < 0" for name in models.INFRASTRUCTURE_MEASURES
    ),
    "rooms_in_use": "nu_salas_utilizadas > nu_salas_existentes",
    "computer_total": "bigint(nu_comp_administrativo) + nu_comp_aluno > nu_computador",
    "computer_flag": "in_computador = 0 AND nu_computador > 0",
}
ENROLMENT_RULES = {
    "unknown_code": _unknown_code_condition(models.ENROLMENT_CODES),
    "negative_measure": " OR ".join(
        f"{name} < 0" for name in models.ENROLMENT_MEASURES
    ),
    "stage_total": "bigint(qt_mat_inf) + qt_mat_fund + qt_mat_med > qt_mat_bas",
    "race_total": f"0L + {' + '.join(f'qt_mat_bas_{race}' for race in models.RACES)} != qt_mat_bas",
    "teacher_total": "greatest(qt_doc_inf, qt_doc_fund, qt_doc_med) > qt_doc_bas",
    "no_teachers": "qt_mat_bas > 0 AND qt_doc_bas = 0",
}


def measure_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List infrastructure records with undocumented codes or inconsistent counts."""
    reports = tables.read(spark, data_dir, "school_infra")
    violations = integrity.find_rule_violations(
        reports, INFRASTRUCTURE_RULES, ["record_id", CENSUS_YEAR]
    )
    return violations.select("record_id", "rule_name", CENSUS_YEAR)


def enrolment_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrolment records with undocumented codes or inconsistent totals.

    A teacher may teach several stages, so teacher counts are checked against the total per stage
    rather than summed.
    """
    reports = tables.read(spark, data_dir, "school_enrolment")
    violations = integrity.find_rule_violations(
        reports, ENROLMENT_RULES, ["record_id", CENSUS_YEAR]
    )
    return violations.select("record_id", "rule_name", CENSUS_YEAR)


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (school, year) keys, distinguishing redeliveries from conflicting versions."""
    return integrity.find_grain_violations(
        tables.read(spark, data_dir, "school_infra"),
        grain=models.SCHOOL_YEARS.grain,
        record_id="record_id",
        content=[field.name for field in models.INFRASTRUCTURE.fields],
    )


def implausible_changes(
    spark: SparkSession, data_dir: str, factor: int = 10, margin: int = 50
) -> DataFrame:
    """List measures that changed year over year by at least ``factor`` times and ``margin`` units.

    This catches errors such as an extra digit, which can pass every record-level check.
    """
    reports = tables.read(spark, data_dir, "school_infra")
    changes = models.SCHOOL_YEARS.steps(reports, models.INFRASTRUCTURE_MEASURES)
    low = "bigint(least(old_value, new_value))"
    high = "greatest(old_value, new_value)"
    return changes.filter("old_value > 0 AND new_value > 0").filter(
        f"{high} >= {factor:d} * {low} AND {high} - {low} >= {margin:d}"
    )


def location_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities mapped to multiple states or regions, which creates duplicate members."""
    return integrity.find_hierarchy_conflicts(
        tables.read(spark, data_dir, "school_infra"),
        child="co_municipio",
        parents=["co_uf", "co_regiao"],
        first_year=f"min({CENSUS_YEAR})",
        last_year=f"max({CENSUS_YEAR})",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every enrolment code and measure by year to reveal missing values and outliers."""
    columns = [*models.ENROLMENT_CODES, *models.ENROLMENT_MEASURES]
    reports = tables.read(spark, data_dir, "school_enrolment")
    return profile.column_profile(reports, columns, by=[CENSUS_YEAR])


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies among school and location columns for dimension design."""
    columns = [
        models.SCHOOL_ID,
        *models.NAMED_LOCATION.columns,
        *models.CATEGORY_COLUMNS,
    ]
    reports = tables.read(spark, data_dir, "school_enrolment")
    return profile.functional_dependencies(reports, columns, entity=models.SCHOOL_ID)
