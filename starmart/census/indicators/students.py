"""Indicators of enrolment and student access to teachers, equipment and services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import (
    CATEGORY_COLUMNS,
    CENSUS_YEAR,
    RACES,
    SCHOOL_YEARS,
    STAGES,
)
from starmart.functions.sql import all_not_null, safe_divide
from starmart.operators.frames import aggregate, aggregate_cases
from starmart.operators.profile import exact_percentiles

LACKS_BASIC_SERVICE = (
    "in_agua_potavel = 0 OR in_banheiro = 0"
    " OR in_energia_inexistente = 1 OR in_esgoto_inexistente = 1"
)

_NETWORK_GROUP_COLUMNS = (CENSUS_YEAR, "co_uf", "tp_dependencia")


def students_per_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute students, teachers and their ratio by year, state, administration type and stage.

    A report is included for an education stage only if both counts are non-null, to avoid
    biasing the ratio.
    """

    def build_stage_aggs(students_col: str, teachers_col: str) -> dict[str, str]:
        has_both_counts = all_not_null(students_col, teachers_col)
        return {
            "n_schools": f"count_if({has_both_counts})",
            "n_students": f"sum(IF({has_both_counts}, {students_col}, 0))",
            "n_teachers": f"sum(IF({has_both_counts}, {teachers_col}, 0))",
        }

    stage_aggs = {
        stage: build_stage_aggs(f"qt_mat_{stage}", f"qt_doc_{stage}")
        for stage in STAGES
    }
    reports = tables.read(spark, data_dir, "school_enrolment")
    return aggregate_cases(
        reports, _NETWORK_GROUP_COLUMNS, "stage", stage_aggs
    ).selectExpr(
        "*", f"{safe_divide('n_students', 'n_teachers')} AS students_per_teacher"
    )


def enrolment_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down enrolment by declared colour or race per year, state and administration type."""
    count_exprs = {race: f"coalesce(sum(qt_mat_bas_{race}), 0)" for race in RACES}
    total_expr = f"({' + '.join(count_exprs.values())})"
    race_aggs = {
        race: {"n_students": n, "share": safe_divide(n, total_expr)}
        for race, n in count_exprs.items()
    }
    reports = tables.read(spark, data_dir, "school_enrolment")
    return aggregate_cases(reports, _NETWORK_GROUP_COLUMNS, "race", race_aggs)


def students_without_basic_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students in schools lacking water, power, sewage or toilets by year and municipality."""
    return aggregate(
        tables.read(spark, data_dir, "school_enrolment").groupBy(
            CENSUS_YEAR, "co_municipio"
        ),
        n_schools="count(*)",
        n_schools_lacking=f"count_if({LACKS_BASIC_SERVICE})",
        n_students="coalesce(sum(qt_mat_bas), 0)",
        n_students_lacking=f"coalesce(sum(qt_mat_bas) FILTER (WHERE {LACKS_BASIC_SERVICE}), 0)",
    ).selectExpr(
        "*", f"{safe_divide('n_students_lacking', 'n_students')} AS share_lacking"
    )


def top_municipalities_per_state(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` municipalities by student count within each state and year."""
    group_cols = [CENSUS_YEAR, "co_uf", "co_municipio"]
    reports = tables.read(spark, data_dir, "school_enrolment")
    municipalities = aggregate(
        reports.filter(all_not_null(*group_cols, "qt_mat_bas")).groupBy(*group_cols),
        n_students="sum(qt_mat_bas)",
        n_schools="count(*)",
    )
    state_window = (
        f"PARTITION BY {CENSUS_YEAR}, co_uf ORDER BY n_students DESC, co_municipio"
    )
    ranked_df = municipalities.selectExpr(
        "*", f"row_number() OVER ({state_window}) AS position"
    )
    return ranked_df.filter(f"position <= {k:d}").select(
        CENSUS_YEAR, "co_uf", "position", "co_municipio", "n_students", "n_schools"
    )


def students_per_computer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute students per computer and per classroom.

    Joins the latest infrastructure and enrolment reports for each school and year.
    """
    group_cols = [CENSUS_YEAR, "co_regiao", "tp_dependencia"]
    equipment_cols = ["nu_comp_aluno", "nu_salas_utilizadas"]
    latest_infra = SCHOOL_YEARS.current(
        tables.read(spark, data_dir, "school_infra"), [*group_cols, *equipment_cols]
    )
    enrolment = tables.read(spark, data_dir, "school_enrolment")
    latest_enrolment = SCHOOL_YEARS.current(enrolment, ["qt_mat_bas"])
    joined_df = latest_infra.join(latest_enrolment, SCHOOL_YEARS.grain).filter(
        all_not_null("qt_mat_bas", *equipment_cols)
    )
    return aggregate(
        joined_df.groupBy(*group_cols),
        n_schools="count(*)",
        n_students="sum(qt_mat_bas)",
        n_computers="sum(nu_comp_aluno)",
        n_rooms="sum(nu_salas_utilizadas)",
    ).selectExpr(
        "*",
        f"{safe_divide('n_students', 'n_computers')} AS students_per_computer",
        f"{safe_divide('n_students', 'n_rooms')} AS students_per_room",
    )


def school_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and mean school size by year, administration and location type."""
    reports = tables.read(spark, data_dir, "school_enrolment")
    size_stats = exact_percentiles(
        reports, "qt_mat_bas", (10, 50, 90, 99), [CENSUS_YEAR, *CATEGORY_COLUMNS]
    )
    return size_stats.withColumnsRenamed({"n_values": "n_schools", "mean": "mean_size"})
