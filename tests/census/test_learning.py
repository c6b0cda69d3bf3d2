"""Evaluate the machine learning jobs on held-out data or against a reference computation."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from starmart import Warehouse
from starmart.census import models, tables
from starmart.census.learning import enrolment, facilities
from starmart.census.lineage import links
from starmart.census.modelling.advice import suggest_star_model
from starmart.plans import advice
from tests.support import row_multiset, query_duckdb


def test_internet_predictions_beat_base_rate_on_latest_year(spark, data_dir):
    predictions = (
        facilities.predict_internet_access(spark, data_dir).toArrow().to_pandas()
    )
    expected_splits = query_duckdb(
        data_dir,
        """SELECT DISTINCT record_id, CASE
             WHEN in_internet IS NULL OR in_internet NOT IN (0, 1) THEN 'unreported'
             WHEN nu_ano_censo = max(nu_ano_censo) OVER () THEN 'test' ELSE 'train' END
           FROM school_infra""",
    )
    assert sorted(zip(predictions.record_id, predictions.subset)) == sorted(
        zip(*expected_splits.to_pydict().values())
    )
    assert predictions.probability.between(0, 1).all()
    train = predictions[predictions.subset == "train"]
    test = predictions[predictions.subset == "test"]
    baseline_mse = ((train.in_internet.mean() - test.in_internet) ** 2).mean()
    assert ((test.probability - test.in_internet) ** 2).mean() <= 0.8 * baseline_mse


def test_teacher_estimates_match_least_squares_fit(spark, data_dir):
    feature_columns = list(enrolment.STUDENTS_BY_STAGE)
    records = query_duckdb(
        data_dir, "SELECT DISTINCT * FROM school_enrolment ORDER BY record_id"
    )
    records = records.to_pandas().dropna(subset=feature_columns)
    design_matrix = records[feature_columns].assign(one=1).to_numpy(float)
    has_label = records.qt_doc_bas.notna()
    design_matrix /= np.abs(design_matrix).max(axis=0)
    weights = np.linalg.lstsq(
        design_matrix[has_label], records.qt_doc_bas[has_label], rcond=None
    )[0]
    actual = (
        enrolment.estimate_teacher_counts(spark, data_dir)
        .toArrow()
        .sort_by("record_id")
    )
    assert actual["record_id"].to_pylist() == list(records.record_id)
    assert actual["expected_teachers"].to_numpy() == pytest.approx(
        design_matrix @ weights, rel=1e-8
    )


def test_facility_clusters_converge_with_low_inertia(spark, data_dir, tmp_path):
    flag_columns = list(models.FACILITY_FLAGS)
    records = query_duckdb(
        data_dir, "SELECT DISTINCT * FROM school_infra ORDER BY record_id"
    ).to_pandas()
    records = records[records[flag_columns].isin([0, 1]).all(axis=1)]
    actual = facilities.school_facility_clusters(spark, data_dir, tmp_path).toArrow()
    actual = actual.sort_by("record_id").to_pandas()
    assert list(actual.record_id) == list(records.record_id)

    points = records[flag_columns].to_numpy(float)
    cluster_ids = actual.cluster_no.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert actual.squared_distance.to_numpy() == pytest.approx(
        squared_distances.min(axis=1)
    )
    assert (
        actual.squared_distance.sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored_df = (
        Warehouse(spark, tmp_path).table("dim_facility_type").orderBy("cluster_no")
    )
    assert np.array(stored_df.select(*flag_columns).collect()) == pytest.approx(
        centroids
    )


def test_recovers_held_out_recodings(spark, census_dir):
    declared_links = query_duckdb(
        census_dir,
        """WITH lives AS (
             SELECT co_entidade, min(nu_ano_censo) AS born, max(nu_ano_censo) AS ended,
                    min(co_entidade_anterior) AS former
             FROM school_infra GROUP BY ALL)
           SELECT min(new.co_entidade), new.former
           FROM lives new JOIN lives old ON old.co_entidade = new.former AND old.ended < new.born
           GROUP BY new.former HAVING count(*) = 1 ORDER BY 1""",
    )
    held_out = dict(list(zip(*declared_links.to_pydict().values()))[::2])
    reports_df = tables.read(spark, census_dir, "school_infra")
    masked_former_code = when(
        ~col("co_entidade").isin(list(held_out)), col(links.FORMER_CODE_COLUMN)
    )
    matches = links.propose_recodings(
        reports_df.withColumn(links.FORMER_CODE_COLUMN, masked_former_code)
    ).collect()

    assert (
        len({link[0] for link in matches})
        == len({link[1] for link in matches})
        == len(matches)
    )
    assert all(0.5 <= link.probability <= 1 and link.gap_years > 0 for link in matches)
    is_correct = [
        held_out[code] == former_code
        for code, former_code, *_ in matches
        if code in held_out
    ]
    assert sum(is_correct) >= 0.9 * len(held_out)
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_schools_without_predecessor_stay_unlinked(spark, census_dir):
    reports_df = tables.read(spark, census_dir, "school_infra")
    matches = links.match_recoded_schools(spark, census_dir).collect()
    orphaned_codes = {link.co_entidade for link in matches}
    predecessor_codes = [link.co_entidade_anterior for link in matches]
    remaining_df = reports_df.where(~col("co_entidade").isin(predecessor_codes))
    new_matches = links.propose_recodings(remaining_df).where("gap_years = 1").collect()
    assert len(orphaned_codes) >= 20
    assert sum(link.co_entidade in orphaned_codes for link in new_matches) <= 0.1 * len(
        orphaned_codes
    )


def namesakes(spark, first_code, n, year, rooms, name="ESCOLA IGUAL", place=1):
    return spark.range(first_code, first_code + n).selectExpr(
        "id AS co_entidade",
        "id AS record_id",
        f"{year} AS nu_ano_censo",
        f"'{name}' AS no_entidade",
        f"{place} AS co_municipio",
        "3 AS tp_dependencia",
        "1 AS tp_localizacao",
        f"{rooms} AS nu_salas_existentes",
    )


def test_school_with_declared_successor_is_excluded_from_match_candidates(
    spark, census_dir
):
    reports_df = tables.read(spark, census_dir, "school_infra")
    for place, former_code in [(100, 100), (200, 201)]:
        make_schools = partial(
            namesakes, spark, rooms=4, name=f"ESCOLA GEMEA{place}", place=place
        )
        successor_df = make_schools(place + 10, 1, 2018).withColumn(
            "co_entidade_anterior", lit(former_code)
        )
        for extra_df in [
            make_schools(place, 2, 2017),
            successor_df,
            make_schools(place + 20, 1, 2018),
        ]:
            reports_df = reports_df.unionByName(extra_df, allowMissingColumns=True)
    matches_df = links.propose_recodings(reports_df).where("co_entidade < 1000")
    assert row_multiset(
        matches_df.select("co_entidade", "co_entidade_anterior", "n_rivals")
    ) == row_multiset([(120, 101, 0), (220, 200, 0)])


def test_same_name_schools_are_disambiguated_by_size_or_left_unlinked(
    spark, census_dir
):
    make_schools = partial(namesakes, spark)
    reports_df = tables.read(spark, census_dir, "school_infra")
    ambiguous_dfs = [
        make_schools(100_000, 20_000, 2017, rooms=4),
        make_schools(200_000, 20_000, 2018, rooms=4),
    ]
    for extra_df in [
        *ambiguous_dfs,
        make_schools(999_998, 1, 2017, rooms=90),
        make_schools(999_999, 1, 2018, rooms=80),
    ]:
        reports_df = reports_df.unionByName(extra_df, allowMissingColumns=True)
    matches_df = links.propose_recodings(reports_df, threshold=0).where(
        "co_entidade < 1000000"
    )
    best_match, *other_matches = matches_df.orderBy(desc("probability")).collect()
    assert (best_match[0], best_match[1], best_match.n_rivals) == (999_999, 999_998, 0)
    assert all(
        link.n_rivals >= 19_999 and link.probability < 0.5 for link in other_matches
    )


def contains_reference_model(proposal):
    dimensions = [set(dimension.fields) for dimension in proposal.dimensions]
    return (
        all(
            set(dimension.fields) in dimensions
            for dimension in models.INFRASTRUCTURE.dimensions
        )
        and set(proposal.fact_columns) == set(models.INFRASTRUCTURE.fact_columns)
        and proposal.partition_by == "nu_ano_censo"
    )


def test_proposed_model_contains_reference_model(spark, census_dir, tmp_path):
    proposal_df = suggest_star_model(spark, census_dir, tmp_path)
    by_column = {row.column_name: row for row in proposal_df.collect()}
    assert by_column["co_entidade"].role == "identifier"
    assert by_column["no_entidade"].role == "text"
    assert by_column["in_item_001"].role == "retired"
    assert (by_column["co_municipio"].parent, by_column["co_uf"].parent) == (
        "co_uf",
        "co_regiao",
    )
    assert contains_reference_model(
        advice.read_proposed_model(Warehouse(spark, tmp_path))
    )


def test_reference_model_is_inferred_from_values_alone(spark, census_dir):
    proposal = advice.proposed_model(
        advice.recommend_model(tables.read_infrastructure_files(spark, census_dir))
    )
    assert contains_reference_model(proposal)
