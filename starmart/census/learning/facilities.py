"""Classification and clustering models for school facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import (
    CATEGORY_COLUMNS,
    CENSUS_YEAR,
    DEPENDENCY_LABELS,
    FACILITY_FLAGS,
)
from starmart.operators.clustering import cluster_flags
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.regression import fit_logistic
from starmart.runtime import materialize

N_FACILITY_TYPES = 5

_OTHER_FLAGS = [flag for flag in FACILITY_FLAGS if flag != "in_internet"]
_SIZE_COLUMNS = ["nu_computador", "nu_salas_existentes"]
# Features are deliberately coarse: this limits the effect of outliers and lets identical
# rows be grouped during fitting.
_INTERNET_FEATURES = [
    *(f"tp_dependencia <=> {code}" for code in DEPENDENCY_LABELS),
    "CASE tp_localizacao WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END",
    *(f"CASE {flag} WHEN 1 THEN 1 WHEN 0 THEN -1 ELSE 0 END" for flag in _OTHER_FLAGS),
    *(
        f"least(floor(log2(greatest({size_col}, 0) + 1D)), 7)"
        for size_col in _SIZE_COLUMNS
    ),
    "least(coalesce(years_ago, 3), 10)",
    "coalesce(state_log_odds, 0)",
]


def predict_internet_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's probability of internet access, for imputing unreported values.

    A logistic regression is trained on records labelled 0 or 1 ('train'). Labelled records from
    the latest year ('test') are held out for evaluation.
    """
    reports = tables.read(spark, data_dir, "school_infra")
    [latest_year] = reports.selectExpr(f"coalesce(max({CENSUS_YEAR}), 0)").first()
    years_ago_expr = f"{latest_year}L - {CENSUS_YEAR} AS years_ago"
    input_exprs = [
        "co_uf",
        years_ago_expr,
        *CATEGORY_COLUMNS,
        *_OTHER_FLAGS,
        *_SIZE_COLUMNS,
    ]
    records = materialize(
        reports.selectExpr("record_id", "in_internet", *input_exprs).distinct()
    )
    records = records.selectExpr(
        "*",
        "IF(in_internet IN (0, 1), IF(years_ago = 0, 'test', 'train'), 'unreported') AS subset",
    )
    # Additive smoothing (10 pseudo-counts per class) avoids extreme odds for small states.
    odds_expr = "(count_if(in_internet = 1) + 10) / (count_if(in_internet = 0) + 10)"
    state_log_odds_df = aggregate(
        records.filter("subset = 'train'").groupBy("co_uf"),
        state_log_odds=f"rint(4 * ln({odds_expr})) / 4",
    )
    features_df = join_lookups(
        records, Lookup(materialize(state_log_odds_df), ["co_uf"])
    )
    model = fit_logistic(
        features_df.filter("subset = 'train'"), _INTERNET_FEATURES, "in_internet = 1"
    )
    return features_df.selectExpr(
        "record_id", "subset", "in_internet", f"{model.probability} AS probability"
    )


def school_facility_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster records into five facility types and write the centroids to ``dim_facility_type``."""
    records = tables.read(spark, data_dir, "school_infra").select(
        "record_id", *FACILITY_FLAGS
    )
    clustering = cluster_flags(
        materialize(records.distinct()), FACILITY_FLAGS, N_FACILITY_TYPES
    )
    warehouse = tables.get_target_warehouse(spark, target, "school_facility_clusters")
    warehouse.save("dim_facility_type", clustering.means)
    return clustering.rows.select("record_id", "cluster_no", "squared_distance")
