"""Link schools across code changes and municipalities across boundary changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.census import tables
from starmart.census.models import CATEGORY_COLUMNS, SCHOOL_ID, SCHOOL_YEARS
from starmart.functions.sql import all_not_null
from starmart.functions.text import normalize_words
from starmart.operators.components import with_components
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.succession import LinkageConfig, find_successions
from starmart.runtime import materialize

FORMER_CODE_COLUMN = "co_entidade_anterior"

# The last word is the most distinctive part of a name: leading words describe the school type
# and change more often. Sizes are compared in log2 buckets.
RECODING_EVIDENCE = LinkageConfig(
    columns=["no_entidade", "co_municipio", *CATEGORY_COLUMNS, "nu_salas_existentes"],
    traits={
        "words": normalize_words("no_entidade"),
        "name": "nullif(array_join(words, ' '), '')",
        "last_word": "try_element_at(words, -1)",
        "place": "co_municipio",
        "kind": "tp_dependencia || '/' || tp_localizacao",
        "size": "floor(log2(nu_salas_existentes + 1D))",
    },
    anchors=[["name"], ["place"], ["place", "last_word"], ["place", "name"]],
    details=["kind", "size"],
)


def school_lineage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a durable key to school codes connected by recodings, mergers or splits.

    The key is the smallest code in each connected component.
    """
    edges = tables.read(spark, data_dir, "school_infra").select(
        SCHOOL_ID, FORMER_CODE_COLUMN
    )
    nodes = (
        edges.selectExpr(f"stack(2, {SCHOOL_ID}, {FORMER_CODE_COLUMN}) AS {SCHOOL_ID}")
        .dropna()
        .distinct()
    )
    return with_components(nodes, SCHOOL_ID, edges).toDF(
        SCHOOL_ID, "lineage_key", "n_codes"
    )


def comparable_municipality_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities that exchanged schools into areas that are comparable across years."""
    reports = tables.read(spark, data_dir, "school_infra")
    school_locations = reports.filter(all_not_null(SCHOOL_ID, "co_municipio")).select(
        SCHOOL_ID, "co_municipio"
    )
    # Link each of a school's municipalities to its lowest-coded one to avoid generating all pairs.
    # Deduplicating first limits each window partition to one row per municipality.
    school_edges = school_locations.distinct().selectExpr(
        "co_municipio", f"min(co_municipio) OVER (PARTITION BY {SCHOOL_ID}) AS home"
    )
    edges = materialize(school_edges.groupBy("co_municipio", "home").count())
    nodes = aggregate(
        edges.groupBy("co_municipio"), n="sum(IF(co_municipio = home, count, 0))"
    )
    components = materialize(
        with_components(nodes, "co_municipio", edges.drop("count"))
    )
    area_totals = aggregate(components.groupBy("component"), n_schools="sum(n)")
    return join_lookups(components, Lookup(area_totals, ["component"])).selectExpr(
        "co_municipio",
        "component AS area_key",
        "n_nodes AS n_municipalities",
        "n_schools",
    )


def match_recoded_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a former code for schools that reappear under a new code without declaring the old.

    Candidates are scored on name, location, type and size by a record linkage model trained on
    declared recodings. Each link includes the year of the change, the years since the old code
    was last seen, the number of other closed schools that match equally well, and a probability.
    """
    return propose_recodings(tables.read(spark, data_dir, "school_infra"))


def propose_recodings(reports: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Apply the ``match_recoded_schools`` logic to any DataFrame of infrastructure reports."""
    links = find_successions(
        reports, SCHOOL_YEARS, FORMER_CODE_COLUMN, RECODING_EVIDENCE, threshold
    )
    return links.toDF(
        SCHOOL_ID,
        FORMER_CODE_COLUMN,
        "first_year",
        "gap_years",
        "n_rivals",
        "probability",
    )
