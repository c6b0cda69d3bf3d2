"""Point-in-time joins from a fact table to a type 2 slowly changing dimension (SCD).

Each fact row references the version of its entity that was valid in its period, so reports can
group by either historical (as-was) or current (as-is) attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.model import ID, Dimension, Field, Star, StarModel
from starmart.operators.frames import aggregate
from starmart.operators.history import Timeline
from starmart.operators.integrity import require_valid_keys
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.numbering import assign_sequential_ids
from starmart.runtime import materialize
from starmart.sources.warehouse import Warehouse


def load_versioned_fact(
    versions: DataFrame,
    facts: DataFrame,
    timeline: Timeline,
    warehouse: Warehouse,
    dimension_name: str,
    fact_name: str = "fact",
) -> Star:
    """Write ``Timeline.versions`` as a dimension and all ``facts`` with a foreign key to it.

    The key is null if the row has a null entity or period, or precedes its entity's first version.
    Both tables are published atomically after key validation.
    """
    dimension = Dimension(
        dimension_name, [Field(*column) for column in versions.dtypes]
    )
    fact_fields = [Field(*column) for column in facts.dtypes]
    model = StarModel((dimension,), fact_fields, timeline.period, fact_name)
    with warehouse.draft() as draft:
        numbered = assign_sequential_ids(versions, [timeline.entity, "valid_from"])
        members = draft.replace(dimension.name, numbered.select(*versions.columns, ID))
        keyed_facts = assign_sequential_ids(
            with_version_key(facts, members, timeline, dimension.key)
        )
        fact = draft.replace(fact_name, keyed_facts, timeline.period)
        star = Star(model, {dimension.name: members}, fact)
        require_valid_keys(star)
    return star


def with_version_key(
    facts: DataFrame, versions: DataFrame, timeline: Timeline, key: str
) -> DataFrame:
    """Add a ``key`` column with the id of the entity's latest version as of each row's period.

    An entity has at most one version per period, so its history fits in a single array. That turns
    the range join into an equi-join lookup, which is safe however skewed the facts are by entity.
    """
    history_expr = f"sort_array(collect_list(struct(valid_from, {ID})), false)"
    histories = materialize(
        aggregate(versions.groupBy(timeline.entity), _versions=history_expr)
    )
    as_of_versions = (
        f"filter(_versions, version -> version.valid_from <= {timeline.period})"
    )
    joined = join_lookups(facts, Lookup(histories, [timeline.entity]))
    return joined.selectExpr(*facts.columns, f"get({as_of_versions}, 0).{ID} AS {key}")


def with_historical_and_current_attributes(
    star: Star, timeline: Timeline, attributes: Sequence[str]
) -> DataFrame:
    """Return the fact with ``valid_from`` and each attribute as ``<name>_then`` and ``<name>_now``.

    ``<name>_now`` comes from the entity's latest version. All added columns are null for rows with
    a null foreign key.
    """
    [dimension] = star.model.dimensions
    newest_first = f"OVER (PARTITION BY {timeline.entity} ORDER BY valid_from DESC)"
    attributes_df = star.dimensions[dimension.name].selectExpr(
        f"{ID} AS {dimension.key}",
        "valid_from",
        *(f"{name} AS {name}_then" for name in attributes),
        *(f"first({name}) {newest_first} AS {name}_now" for name in attributes),
    )
    return join_lookups(star.fact, Lookup(attributes_df, [dimension.key])).drop(
        dimension.key
    )
