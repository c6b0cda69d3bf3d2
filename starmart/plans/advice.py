"""Recommend a star schema for wide files by profiling their columns.

Spark aggregates all files into one row of statistics per column and one per pair of code
(categorical) columns. The heuristics below then assign each column a role.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import length

from starmart.functions import casts
from starmart.model import Dimension, Field, StarModel, is_valid_identifier
from starmart.operators.frames import aggregate
from starmart.operators.profile import functional_dependencies
from starmart.sources.delimited import IS_SEPARATED, DelimitedFiles, one_row_per_column
from starmart.sources.landing import YEAR
from starmart.sources.warehouse import Warehouse

# Fraction of values that must support an inference; the rest is treated as dirty data.
_MIN_DEPENDENCY_AGREEMENT = 0.95
# Codes have low cardinality or a nearly fixed number of digits; counts have neither.
_LOW_CARDINALITY_THRESHOLD = 6
_MIN_FIXED_WIDTH_SHARE = 0.985
# Codes at or below this perplexity are treated as flags and excluded from hierarchies.
_FLAG_PERPLEXITY_THRESHOLD = 2.5
# Pseudo-column for profiling whole records. Upper case cannot collide with lower-cased headers.
_WHOLE_RECORD = "RECORD"
_NUMERIC_TYPES = ("int", "bigint", "double")


@dataclass
class ColumnAdvice:
    """The recommendation for one column, with its supporting statistics.

    ``role`` is 'period', 'measure', 'code', 'identifier', 'text', 'constant' or 'retired' (not
    populated in the latest year). A code has a ``dimension``, and a coarser ``parent`` if it rolls
    up to one in a hierarchy.
    """

    column_name: str
    role: str
    data_type: str
    dimension: str | None
    parent: str | None
    n_filled: int
    n_distinct: int
    first_year: int | None
    last_year: int | None


_ADVICE_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("column_name", "role", "data_type", "dimension", "parent")
    ]
    + [("n_filled", pa.int64()), ("n_distinct", pa.int64())]
    + [("first_year", pa.int32()), ("last_year", pa.int32())]
)


def recommend_model(
    files: DelimitedFiles, prefixes: Mapping[str, str] | None = None
) -> list[ColumnAdvice]:
    """Return a recommendation per non-empty column, for the latest year but based on all years.

    ``prefixes`` maps column name prefixes to 'code' or 'measure', for sources with a naming
    convention. This disambiguates small integers, which could be either counts or categories.
    """
    profiles = one_row_per_column(_profile_columns(files))
    n_records = sum(
        column.n_yearly_values for column in profiles if column.name == _WHOLE_RECORD
    )
    profiles = [column for column in profiles if column.name != _WHOLE_RECORD]
    latest_year = max((column.last_year or 0 for column in profiles), default=0)
    advice = {}
    for column in profiles:
        data_type = _infer_data_type(column)
        is_retired = (column.last_year or 0) < latest_year
        advice[column.name] = ColumnAdvice(
            column_name=column.name,
            role=(
                "retired"
                if is_retired
                else _infer_role(column, data_type, n_records, prefixes or {})
            ),
            data_type=data_type,
            dimension=None,
            parent=None,
            n_filled=column.n_filled,
            n_distinct=column.n_distinct,
            first_year=column.first_year,
            last_year=column.last_year,
        )

    codes = [column for column in profiles if advice[column.name].role == "code"]
    # An identifier has more than half as many distinct values per year as there are distinct records.
    id_candidate = max(codes, key=lambda column: column.n_yearly_values, default=None)
    if id_candidate and 2 * id_candidate.n_yearly_values > n_records:
        advice[id_candidate.name].role = "identifier"
        codes.remove(id_candidate)
    levels = [
        column for column in codes if _perplexity(column) > _FLAG_PERPLEXITY_THRESHOLD
    ]
    for child, parent in _infer_parents(files, levels).items():
        advice[child].parent = parent
    _assign_dimension_names([advice[column.name] for column in codes])
    return list(advice.values())


def store_advice(advice: Sequence[ColumnAdvice], warehouse: Warehouse) -> DataFrame:
    """Write and return the ``model_advice`` table, saving the proposed model alongside it."""
    table = pa.Table.from_pylist(list(map(asdict, advice)), _ADVICE_SCHEMA)
    model = proposed_model(advice)
    with warehouse.draft() as draft:
        draft.notes["proposed_model"] = model and model.to_config()
        return draft.replace("model_advice", warehouse.spark.createDataFrame(table))


def read_proposed_model(warehouse: Warehouse) -> StarModel | None:
    """Return the model saved by ``store_advice``, if any."""
    config = warehouse.release().notes.get("proposed_model")
    return config and StarModel.from_config(config)


def proposed_model(advice: Sequence[ColumnAdvice]) -> StarModel | None:
    """Build a model from the recommendations, or return None if it would have no dimensions.

    Columns whose names are not valid identifiers are skipped and must be named manually.
    """
    valid_columns = [
        column for column in advice if is_valid_identifier(column.column_name)
    ]
    dim_fields: dict[str, list[Field]] = {}
    for column in sorted(valid_columns, key=lambda column: column.n_distinct):
        if column.dimension and is_valid_identifier(column.dimension):
            dim_fields.setdefault(column.dimension, []).append(_to_field(column))
    if not dim_fields:
        return None
    periods = [column for column in valid_columns if column.role == "period"]
    measures = [column for column in valid_columns if column.role == "measure"]
    return StarModel(
        dimensions=tuple(
            Dimension(name, tuple(dim_fields[name])) for name in sorted(dim_fields)
        ),
        fact_columns=tuple(map(_to_field, periods + measures)),
        partition_by=periods[0].column_name if periods else None,
    )


def _to_field(column: ColumnAdvice) -> Field:
    return Field(column.column_name, column.data_type)


def _profile_columns(files: DelimitedFiles) -> DataFrame:
    unique_names = "transform(names, (name, i) -> IF(array_position(names, name) = i + 1, name, ''))"
    raw_values = "array_prepend(fields, string(xxhash64(fields)))"
    values = (
        files.lines(
            IS_SEPARATED,
            first_names=f"array_prepend({unique_names}, '{_WHOLE_RECORD}')",
        )
        .selectExpr(YEAR, "first_names", f"posexplode({raw_values}) AS (index, text)")
        .selectExpr(YEAR, "get(first_names, index) AS name", "trim(text) AS value")
        .filter("name != '' AND value != ''")
    )
    per_value = aggregate(
        values.groupBy("name", "value", YEAR).count().groupBy("name", "value"),
        n_filled="sum(count)",
        n_yearly_values="count(*)",
        n_own_year=f"sum(IF(value = CAST({YEAR} AS STRING), count, 0))",
        first_year=f"min({YEAR})",
        last_year=f"max({YEAR})",
    ).selectExpr(
        "*",
        "1 AS n_distinct",
        "n_filled AS n_top_value",
        "n_filled * ln(n_filled) AS information",
        *(
            f"IF({casts.classify_text('value')} = '{t}', n_filled, 0) AS n_{t}"
            for t in _NUMERIC_TYPES
        ),
    )
    sum_cols = [
        "n_filled",
        "n_distinct",
        "n_yearly_values",
        "n_own_year",
        "information",
    ]
    agg_exprs = {
        **{
            name: f"sum({name})"
            for name in sum_cols + [f"n_{name}" for name in _NUMERIC_TYPES]
        },
        "n_top_value": "max(n_top_value)",
        "first_year": "min(first_year)",
        "last_year": "max(last_year)",
    }
    per_width = aggregate(per_value.groupBy("name", length("value")), **agg_exprs)
    return aggregate(
        per_width.groupBy("name"), n_top_width="max(n_filled)", **agg_exprs
    )


def _infer_data_type(column: Row) -> str:
    n_castable = 0
    for type_name in _NUMERIC_TYPES:
        n_castable += column[f"n_{type_name}"]
        if n_castable >= _MIN_DEPENDENCY_AGREEMENT * column.n_filled:
            return type_name
    return "string"


def _perplexity(column: Row) -> float:
    """Return exp(entropy), the effective number of distinct values. Robust to rare bad values."""
    return column.n_filled / math.exp(column.information / column.n_filled)


def _infer_role(
    column: Row, data_type: str, n_records: int, prefixes: Mapping[str, str]
) -> str:
    if (
        data_type == "int"
        and column.n_own_year >= _MIN_DEPENDENCY_AGREEMENT * column.n_filled
    ):
        return "period"
    if column.n_distinct == 1:
        return "constant"
    for prefix, role in prefixes.items():
        if column.name.startswith(prefix):
            return role
    if _perplexity(column) <= _LOW_CARDINALITY_THRESHOLD:
        return "code"
    if data_type == "string":
        is_categorical = (
            column.n_yearly_values * _LOW_CARDINALITY_THRESHOLD <= n_records
        )
        return "code" if is_categorical else "text"
    has_fixed_width = column.n_top_width >= _MIN_FIXED_WIDTH_SHARE * column.n_filled
    return "code" if data_type != "double" and has_fixed_width else "measure"


def _infer_parents(files: DelimitedFiles, codes: Sequence[Row]) -> dict[str, str]:
    """Map each code column to the most granular coarser column that it functionally determines."""
    if len(codes) < 2:
        return {}
    columns = {column.name: column for column in codes}
    fields = [Field(name, _infer_data_type(column)) for name, column in columns.items()]
    records = files.typed_records(fields, IS_SEPARATED, keep=[])
    parents: dict[str, str] = {}
    pairs = functional_dependencies(records, list(columns)).collect()
    for pair in sorted(
        pairs, key=lambda pair: (_perplexity(columns[pair.dependent]), pair.dependent)
    ):
        child = columns[pair.determinant]
        parent = columns[pair.dependent]
        # Violations expected by chance: only repeated values can violate a dependency, and a
        # skewed parent yields few violations even if it is unrelated.
        n_expected = (pair.n_rows - pair.n_values) * (
            1 - parent.n_top_value / parent.n_filled
        )
        is_coarser = (_perplexity(parent), parent.name) < (
            _perplexity(child),
            child.name,
        )
        if (
            is_coarser
            and pair.n_rows_off < (1 - _MIN_DEPENDENCY_AGREEMENT) * n_expected
        ):
            parents[child.name] = parent.name
    return parents


def _assign_dimension_names(codes: Sequence[ColumnAdvice]) -> None:
    """Assign codes with the same root to one dimension, named after its most granular column."""
    parents = {code.column_name: code.parent for code in codes}
    names_by_root: dict[str, str] = {}
    for code in sorted(codes, key=lambda code: -code.n_distinct):
        root = code.column_name
        while parents[root]:
            root = parents[root]
        code.dimension = names_by_root.setdefault(root, f"dim_{code.column_name}")
