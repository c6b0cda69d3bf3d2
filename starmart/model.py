"""Star schema definitions that map source fields to dimensions and fact columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from starmart.errors import ModelError

ID = "id"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Spark's scalar type names and their aliases.
_NON_INTEGER_TYPES = (
    "float",
    "double",
    "string",
    "boolean",
    "date",
    "timestamp",
    "timestamp_ntz",
)
_TYPE_ALIASES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "real": "float",
    "decimal": "decimal(10,0)",
}
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")


def is_valid_identifier(name: str) -> bool:
    """Return whether ``name`` is valid as a directory name and an unquoted SQL identifier."""
    return re.fullmatch(r"[a-z][a-z0-9_]*", name) is not None


def canonical_type(name: str) -> str:
    """Return Spark's canonical name for the scalar type ``name``."""
    normalized = name.lower().replace(" ", "")
    normalized = _TYPE_ALIASES.get(normalized, normalized)
    if normalized in INTEGER_TYPES + _NON_INTEGER_TYPES:
        return normalized
    if decimal_match := _DECIMAL_PATTERN.fullmatch(normalized):
        precision, scale = map(int, decimal_match.groups())
        if 1 <= precision <= 38 and scale <= precision:
            return f"decimal({precision},{scale})"
    raise ModelError(f"unknown type {name!r}")


@dataclass(frozen=True)
class Field:
    """A typed column, read from the ``source`` column, which defaults to ``name``.

    Names are lowercased and match source columns case-insensitively.
    """

    name: str
    type: str = "int"
    source: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "source", (self.source or self.name).lower())
        object.__setattr__(self, "name", self.name.lower())
        object.__setattr__(self, "type", canonical_type(self.type))

    @classmethod
    def from_config(cls, config: str | Mapping[str, str]) -> Field:
        """Parse ``{"field": ..., "type": ..., "as": ...}``; a plain string is an integer field."""
        if isinstance(config, str):
            return cls(config)
        _validate_config_keys(config, required=("field",), optional=("type", "as"))
        return cls(
            config.get("as", config["field"]),
            config.get("type", "int"),
            config["field"],
        )

    def to_config(self) -> dict[str, str]:
        alias = {"as": self.name} if self.name != self.source else {}
        return {"field": self.source, "type": self.type, **alias}


def make_fields(type_name: str, names: Iterable[str]) -> tuple[Field, ...]:
    """Create one field of the given type for each name."""
    return tuple(Field(name, type_name) for name in names)


def to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a DDL schema string for Spark's readers."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per distinct combination of ``fields``, its natural key."""

    name: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.lower())
        object.__setattr__(self, "fields", tuple(self.fields))
        if not self.fields:
            raise ModelError(f"dimension {self.name} has no fields")
        _validate_names("table", [self.name])
        _validate_names(f"column of {self.name}", [*self.columns, ID])

    @classmethod
    def of_code(cls, field_name: str) -> Dimension:
        """Create the dimension ``dim_<field>`` for a single integer code column."""
        return cls(f"dim_{field_name}", (Field(field_name),))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        """The fact table's foreign key column for this dimension."""
        return f"id_{self.name}"


@dataclass(frozen=True)
class StarModel:
    """A star schema's dimensions, fact columns and optional fact table partition column."""

    dimensions: tuple[Dimension, ...]
    fact_columns: tuple[Field, ...]
    partition_by: str | None = None
    fact_name: str = "fact"

    def __post_init__(self) -> None:
        object.__setattr__(self, "dimensions", tuple(self.dimensions))
        object.__setattr__(self, "fact_columns", tuple(self.fact_columns))
        object.__setattr__(
            self, "partition_by", self.partition_by and self.partition_by.lower()
        )
        object.__setattr__(self, "fact_name", self.fact_name.lower())
        if not self.dimensions:
            raise ModelError("a star needs at least one dimension")
        _validate_names("table", self.table_names)
        _validate_names(
            "column", [ID, *(field.name for field in self.fields), *self.keys]
        )
        partitionable_columns = [
            f.name for f in self.fact_columns if f.type in (*INTEGER_TYPES, "date")
        ]
        if self.partition_by and self.partition_by not in partitionable_columns:
            raise ModelError(
                f"{self.partition_by} is no integer or date fact column to divide by"
            )

    @property
    def fields(self) -> tuple[Field, ...]:
        """All distinct fields: the fact columns, then the fields of each dimension."""
        attributes = (
            field for dimension in self.dimensions for field in dimension.fields
        )
        return tuple(dict.fromkeys((*self.fact_columns, *attributes)))

    @property
    def keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def fact_layout(self) -> list[str]:
        """The fact table's columns after ``id``: fact columns, then foreign keys in model order."""
        return [*(field.name for field in self.fact_columns), *self.keys]

    @property
    def table_names(self) -> list[str]:
        return [*(dimension.name for dimension in self.dimensions), self.fact_name]

    @property
    def conformed(self) -> StarModel:
        """This model without source mappings, for records that already use its field names."""

        def drop_source_mappings(fields: Iterable[Field]) -> tuple[Field, ...]:
            return tuple(Field(field.name, field.type) for field in fields)

        dimensions = tuple(
            Dimension(dim.name, drop_source_mappings(dim.fields))
            for dim in self.dimensions
        )
        return replace(
            self,
            dimensions=dimensions,
            fact_columns=drop_source_mappings(self.fact_columns),
        )

    def dimension(self, name: str) -> Dimension:
        for dimension in self.dimensions:
            if dimension.name == name:
                return dimension
        raise ModelError(f"the model has no dimension {name}")

    def owner(self, attribute: str) -> Dimension | None:
        """Return the first dimension containing ``attribute``, or None if it is a fact column."""
        if any(field.name == attribute for field in self.fact_columns):
            return None
        for dimension in self.dimensions:
            if attribute in dimension.columns:
                return dimension
        raise ModelError(f"the model has no field {attribute}")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> StarModel:
        """Build a model from plain dictionaries and lists, such as parsed JSON.

        ``dimensions`` maps a table name to ``{"fields": [...]}``. ``code_fields`` lists integer
        columns that each become a dimension of their own. ``fact_columns`` lists fields.
        """
        _validate_config_keys(
            config,
            optional=(
                "dimensions",
                "code_fields",
                "fact_columns",
                "partition_by",
                "fact_name",
            ),
        )
        dimensions = []
        for name, dim_config in config.get("dimensions", {}).items():
            _validate_config_keys(dim_config, required=("fields",))
            dimensions.append(
                Dimension(name, tuple(map(Field.from_config, dim_config["fields"])))
            )
        return cls(
            dimensions=(
                *dimensions,
                *map(Dimension.of_code, config.get("code_fields", ())),
            ),
            fact_columns=tuple(map(Field.from_config, config.get("fact_columns", ()))),
            partition_by=config.get("partition_by"),
            fact_name=config.get("fact_name", "fact"),
        )

    def to_config(self) -> dict[str, Any]:
        return {
            "dimensions": {
                dimension.name: {
                    "fields": [field.to_config() for field in dimension.fields]
                }
                for dimension in self.dimensions
            },
            "fact_columns": [field.to_config() for field in self.fact_columns],
            "partition_by": self.partition_by,
            "fact_name": self.fact_name,
        }


@dataclass(frozen=True)
class Star:
    """A model with its tables. Each dimension table contains its fields, followed by ``id``.

    ``sizes`` gives each dimension's in-memory size in bytes, if measured at write time.
    """

    model: StarModel
    dimensions: Mapping[str, DataFrame]
    fact: DataFrame
    sizes: Mapping[str, int] | None = None


def _validate_names(kind: str, names: list[str]) -> None:
    for position, name in enumerate(names):
        if not is_valid_identifier(name):
            raise ModelError(
                f"{name!r} cannot name a {kind}: use letters, digits and '_'"
            )
        if name in names[:position]:
            raise ModelError(f"{name!r} names more than one {kind}: rename one of them")


def _validate_config_keys(
    config: Mapping[str, Any],
    required: tuple[str, ...] = (),
    optional: tuple[str, ...] = (),
) -> None:
    if not isinstance(config, Mapping):
        raise ModelError(f"expected a mapping, not {config!r}")
    if missing := [name for name in required if name not in config]:
        raise ModelError(f"{dict(config)} lacks {', '.join(missing)}")
    if unknown := [name for name in config if name not in required + optional]:
        raise ModelError(f"unknown model setting {', '.join(unknown)}")
