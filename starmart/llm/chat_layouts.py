"""Normalize chat records with different layouts into a canonical list of turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It ignores
values and field order, so even a large dataset has few distinct fingerprints. Each one is matched
once against the declared ``Layout`` mappings, and records are converted using the matched layout.
To support a new layout, declare another ``Layout``; no parsing code is needed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starmart.llm.support.batches import map_texts
from starmart.llm.support.tables import checkpoint_and_resize
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """Maps the field at ``path`` to a single turn with a fixed ``role``.

    If the field at ``supplement`` is non-empty, it is appended after a blank line. An ``optional``
    turn is omitted when its field is missing or null.
    """

    role: str
    path: str
    supplement: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        main_text = _extract_text(record, self.path)
        extra = (
            [nullif(_extract_text(record, self.supplement), lit(""))]
            if self.supplement
            else []
        )
        turn = struct(lit(self.role), concat_ws("\n\n", main_text, *extra))
        n_turns = main_text.isNotNull().cast("int") if self.optional else 1
        return array_repeat(turn, n_turns).cast(TURNS_SCHEMA)


@dataclass(frozen=True)
class MessageList:
    """Maps each element of the array at ``path`` to a turn, renaming roles according to ``aliases``."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            alias_cases = [
                when(role == alias, name) for alias, name in self.aliases.items()
            ]
            text = coalesce(_extract_text(message, self.text), lit(""))
            return struct(coalesce(*alias_cases, role, lit("")), text)

        messages = try_variant_get(record, f"$.{self.path}", "array<variant>")
        return transform(messages, to_turn).cast(TURNS_SCHEMA)


@dataclass(frozen=True)
class Layout:
    """Matches records with the required paths of all ``parts`` and concatenates their turns in order."""

    name: str
    parts: Sequence[Turn | MessageList]

    def fits(self, paths: Column) -> Column:
        required = [path for part in self.parts for path in part.required_paths]
        return size(array_except(lit(required).cast("array<string>"), paths)) == 0

    def turns(self, record: Column) -> Column:
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Field mappings for common public chat and instruction formats. The first matching layout is used.
LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, MessageList("messages", "role", "content")]),
    Layout(
        "speakers",
        [_SYSTEM_TURN, MessageList("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout("parts", [MessageList("contents", "role", "parts", {"model": "assistant"})]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_with_context",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for each JSON ``record``.

    Null roles and texts become empty strings, and text given as a list of parts is concatenated.
    Records that are null, are invalid JSON or match no layout are kept with null turns; use
    ``build_layout_report`` to inspect their structure. Duplicate rows are preserved.
    """
    fingerprinted_df = checkpoint_and_resize(fingerprint_records(records_df))
    layout_df = checkpoint_and_resize(
        build_layout_report(fingerprinted_df, layouts).select("fingerprint", "layout")
    )
    parsed_df = join_lookups(
        fingerprinted_df.drop("paths"), Lookup(layout_df, ["fingerprint"])
    )
    parsed_df = parsed_df.withColumn("record", try_parse_json("record"))
    cases = [
        when(col("layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    ]
    turns = coalesce(*cases, lit(None).cast(TURNS_SCHEMA))
    return parsed_df.select("conv_id", "fingerprint", "layout", turns.alias("turns"))


def fingerprint_records(records_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``record``, its sorted field ``paths`` and their ``fingerprint`` hash."""

    def extract_paths(column: pa.Array) -> dict[str, object]:
        return {
            "record": column,
            "paths": [extract_field_paths(record) for record in column.to_pylist()],
        }

    texts_df = records_df.selectExpr("conv_id", "record AS text")
    paths_df = map_texts(texts_df, extract_paths, "record string, paths array<string>")
    return paths_df.withColumn("fingerprint", xxhash64("paths"))


def build_layout_report(
    fingerprinted_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per ``fingerprint`` with its ``paths``, ``n_records`` and ``layout``, if any."""
    summary_df = aggregate(
        fingerprinted_df.groupBy("fingerprint"),
        paths="any_value(paths)",
        n_records="count(*)",
    )
    cases = [when(layout.fits(col("paths")), layout.name) for layout in layouts]
    return summary_df.withColumn("layout", coalesce(*cases, lit(None).cast("string")))


def extract_field_paths(record: str | None) -> list[str]:
    """Return the sorted paths of all fields, including nested ones, with ``[]`` for array elements."""
    try:
        stack = [("", json.loads(record or "null"))]
    except (ValueError, RecursionError):
        return []
    paths = set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
        elif isinstance(value, dict):
            fields = {
                f"{path}.{name}" if path else name: child
                for name, child in value.items()
            }
            paths.update(fields)
            stack.extend(fields.items())
    # JSON can encode unpaired surrogates, which are not valid in a UTF-8 string column.
    return sorted(path.encode(errors="replace").decode() for path in paths)


def _extract_text(value: Column, path: str) -> Column:
    def extract_part_text(part: Column) -> Column:
        is_string = schema_of_variant(part) == "STRING"
        plain, nested = (
            try_variant_get(part, json_path, "string") for json_path in ("$", "$.text")
        )
        return when(is_string, plain).otherwise(nested)

    parts = transform(
        try_variant_get(value, f"$.{path}", "array<variant>"), extract_part_text
    )
    return coalesce(
        array_join(parts, ""), try_variant_get(value, f"$.{path}", "string")
    )
