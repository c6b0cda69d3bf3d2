"""The checks that a database makes with constraints, as jobs over a star kept in files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.errors import IntegrityError
from starmart.functions.sql import all_not_null, literal, literal_array, quoted
from starmart.model import ID, Star
from starmart.operators.frames import aggregate, union_all
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    broadcast_limit,
    sizes_in_memory,
)
from starmart.runtime import materialize


def flag_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_repeated``: whether the row's ``key`` is complete and occurs more than once.

    Only the keys are shuffled to find out, so a healthy wide table is cheap to check.
    """
    counts = rows.filter(all_not_null(*key)).groupBy(*key).count()
    repeats = materialize(
        counts.filter("count > 1").selectExpr(*key, "true AS is_repeated")
    )
    return join_lookups(rows, Lookup(repeats, key)).fillna({"is_repeated": False})


def primary_key_report(table: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """One row that counts null keys, repeated keys, and repeated keys whose rows differ."""
    counts = aggregate(
        table, n_rows="count(*)", n_null_keys=f"count_if(NOT ({all_not_null(*key)}))"
    )
    repeated = flag_duplicate_keys(table, key).filter("is_repeated")
    versions = aggregate(repeated.groupBy(*map(quoted, table.columns)), _n="count(*)")
    repeats = aggregate(
        versions.groupBy(*key),
        n_duplicate_keys="1",
        n_conflicting_keys="IF(count(*) > 1, 1, 0)",
        n_surplus_rows="sum(_n) - 1",
    ).drop(*key)
    parts = counts.unionByName(repeats, allowMissingColumns=True)
    report = aggregate(
        parts, **{name: f"coalesce(sum({name}), 0)" for name in parts.columns}
    )
    return report.selectExpr(
        "*", "n_null_keys = 0 AND n_duplicate_keys = 0 AS is_valid"
    )


def referential_integrity_report(
    star: Star, *, with_fact_ids: bool = True
) -> DataFrame:
    """One row per table that sets its ids against the fact's keys to it.

    ``n_rows`` and ``n_ids`` (distinct, not null) describe the table. ``n_null_keys``, ``n_matched``
    and ``n_orphans`` divide the fact's rows; ``n_used`` and ``n_orphan_ids`` count the distinct
    keys of the last two. Ids and keys meet in one aggregation instead of a join per dimension, so
    a dimension of any size and a key of any frequency cost the same single narrow shuffle.
    """
    model = star.model
    tables = [star.dimensions[dimension.name] for dimension in model.dimensions]
    tables += [star.fact] if with_fact_ids else []
    empty_tables = star.fact.sparkSession.range(
        len(tables), numPartitions=1
    ).selectExpr(
        "CAST(id AS INT) AS table_no",
        f"CAST(NULL AS BIGINT) AS {ID}",
        "0 AS rows",
        "0 AS uses",
    )
    per_id = aggregate(
        _union_ids_and_foreign_keys(star, tables)
        .union(empty_tables)
        .groupBy("table_no", ID),
        rows="sum(rows)",
        uses="sum(uses)",
    )
    member = f"{ID} IS NOT NULL AND rows > 0"
    orphan = f"{ID} IS NOT NULL AND rows = 0"
    return aggregate(
        per_id.groupBy(
            expr(f"{literal_array(model.table_names)}[table_no] AS table_name")
        ),
        n_rows="sum(rows)",
        n_ids=f"count_if({member})",
        n_null_keys=f"sum(IF({ID} IS NULL, uses, 0))",
        n_matched=f"sum(IF({member}, uses, 0))",
        n_used=f"count_if({member} AND uses > 0)",
        n_orphans=f"sum(IF({orphan}, uses, 0))",
        n_orphan_ids=f"count_if({orphan})",
    )


def require_valid_keys(star: Star) -> dict[str, int]:
    """Raise unless ids are unique and not null and no key is an orphan. Returns row counts.

    This runs on every load, so ids are compared as bitmaps of 64. That is just as exact, and
    shrinks the shuffle many times over when ids are consecutive.

    If the star's ``sizes`` show only small dimensions, one scan of the fact gives its ids and keys.
    The keys to a large one can fill as many bitmaps as the ids, so no task is given both.
    """
    model = star.model
    tables = [star.dimensions[dimension.name] for dimension in model.dimensions]
    if star.sizes and max(star.sizes.values()) <= broadcast_limit(
        star.fact.sparkSession
    ):
        ids_and_keys = _union_ids_and_foreign_keys(star, tables, with_fact_ids=True)
    else:
        ids_and_keys = _union_ids_and_foreign_keys(star, [*tables, star.fact])
    bits = ids_and_keys.selectExpr("*", f"shiftleft(1L, int({ID} & 63)) AS bit")
    blocks = aggregate(
        bits.groupBy("table_no", expr(f"shiftright({ID}, 6)")),
        n_rows="sum(rows)",
        present="bit_or(bit * rows)",
        used="bit_or(bit * uses)",
    )
    report = aggregate(
        blocks.groupBy("table_no"),
        n_rows="sum(n_rows)",
        n_surplus="sum(n_rows - coalesce(bit_count(present), 0))",
        n_orphans="sum(bit_count(used & ~present))",
    ).collect()

    counts = dict.fromkeys(model.table_names, 0)
    problems = []
    for table in sorted(report):
        name = model.table_names[table.table_no]
        counts[name] = table.n_rows
        if table.n_surplus:
            problems.append(
                f"{name} has {table.n_surplus} rows with a null or repeated id"
            )
        if table.n_orphans:
            problems.append(f"the fact names {table.n_orphans} ids that {name} lacks")
    if problems:
        raise IntegrityError("; ".join(problems))
    return counts


def with_failed_dimensions(star: Star) -> DataFrame:
    """The fact with ``failed_dimensions``: those in which the row's key names no member."""
    sizes = star.sizes or sizes_in_memory(star.dimensions)
    lookups, failures = [], {}
    for dimension in star.model.dimensions:
        key = dimension.key
        found = f"_in_{dimension.name}"
        ids = star.dimensions[dimension.name].selectExpr(
            f"{ID} AS {key}", f"true AS {found}"
        )
        lookups.append(Lookup(ids.distinct(), [key], max_bytes=sizes[dimension.name]))
        failures[dimension.name] = f"{key} IS NOT NULL AND {found} IS NULL"
    return join_lookups(star.fact, *lookups).selectExpr(
        *star.fact.columns, f"{_matching_names_sql(failures)} AS failed_dimensions"
    )


def find_orphan_rows(star: Star) -> DataFrame:
    """The fact rows with a key that names no member, and their ``failed_dimensions``."""
    return with_failed_dimensions(star).filter("size(failed_dimensions) > 0")


def find_unused_members(members: DataFrame, fact: DataFrame) -> DataFrame:
    """The ``members`` whose ``id`` is nowhere in the fact column ``id_`` + their ``dimension``."""
    keys = [name for name in fact.columns if name.startswith("id_")]
    names = literal_array(key.removeprefix("id_") for key in keys)
    used = (
        fact.selectExpr(f"posexplode(array({', '.join(keys)})) AS (key_no, {ID})")
        .distinct()
        .selectExpr(f"{names}[key_no] AS dimension", ID)
    )
    return members.join(used, ["dimension", ID], "left_anti")


def find_grain_violations(
    records: DataFrame, grain: Sequence[str], record_id: str, content: Sequence[str]
) -> DataFrame:
    """The values of ``grain`` with several rows: ``n_rows``, ``n_records`` and ``n_versions``.

    Rows with one ``record_id`` are copies, and a version is a combination of the ``content``
    columns. Each step groups by fewer columns, so no step needs a whole group in one place.
    """
    version = list(dict.fromkeys([*grain, *content]))
    repeated = flag_duplicate_keys(records, grain).filter("is_repeated")
    per_record = aggregate(repeated.groupBy(*version, record_id), n_rows="count(*)")
    per_version = aggregate(
        per_record.groupBy(*version), n_rows="sum(n_rows)", n_records="count(*)"
    )
    return aggregate(
        per_version.groupBy(*grain),
        n_rows="sum(n_rows)",
        n_records="sum(n_records)",
        n_versions="count(*)",
    )


def find_rule_violations(
    records: DataFrame, rules: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Distinct ``keep`` columns with the ``rule_name`` of each SQL condition that is true there."""
    suspects = records.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return suspects.selectExpr(
        *keep, f"explode({_matching_names_sql(rules)}) AS rule_name"
    ).distinct()


def find_hierarchy_conflicts(
    records: DataFrame, child: str, parents: Sequence[str], **details: str
) -> DataFrame:
    """Each ``child`` filed under several combinations of ``parents``, one row per combination.

    ``details`` are further aggregates after ``n_rows``. ``is_main`` marks the combination with
    most rows, the lowest one in a tie.
    """
    complete = records.filter(all_not_null(child, *parents))
    filings = aggregate(complete.groupBy(child, *parents), n_rows="count(*)", **details)
    rank = f"struct(-n_rows AS fewest, {', '.join(parents)})"
    conflicts = aggregate(filings.groupBy(child), _n="count(*)", _main=f"min({rank})")
    return filings.join(conflicts.filter("_n > 1"), child).selectExpr(
        *filings.columns, f"{rank} = _main AS is_main"
    )


def _union_ids_and_foreign_keys(
    star: Star, tables: Sequence[DataFrame], *, with_fact_ids: bool = False
) -> DataFrame:
    """One narrow row for each of the tables' ``rows``, and for each of the fact's ``uses``.

    ``with_fact_ids`` takes the fact's own rows from the scan of its keys, as the last table.
    """
    keys = star.model.keys
    columns = ", ".join([*keys, ID] if with_fact_ids else keys)
    of_fact = star.fact.selectExpr(
        f"posexplode(array({columns})) AS (table_no, {ID})"
    ).selectExpr(
        "*",
        f"INT(table_no = {len(keys)}) AS rows",
        f"INT(table_no < {len(keys)}) AS uses",
    )
    ids = (
        table.selectExpr(f"{index} AS table_no", ID, "1 AS rows", "0 AS uses")
        for index, table in enumerate(tables)
    )
    return union_all([of_fact, *ids])


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    """SQL for the array of the names whose condition is true."""
    parts = (
        f"IF({when}, array({literal(name)}), array())"
        for name, when in conditions.items()
    )
    return f"concat({', '.join(parts)})"
