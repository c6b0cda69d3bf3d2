"""Census tables with injected data quality issues: nulls, extreme values, duplicates and hot keys."""

import io
import random
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.census.tables import SCHEMAS

TABLES = [*SCHEMAS, "lineitem"]

EDGE_CASE_INTEGERS = [None, None, None, 0, -1, 9, 70_000, 2**31 - 1, -(2**31)]
# Synthetic test strings, deliberately malformed.
EDGE_CASE_STRINGS = [
    None,
    "",
    " \t",
    "+007",
    "-0",
    "\x0b5\x0c",
    "5\n",
    "\x015",
    "\x7f",
    "5\x85",
    "\xa05",
    "\uff15",
    "+",
    "1 2",
    "4.",
    "1e3",
    "2147483648",
    "0" * 30 + "1",
    "9" * 30,
]


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_empty_tables(source: Path, target: Path) -> str:
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), target / f"{name}.parquet")
    return str(target)


def write_edge_case_tables(source: Path, target: Path) -> str:
    """Write a corrupted copy of each table as three Parquet files, so multiple tasks read it."""
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rng = random.Random(name)
        rows = _TABLE_GENERATORS.get(name, _inject_nulls)(
            table.to_pylist(), table.schema, rng
        )
        rng.shuffle(rows)
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"{part}.parquet")
    return str(target)


def _inject_values(rows, column, values, rng, share=0.04):
    for row in rng.sample(rows, int(share * len(rows)) + 1):
        row[column] = rng.choice(values)


def _inject_nulls(rows, schema, rng):
    for column in schema.names[1:]:
        if column != "field_name":
            _inject_values(rows, column, [None], rng)
    return rows


def _corrupt_dimension(rows, schema, rng):
    duplicate_members = [
        {**row, "id": 10**12 + index} for index, row in enumerate(rows[::5])
    ]
    return _inject_nulls(rows + duplicate_members, schema, rng)


def _reports(rows, schema, rng):
    # Rows sharing a record_id must stay identical, so deduplicate, corrupt, then add duplicates.
    rows = list({row["record_id"]: row for row in rows}.values())
    for column in schema.names[2:]:
        if column == "nu_ano_censo":
            _inject_values(rows, column, [None, 1999], rng)
        elif schema.field(column).type == pa.int32():
            _inject_values(rows, column, EDGE_CASE_INTEGERS, rng)
        elif schema.field(column).type == pa.string():
            _inject_values(
                rows,
                column,
                [None, "", " ", "São", "São ", "\U0001f3eb", "\uff21"],
                rng,
            )
        else:
            _inject_values(rows, column, [None, -5, 2**63 - 1], rng)
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2020, 1, 1, tzinfo=UTC),
    ]
    _inject_values(rows, "reported_at", timestamps, rng, share=0.2)
    _inject_values(rows, "co_entidade", [42], rng, share=0.2)
    return rows + rng.sample(rows, 50) + [rows[0]] * (len(rows) // 2)


def _corrupt_fact(rows, schema, rng):
    for column in schema.names:
        _inject_values(
            rows,
            column,
            EDGE_CASE_INTEGERS if column != "nu_ano_censo" else [None, -1],
            rng,
        )
    return rows + rng.sample(rows, 50) + [rows[0]] * (len(rows) // 2)


def _corrupt_text_table(rows, schema, rng):
    for column in schema.names[1:]:
        _inject_values(rows, column, EDGE_CASE_STRINGS, rng)
    return rows


def _corrupt_file_contents(rows, separator):
    """Return the contents of synthetic, deliberately malformed CSV files."""
    sample = max(
        (row["content"] for row in rows), key=lambda content: content.count(separator)
    )
    header, first_line, *_ = sample.splitlines()
    contents = [
        b"\n  \r\n"
        + header
        + b"\r\n\r\n"
        + first_line
        + b"\r\n   \n"
        + header
        + b"\n"
        + first_line
        + b"\r",
        header + b"\n" + first_line + b"|surplus|\n" + first_line[:25] + b"\n\t\n",
        b'CO_UF|co_uf||A.b `c`| IN_INTERNET|NO_ENTIDADE|\xc7\n1|2|3|4|5|"a|b"|6\n|||||x "y"|\n',
        b"  \n ",
        b"UNKNOWN|OTHER\n1|2\n",
    ]
    return [content.replace(b"|", separator) for content in contents]


def _files(separator):
    def add_corrupt_files(rows, schema, rng):
        contents = _corrupt_file_contents(rows, separator)
        corrupt_files = [
            {"path": f"odd/{n}.csv", "content": content}
            for n, content in enumerate(contents)
        ]
        return rows + [
            {**rows[0], "census_year": 2030, **file} for file in corrupt_files
        ]

    return add_corrupt_files


def _corrupt_archives(rows, schema, rng):
    # Synthetic test archives, deliberately corrupted.
    csv_bytes = b"\nco_uf|NU_ANO_CENSO|IN_INTERNET|path\n11|2030|1|x\n12\n"
    stored_zip = make_zip({"escolas.csv": csv_bytes}, zipfile.ZIP_STORED)
    contents = [
        stored_zip,
        stored_zip.replace(b"2030", b"2031"),
        stored_zip[:-5],
        make_zip({}),
        b"",
    ]
    contents.append(make_zip({"a/ESCOLAS.CSV": b"", "ESCOLAS.CSV": csv_bytes}))
    archives = [
        {"path": f"../odd/{n}.zip", "content": content}
        for n, content in enumerate(contents)
    ]
    return rows + [{**rows[0], "census_year": 2030, **archive} for archive in archives]


_TABLE_GENERATORS = {
    "school_infra": _reports,
    "school_enrolment": _reports,
    "infra_text": _corrupt_text_table,
    "infra_files": _files(b"|"),
    "enrolment_files": _files(b";"),
    "year_archives": _corrupt_archives,
    "stored_fact": _corrupt_fact,
    "stored_dim_local": _corrupt_dimension,
    "stored_dim_codes": _corrupt_dimension,
}
