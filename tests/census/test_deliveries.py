"""Test archive ingestion and type inference jobs against a pure-Python reference parser."""

import hashlib
import shutil
from collections import Counter
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart import SourceError
from starmart.census.landing import files
from starmart.census.loads import corrections, stars
from starmart.census.models import DEPENDENCY_LABELS, INFRASTRUCTURE, LOCATION
from starmart.census.tables import read
from tests import brute_force
from tests.brute_force import integer
from tests.support import row_multiset, query_duckdb, write_table


@pytest.fixture
def members(data_dir):
    """Return the path, year, status, member name, member bytes and listing of each archive."""
    rows = query_duckdb(data_dir, "SELECT * FROM year_archives").to_pylist()
    return [
        (r["path"], r["census_year"], *brute_force.extract_schools_member(r["content"]))
        for r in rows
    ]


@pytest.fixture
def records(members):
    return [
        (path, year, name, record)
        for path, year, _, name, content, _ in members
        for record in brute_force.records(content or b"", "|")
    ]


def test_end_to_end_pipeline_counts_every_record(spark, data_dir, records):
    school_counts = Counter()
    internet_counts = Counter()
    for *_, record in records:
        parsed = {
            field.name: integer(record.get(field.name))
            for field in INFRASTRUCTURE.fields
        }
        has_location = all(parsed[name] is not None for name in LOCATION.columns)
        region = parsed["co_regiao"] if has_location else None
        group_key = (
            parsed["nu_ano_censo"],
            region,
            DEPENDENCY_LABELS.get(parsed["tp_dependencia"]),
        )
        school_counts[group_key] += 1
        internet_counts[group_key] += parsed["in_internet"] == 1
    assert row_multiset(stars.archives_to_dashboard(spark, data_dir)) == row_multiset(
        (*group_key, n, internet_counts[group_key])
        for group_key, n in school_counts.items()
    )


def test_type_inference_is_lossless(spark, odd_dir):
    typed_df = files.csv_scan(spark, odd_dir).drop("census_year")

    def parse_value(text, dtype):
        if dtype == "string":
            return text
        return Decimal(text) if text and text.strip() else None

    def float_to_decimal(value):
        return Decimal(repr(value)) if isinstance(value, float) else value

    assert row_multiset(
        map(float_to_decimal, row) for row in typed_df.collect()
    ) == row_multiset(
        (
            file["path"],
            *(
                parse_value(record.get(name), dtype)
                for name, dtype in typed_df.dtypes[1:]
            ),
        )
        for file in query_duckdb(odd_dir, "SELECT * FROM infra_files").to_pylist()
        for record in brute_force.records(file["content"], "|")
        if len(record) > 1
    )
    assert dict(typed_df.dtypes)["unknown"] == "int"


def test_large_numbers_keep_full_precision(spark, tmp_path):
    content = (
        b"A|B|C\n99999999999999999991|9007199254740993|1.5\n99999999999999999992|1.5|2"
    )
    write_table(
        tmp_path, "infra_files", "path census_year content", [("a.csv", 2021, content)]
    )
    assert row_multiset(
        files.csv_scan(spark, tmp_path).drop("path", "census_year")
    ) == row_multiset(
        [
            (99999999999999999991, 9007199254740993, 1.5),
            (99999999999999999992, Decimal("1.5"), 2.0),
        ]
    )


def test_typed_stage_infers_narrowest_type_across_all_files(spark, tmp_path):
    landed_files = [
        ("a.csv", 2020, b"A;B;C;D;PATH\n1;1;-0.0;1234567890.123456; x\n01; ;0;2;\n"),
        ("b.csv", 2021, b"b;c;e\n3000000000;.5;\n"),
        ("c.CSV", 2021, b"A;B\nx;x\n"),
    ]
    write_table(tmp_path, "enrolment_files", "path census_year content", landed_files)
    assert row_multiset(files.typed_folder_stage(spark, tmp_path)) == row_multiset(
        [
            ("a", "int", 3, 2, 1, 2.0, None),
            ("b", "bigint", 3, 2, 2, 3000000001.0, None),
            ("c", "double", 3, 3, 2, 0.5, None),
            ("d", "string", 3, 2, 2, None, 18),
            ("e", "string", 3, 0, 0, None, 0),
            ("path", "string", 3, 1, 1, None, 2),
        ]
    )


def test_staging_preserves_column_names_that_collide_with_metadata_columns(
    spark, tmp_path
):
    content = b"PATH;CENSUS_YEAR;PATH_\nx;1;\ny;;"
    write_table(
        tmp_path,
        "enrolment_files",
        "path census_year content",
        [("a.csv", 2021, content)],
    )
    assert row_multiset(files.parquet_stage(spark, tmp_path)) == row_multiset(
        [("path", 2, 2), ("census_year", 2, 1), ("path_", 2, 0)]
    )


def test_reads_row_group_over_2_gib_with_default_config(spark, tmp_path):
    content = pa.array([b"A|B\n" + b" " * (1 << 20)] * 100)
    table = pa.table(
        {
            "path": list(map(str, range(2200))),
            "content": pa.chunked_array([content] * 22),
        }
    )
    write_options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": False,
    }
    pq.write_table(
        table, tmp_path / "infra_files.parquet", write_batch_size=4, **write_options
    )
    headers_df = files.csv_header_inventory(spark, tmp_path)
    assert row_multiset(headers_df.groupBy("column_name").count()) == row_multiset(
        [("A", 2200), ("B", 2200)]
    )
    assert (
        headers_df.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize")
        == "4096"
    )


def test_append_is_idempotent_across_equivalent_source_paths(
    spark, data_root, tmp_path
):
    (source_dir := tmp_path / "tables").mkdir()
    (tmp_path / "link").symlink_to(source_dir)
    for name in ["school_infra", "stored_fact", "stored_dim_local", "stored_dim_codes"]:
        shutil.copyfile(
            data_root / "sf0.001" / f"{name}.parquet", source_dir / f"{name}.parquet"
        )
    append = partial(stars.publish_star_append, spark, target=tmp_path / "star")
    equivalent_paths = [
        source_dir,
        f"{source_dir}/",
        f"file://{source_dir}/../tables",
        tmp_path / "link",
    ]
    assert len({append(path).count() for path in equivalent_paths}) == 1

    write_table(source_dir, "school_infra", "record_id", [(1,)])
    with pytest.raises(SourceError, match="other files"):
        append(source_dir)


def test_corrections_overwrite_year_partition_and_upsert_reports(
    spark, census_dir, warehouse
):
    reports_df = read(spark, census_dir, "school_infra").filter("nu_ano_censo >= 2020")
    locations_df = read(spark, census_dir, "stored_dim_local")
    federal_df = reports_df.filter("nu_ano_censo = 2021 AND tp_dependencia = 1")
    n_unchanged = reports_df.filter("nu_ano_censo = 2020").count()
    for _ in range(2):
        corrections.write_location_fact(reports_df, locations_df, warehouse)
        years_df = corrections.overwrite_year_partition(
            federal_df, 2021, locations_df, warehouse
        )
        assert row_multiset(
            years_df.select("nu_ano_censo", "n_rows", "was_replaced")
        ) == row_multiset(
            [(2020, n_unchanged, False), (2021, federal_df.count(), True)]
        )
    merged_df = corrections.upsert_reports(
        {"some": federal_df, "all": reports_df}, warehouse
    )
    grain = ["co_entidade", "nu_ano_censo"]
    assert row_multiset(merged_df.select(*grain)) == row_multiset(
        reports_df.select(*grain).dropna().distinct()
    )
