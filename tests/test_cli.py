import json
import uuid

import pytest

from starmart import Database, Warehouse
from starmart.cli import main
from tests import brute_force
from tests.support import backdate, row_multiset, get_file_mtimes, query_duckdb


@pytest.fixture
def starmart(spark, capsys):
    def run_cli(*args, status=0):
        assert main(["--spark-log", "OFF", *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def archives(data_root, tmp_path):
    """Return a folder of zip archives and their total record count."""
    n_records = 0
    for row in query_duckdb(
        data_root / "sf0.001", "SELECT * FROM year_archives"
    ).to_pylist():
        (file := tmp_path / "zips" / row["path"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_bytes(row["content"])
        content = brute_force.extract_schools_member(row["content"])[2]
        n_records += len(brute_force.records(content or b"", "|"))
    return tmp_path / "zips", n_records


@pytest.fixture
def shop(tmp_path):
    """Return a folder with a small sales CSV and the CLI arguments for its custom model."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sales_2021.CSV").write_text("Shop,Price\nA,1.5\nB,2\nA,oops\n")
    model_config = {
        "dimensions": {
            "dim_shop": {"fields": [{"field": "Shop", "type": "string", "as": "name"}]}
        },
        "fact_columns": [{"field": "Price", "type": "double"}],
    }
    (tmp_path / "model.json").write_text(json.dumps(model_config))
    return tmp_path / "in", ("--model", tmp_path / "model.json")


def test_end_to_end_from_archives_to_dashboard(spark, starmart, archives, tmp_path):
    archive_dir, n_records = archives
    assert "unreadable" in starmart("extract", archive_dir, tmp_path / "files")
    assert "NU_ANO_CENSO" in starmart("columns", tmp_path / "files", "--show", 1000)
    assert f"n_rows={n_records}," in starmart(
        "load", tmp_path / "files", tmp_path / "star"
    )
    assert "dim_in_internet" in starmart("check", tmp_path / "star")
    starmart("dashboard", tmp_path / "star", "--output", tmp_path / "cards")
    cards_df = spark.read.parquet(str(tmp_path / "cards"))
    assert cards_df.filter("card = 'total_schools'").first().figure == n_records


def test_ingest_skips_already_loaded_years(starmart, archives, tmp_path):
    assert "loaded: 2016" in starmart(
        "ingest", archives[0], tmp_path / "t", "--year", 2016
    )
    assert "loaded: none" in starmart(
        "ingest", archives[0], tmp_path / "t", "--year", 2016
    )


def test_incremental_load_with_model_file(starmart, shop, tmp_path):
    folder, model_args = shop
    load_args = (
        "load",
        folder,
        tmp_path / "star",
        *model_args,
        "--separator",
        ",",
        "--append",
    )
    assert "n_rows=3, n_columns=2, n_rejected_files=0, n_failed_values=1" in starmart(
        *load_args
    )
    (folder / "more.csv").write_text("price,shop\n4,C\n")
    assert "n_files=1, n_rows=1," in starmart(*load_args)
    assert "n_files=0, n_rows=0," in starmart(*load_args)
    assert (
        "dim_shop"
        in json.loads(starmart("suggest", folder, "--separator", ","))["dimensions"]
    )


def test_load_writes_to_database(spark, starmart, shop):
    folder, model_args = shop
    url = Database.embedded(spark, f"cli_{uuid.uuid4().hex}").url
    load_args = ("load", folder, url, *model_args, "--separator", ",")
    assert "n_rows=3" in starmart(*load_args)
    assert "needs --load-id" in starmart(*load_args, "--append", status=1)
    starmart(*load_args, "--append", "--load-id", "again")
    assert "|fact      |6     |6" in starmart("check", url, *model_args)
    (folder / "more.csv").write_text("price,shop\n4,C\n")
    assert "other files" in starmart(
        *load_args, "--append", "--load-id", "again", status=1
    )


def test_watch_ingests_each_file_once_including_backdated_files(
    spark, starmart, shop, tmp_path
):
    folder, model_args = shop
    for _ in range(2):
        starmart("watch", folder, tmp_path / "t", *model_args, "--separator", ",")
    records_df = Warehouse(spark, tmp_path / "t").table("landed_records")
    assert records_df.filter("census_year = 2021").count() == 3

    (late_file := folder / "sales_2019.csv").write_text("Shop,Price\nC,4\n")
    backdate(late_file, days=400)
    starmart("watch", folder, tmp_path / "t", *model_args, "--separator", ",")
    records_df = Warehouse(spark, tmp_path / "t").table("landed_records")
    assert row_multiset(records_df.select("census_year")) == {(2021,): 3, (2019,): 1}


def test_stage_writes_typed_parquet_and_does_not_overwrite(
    spark, starmart, shop, tmp_path
):
    (shop[0] / "more.csv").write_text("SHOP,units\nC, 07\n")
    stage_args = ("stage", shop[0], tmp_path / "typed", "--separator", ",")
    assert "|units      |int " in starmart(*stage_args)
    staged_df = spark.read.parquet(str(tmp_path / "typed"))
    assert staged_df.dtypes == [
        ("price", "string"),
        ("shop", "string"),
        ("units", "int"),
    ]
    assert row_multiset(staged_df) == row_multiset(
        [("1.5", "A", None), ("2", "B", None), ("oops", "A", None), (None, "C", 7)]
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert "exists already" in starmart(*stage_args, status=1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_preview_prints_ddl_without_writing(starmart, shop, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    output = starmart("preview", shop[0], *shop[1], "--separator", ",")
    assert output.startswith(
        'CREATE TABLE dim_shop ("name" TEXT, "id" BIGINT NOT NULL);'
    )
    assert "|dim_shop  |2     |" in output and "|fact      |3     |" in output
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_combine_shares_dimensions_across_fact_tables(spark, starmart, tmp_path):
    fact_args = []
    for name, kind in [("sales", 1), ("returns", 2)]:
        spark.sql(f"SELECT {kind} AS kind").write.parquet(str(tmp_path / name))
        model_path = tmp_path / f"{name}.json"
        model_path.write_text(json.dumps({"code_fields": ["kind"], "fact_name": name}))
        fact_args += ["--fact", tmp_path / name, model_path]
    assert "sales, returns" in starmart("combine", tmp_path / "t", *fact_args)
    assert row_multiset(
        Warehouse(spark, tmp_path / "t").table("dim_kind")
    ) == row_multiset([(1, 0), (2, 1)])


def test_jobs_are_listed_and_run_by_name(starmart, census_dir, tmp_path):
    assert "top_municipalities " in starmart("jobs")
    assert "latest_year" in starmart("run", "latest_census_year", census_dir)
    starmart("run", "dashboard_refresh", census_dir, "--target", tmp_path / "t")
    assert (tmp_path / "t" / "dashboard_cards").is_dir()
    assert "no job nothing" in starmart("run", "nothing", census_dir, status=1)
    assert "no table stored_fact" in starmart(
        "run", "latest_census_year", tmp_path, status=1
    )
