import csv
import io
import random

import pytest
from starmart.functions.text import split_fields
from starmart.sources.landing import list_folder
from tests.support import make_df


def test_split_fields_unquotes_only_fields_containing_separator(spark):
    cases = {
        "a||c|": ["a", "", "c", ""],
        '"a|b"|"c||d"|e': ["a|b", "c||d", "e"],
        '"|"|"a|"|"|b"': ["|", "a|", "|b"],
        '"plain"|5" disk|""': ['"plain"', '5" disk', '""'],
        '"A" school|x|"b|c"': ['"A" school', "x", "b|c"],
        '"the "A" wing | annex"|1': ['the "A" wing | annex', "1"],
        'x|"cut | off': ["x", '"cut ', " off"],
        '"' + "x|" * 20_000 + '"|1': ["x|" * 20_000, "1"],
    }
    lines_df = make_df(spark, "line string", [(line,) for line in cases])
    assert (
        dict(lines_df.selectExpr("line", split_fields("line", "|")).collect()) == cases
    )


def test_list_folder_extracts_census_year_from_path(spark, tmp_path):
    folder = tmp_path / "drop_2024"
    for name in [
        "2017/lote_002019/a.csv",
        "census_2018.csv",
        "undated.csv",
        "2019/skipped.txt",
    ]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("x")
    years = [row.census_year for row in list_folder(spark, folder, "*.csv").collect()]
    assert sorted(years) == [2017, 2018, 2024]
    assert list_folder(spark, folder / "census_2018.csv").first().census_year == 2018
