"""Tests for discovering archived submissions and comparing them with each other and with actual sales."""

import math
from pathlib import Path

import pytest

from panelcast.cli import main
from panelcast.plans.review import review_submissions
from panelcast.sources.inputs import Inputs
from panelcast.sources.stored import StoredTable
from tests.support import write_inputs

REQUESTS = [("2020-01", region, "brand_1", 0.0, 0.0, 0.0) for region in "abc"]
SALES = [("2020-01", "a", "brand_1", sales) for sales in (1.0, 3.0, math.nan)]
SALES += [("2020-01", "b", "brand_1", 0.0)]


def submit(directory: Path, file_name: str, *forecasts: tuple[str, str]) -> None:
    lines = [f"2020-01,{region},brand_1,{sales},0,0\n" for region, sales in forecasts]
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text(
        "".join(["month,region,brand,sales,lower,upper\n", *lines])
    )


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    requests = [*REQUESTS, ("2020-02", "a", "brand_2", 0.0, 0.0, 0.0)]
    input_dir = write_inputs(
        tmp_path / "in", sales_train=SALES, submission_sample=requests
    )
    return Inputs(spark, input_dir)


def test_compares_each_submission_with_previous_submission(spark, inputs, tmp_path):
    archive_dir = tmp_path / "kept"
    submit(
        archive_dir,
        "z_2020-01-01-00-00-00.csv",
        ("a", "4"),
        ("b", "-1"),
        ("c", "0"),
        ("A", "9"),
    )
    submit(
        archive_dir,
        "a_b é+%_2020-01-01-00-00-00-000001.csv",
        ("a", "1"),
        ("a", "3"),
        ("b", "NaN"),
    )
    submit(
        archive_dir, "z_2021-01-01-00-00-00.csv", ("a", "Inf"), ("b", "5"), ("c", "")
    )
    submit(archive_dir, "blank_2022-01-01-00-00-00.csv")
    contents_before = {file: file.read_bytes() for file in archive_dir.iterdir()}
    main(["review", inputs.folder, str(archive_dir), f"{tmp_path}/report"])
    report = StoredTable(spark, f"{tmp_path}/report").read().orderBy("written_at")
    january_df = report.filter("month = '2020-01'").drop("written_at", "month", "brand")
    assert list(map(tuple, january_df.collect())) == [
        ("z", 3, 0, 0, None, 2, 1.5),
        ("a_b é+%", 3, 2, 1, 2.0, 1, 0.0),
        ("z", 3, 2, 0, None, 1, 5.0),
        ("blank", 3, 3, 0, None, 0, None),
    ]
    assert [row.n_missing for row in report.filter("month = '2020-02'").collect()] == [
        1
    ] * 4
    assert {
        file: file.read_bytes() for file in archive_dir.iterdir()
    } == contents_before


def test_no_submissions_returns_empty_report_and_missing_directory_raises(
    spark, inputs
):
    input_dfs = (inputs["submission_sample"], inputs["sales_train"])
    assert review_submissions(spark, inputs.folder, *input_dfs).isEmpty()
    with pytest.raises(FileNotFoundError):
        review_submissions(spark, f"{inputs.folder}/elsewhere", *input_dfs)
