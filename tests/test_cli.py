"""Tests for CLI commands not already covered by the job tests."""

import shutil

import pytest

from panelcast.cli import main
from panelcast.plans import contacts_sql, lags_sql, regions_sql, revisions_sql
from panelcast.sources.stored import MonthlyTable, StoredTable
from tests.support import assert_same_rows, run_sql


def make_landing_dir(source_path: str, tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    shutil.copy(source_path, tmp_path / "landing")
    return f"{tmp_path}/landing"


def test_query_writes_its_result(spark, messy, tmp_path):
    main(["query", "regions.region_demographics", messy, f"{tmp_path}/result"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df, run_sql(regions_sql.REGION_DEMOGRAPHICS, messy))


def test_append_adds_consecutive_months(spark, messy, tmp_path):
    for month in ("2020-11", "2020-12"):
        main(["append", messy, month, str(tmp_path)])
    stored_df = MonthlyTable(spark, str(tmp_path)).read()
    assert_same_rows(stored_df, run_sql(lags_sql.APPEND_FEATURE_MONTH, messy))


def test_stream_updates_target_table(spark, messy, tmp_path):
    main(
        [
            "stream",
            "activity",
            make_landing_dir(f"{messy}/activity.parquet", tmp_path),
            str(tmp_path),
        ]
    )
    stored_df = MonthlyTable(spark, f"{tmp_path}/activity").read()
    assert_same_rows(stored_df, run_sql(contacts_sql.ACTIVITY_FEATURES, messy))


def test_stream_revisions_resumes_from_revise_output(spark, messy, tmp_path):
    main(["revise", messy, str(tmp_path)])
    landing_dir = make_landing_dir(f"{messy}/sales_revisions.parquet", tmp_path)
    main(["stream", "revisions", landing_dir, str(tmp_path)])
    summary_df = StoredTable(spark, f"{tmp_path}/revisions").read()
    assert_same_rows(summary_df, run_sql(revisions_sql.REVISED_SALES_SUMMARY, messy))


@pytest.mark.usefixtures("spark")
def test_invalid_inputs_exit_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="sales_train is missing"):
        main(["validate", str(tmp_path), f"{tmp_path}/quarantine"])
