"""Tests for CSV ingestion, input validation and category discovery."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from panelcast.plans.contacts import discovered_crosstabs, get_exact_names
from panelcast.plans.ingest import load_delivery, build_load_report, read_delivered_csv
from panelcast.plans.ingest_sql import LOAD_REPORT
from panelcast.plans.validation import validate_inputs
from panelcast.sources.inputs import DELIVERED_TABLES, InputError, Inputs
from panelcast.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    parametrize_datasets,
    records,
    run_sql,
    write_inputs,
)


def export_csv_tables(data_dir: str, folder: Path) -> str:
    """Export the tables to CSV with DuckDB, independently of the library under test."""
    folder.mkdir()
    for table in DELIVERED_TABLES:
        arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
        header = [
            name.replace("no_openings", "no. openings")
            for name in arrow_table.column_names
        ]
        duckdb.from_arrow(arrow_table.rename_columns(header)).write_csv(
            f"{folder}/{table}.csv"
        )
    return str(folder)


def normalize_missing_value(value):
    return (
        None
        if value == "" or (isinstance(value, float) and math.isnan(value))
        else value
    )


@parametrize_datasets("small", "messy", "empty")
def test_load_delivery_is_idempotent(spark, data_dir, tmp_path):
    delivery_dir = export_csv_tables(data_dir, tmp_path / "delivery")
    load_delivery(spark, delivery_dir, f"{tmp_path}/tables")
    inputs = load_delivery(spark, delivery_dir, f"{tmp_path}/tables")
    inputs.check()
    for table in DELIVERED_TABLES:
        source_rows = records(pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = [
            {name: normalize_missing_value(value) for name, value in row.items()}
            for row in source_rows
        ]
        assert_same_rows(inputs[table], expected, 0, 0)
    assert_same_rows(build_load_report(inputs), run_sql(LOAD_REPORT, data_dir))


def test_incomplete_delivery_loads_nothing(spark, empty, tmp_path):
    delivery_dir = export_csv_tables(empty, tmp_path / "delivery")
    Path(delivery_dir, "hcps.csv").unlink()
    Path(delivery_dir, "sales_train.csv").write_text("region,month,brand,sales\n")
    with pytest.raises(
        InputError, match="sales_train.csv is headed.*hcps.csv is missing"
    ):
        load_delivery(spark, delivery_dir, f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()


def test_int_column_accepts_decimal_notation_but_rejects_fractions(spark, tmp_path):
    header = "\ufeffhcp,region,specialty,tier\r\n"
    (tmp_path / "hcps.csv").write_text(f'{header}007,a,NaN,2.0\r\n,,"",""\r\n')
    rows = read_delivered_csv(spark, str(tmp_path), "hcps").collect()
    assert list(map(tuple, rows)) == [("007", "a", "NaN", 2), (None,) * 4]
    (tmp_path / "hcps.csv").write_text(f"{header}007,a,b,2.5\r\n")
    with pytest.raises(PySparkException, match="tier is no int: 2.5"):
        read_delivered_csv(spark, str(tmp_path), "hcps").collect()


def test_input_check_reports_all_errors(spark, tmp_path):
    write_inputs(tmp_path)
    (tmp_path / "rtes.parquet").unlink()
    pq.write_table(pa.table({"hcp": ["a"], "region": [1]}), tmp_path / "hcps.parquet")
    error_pattern = (
        "hcps.region should be string but is bigint.*hcps.tier.*rtes is missing"
    )
    with pytest.raises(InputError, match=error_pattern):
        Inputs(spark, str(tmp_path)).check()


def test_rejected_rows_are_quarantined_unchanged(spark, tmp_path):
    rows_with_status = [
        ("2020-13", "b", "brand_1", None, "bad_key"),
        ("2020-01", "a", "brand_1", math.inf, "missing_value"),
        ("2020-01", "a", "brand_1", 1.0, "ok"),
        ("2020-02", "b", "brand_1", 1.0, "repeated_key"),
        ("2020-02", "b", "brand_1", 2.0, "repeated_key"),
        ("2020-02", "a ", "brand_1", 1.0, "unknown_region"),
    ]
    sales = [row[:-1] for row in rows_with_status]
    regions = [("a", 1, 1.0, 1.0, 1.0)]
    data_dir = write_inputs(tmp_path / "in", sales_train=sales, regions=regions)
    validate_inputs(spark, data_dir, f"{tmp_path}/quarantine")
    rejected = StoredTable(spark, f"{tmp_path}/quarantine/sales_train").read().collect()
    assert sorted(map(tuple, rejected)) == sorted(
        row for row in rows_with_status if row[-1] != "ok"
    )


def test_stored_crosstabs_preserve_exact_column_names_and_order(spark, tmp_path):
    hcps = [("h1", "a", "x.y", 10), ("h2", "a", "X.y", 2), ("h2", "b", "X.y", None)]
    discovered_crosstabs(
        spark, write_inputs(tmp_path / "in", hcps=hcps), f"{tmp_path}/out"
    )
    by_tier_df = StoredTable(spark, f"{tmp_path}/out/hcps_priority").read()
    by_specialty_df = StoredTable(spark, f"{tmp_path}/out/hcp_region_count").read()
    assert list(get_exact_names(by_tier_df).values()) == [
        "hcps_priority_2",
        "hcps_priority_10",
    ]
    assert [name[-9:] for name in get_exact_names(by_specialty_df).values()] == [
        "count X.y",
        "count x.y",
    ]
    assert sorted(map(tuple, by_tier_df.collect())) == [("a", 1, 1)]
    assert sorted(map(tuple, by_specialty_df.collect())) == [("a", 1, 1), ("b", 1, 0)]
