"""Tests for incrementally applying revisions and new months to stored tables."""

from datetime import datetime

import pytest

from panelcast.operators.lags import with_lags
from panelcast.operators.relational import extend, create_local_dataframe
from panelcast.plans import lags, market, revisions
from panelcast.plans.lags_sql import APPEND_FEATURE_MONTH
from panelcast.plans.revisions_sql import MERGE_SALES_REVISIONS
from panelcast.sources.inputs import Inputs
from panelcast.sources.lagged import LaggedTable
from panelcast.sources.stored import MonthlyTable
from tests.support import assert_same_rows, run_sql, track_shuffled_rows, write_inputs


def test_merge_revisions_is_order_independent_and_idempotent(spark, messy, tmp_path):
    inputs = Inputs(spark, messy)
    table = revisions.get_or_create_sales_table(inputs, str(tmp_path))
    for batch_filter in ("day(issued_at) > 2", "day(issued_at) <= 2"):
        revisions.merge_revisions(table, inputs["sales_revisions"].filter(batch_filter))
    assert_same_rows(
        revisions.read_current_sales(table), run_sql(MERGE_SALES_REVISIONS, messy)
    )
    version_before = table.versions.current()
    revisions.merge_revisions(table, inputs["sales_revisions"])
    assert table.versions.current() == version_before


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    sales_rows = [
        (f"2020-{month:02d}", region, brand, float(month + len(region) * len(brand)))
        for region, months in {"regular": range(1, 9), "sparse": (1, 2, 6, 8)}.items()
        for month in months
        for brand in ("brand_1", "brand_12_market")
    ]
    tombstone = (1, datetime(2021, 1, 1), "2020-02", "sparse", "brand_1", None, True)
    data_dir = write_inputs(
        tmp_path / "in", sales_train=sales_rows, sales_revisions=[tombstone]
    )
    inputs = Inputs(spark, data_dir)
    sales_table = revisions.get_or_create_sales_table(inputs, str(tmp_path))
    requests_df = inputs["submission_sample"]
    panel_table = MonthlyTable(spark, f"{tmp_path}/panel")
    revisions.refresh_share_panel(panel_table, sales_table, requests_df)
    partitions_before = panel_table.folders()

    revisions.merge_revisions(sales_table, inputs["sales_revisions"])
    revisions.refresh_share_panel(panel_table, sales_table, requests_df)
    assert_same_rows(
        panel_table.read(),
        market.share_panel(revisions.read_current_sales(sales_table), requests_df),
    )
    assert panel_table.changed_since(partitions_before) == [
        "2020-02",
        "2020-03",
        "2020-06",
    ]

    refreshed_version = panel_table.versions.current()
    revisions.refresh_share_panel(panel_table, sales_table, requests_df)
    assert panel_table.versions.current() == refreshed_version


def test_upsert_reads_only_adjacent_months_and_shuffles_only_affected_series(
    spark, tmp_path
):
    months = [f"2020-{month:02d}" for month in range(1, 13)]
    rows = [(month, f"series_{n}", float(n)) for month in months for n in range(20)]
    rows += [(months[i], "sparse", float(i)) for i in (0, 1, 5, 9, 11)]
    schema = "month string, name string, v double"
    lag_args = (["name"], "month", ["v"], 1)
    required_months = ("2020-02", "2020-06", "2020-10")

    class ReadGuardedTable(MonthlyTable):
        """A table that raises an error if a value outside the required months is evaluated."""

        def read(self, months=None):
            return extend(
                super().read(months),
                v=f"if(month IN {required_months}, v, raise_error(month))",
            )

    table = ReadGuardedTable(spark, str(tmp_path))
    table.replace(with_lags(create_local_dataframe(spark, rows, schema), *lag_args))
    partitions_before = table.folders()
    update = ("2020-06", "sparse", -1.0)
    with track_shuffled_rows(spark) as shuffle_counts:
        LaggedTable(table, ["name"], ["v"], 1).upsert(
            create_local_dataframe(spark, [update], schema)
        )
    assert 0 < sum(shuffle_counts) < len(rows) / 2
    assert table.changed_since(partitions_before) == ["2020-06", "2020-10"]
    updated_df = create_local_dataframe(
        spark, [update if row[:2] == update[:2] else row for row in rows], schema
    )
    assert_same_rows(
        MonthlyTable(spark, str(tmp_path)).read(), with_lags(updated_df, *lag_args)
    )


def test_append_reprocesses_latest_month_and_rejects_older_months(
    spark, messy, tmp_path
):
    lags.append_feature_month(spark, messy, str(tmp_path))
    table = MonthlyTable(spark, str(tmp_path))
    inputs = Inputs(spark, messy)
    partitions_before = table.folders()
    lags.append_month(table, "2020-12", inputs)
    assert table.changed_since(partitions_before) == ["2020-12"]
    assert_same_rows(table.read(), run_sql(APPEND_FEATURE_MONTH, messy))
    with pytest.raises(ValueError, match="already reaches 2020-12"):
        lags.append_month(table, "2020-11", inputs)
