"""Check physical plans for scalability problems that would not show up on small data."""

import re

import pytest
from panelcast.plans import (
    brands,
    contacts,
    descriptors,
    lags,
    market,
    regional_series,
    training,
)
from panelcast.plans.features import FeatureSettings, build_features
from panelcast.sources.inputs import Inputs
from panelcast.sources.stored import StoredTable


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        brands.other_region_sales_stats,
        contacts.approx_hcp_reach,
        contacts.email_features,
        descriptors.brand_series_descriptors,
        descriptors.region_descriptor_matrix,
        lags.calendar_month_lags,
        lags.jittered_lags,
        training.one_hot_categories,
    ],
)
def test_plan_avoids_single_partitions_cross_joins_and_python_udfs(
    spark, small, plan_of, query
):
    plan = plan_of(query(spark, small))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small, plan_of):
    plan = plan_of(market.market_context(spark, small))
    assert re.search(r"PushedFilters: .*In\(brand, ", plan)
    assert "content_id" not in plan_of(contacts.approx_hcp_reach(spark, small))


def test_market_share_panel_reuses_exchange(spark, small, plan_of):
    panel = market.market_share_panel(spark, small)
    panel.collect()
    assert "ReusedExchange" in plan_of(panel)


def test_all_email_crosstabs_share_one_scan(spark, small, plan_of):
    plan = plan_of(contacts.email_features(spark, small))
    assert (count(plan, "Scan"), count(plan, "Exchange"), count(plan, "Expand")) == (
        1,
        2,
        0,
    )


@pytest.mark.parametrize(
    "query",
    [regional_series.series_histogram_stats, regional_series.series_chunked_trend],
)
def test_descriptors_add_no_shuffle_after_series_aggregation(
    spark, small, plan_of, query
):
    assert count(plan_of(query(spark, small)), "Exchange") == 2


def test_feature_table_is_widened_after_last_shuffle(spark, small, plan_of):
    plan = plan_of(
        build_features(Inputs(spark, small), FeatureSettings(descriptors="none"))
    )
    key_shuffle_width, region_shuffle_width = map(
        int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    )
    assert (
        count(plan, "Window") == 1
        and max(key_shuffle_width, region_shuffle_width) <= 30
    )


def test_feature_join_does_not_broadcast(spark, small, plan_of):
    sales = Inputs(spark, small)["sales_train"]
    assert "Broadcast" not in plan_of(
        training.with_features(sales.drop("sales"), sales)
    )


def get_max_shuffle_width(plan: str) -> int:
    return max(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)))


@pytest.fixture
def built_once(spark, small, remembered_features, monkeypatch):
    """Patch ``fit_features`` so all jobs reuse one feature table without writing it."""
    features_df, _ = remembered_features(
        Inputs(spark, small), FeatureSettings(descriptors="none")
    )
    monkeypatch.setattr(
        "panelcast.plans.features.fit_features", lambda *_: (features_df, None)
    )


@pytest.mark.usefixtures("built_once")
def test_model_frames_are_stored_without_shuffling_wide_rows(
    spark, small, plan_of, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        StoredTable, "replace", lambda _, df: written_dfs.append(df) or df
    )
    training.model_frames(spark, small)
    assert (
        len(written_dfs[0].columns) > 100
        and get_max_shuffle_width(plan_of(written_dfs[0])) <= 30
    )


@pytest.mark.usefixtures("built_once")
def test_design_matrix_does_not_shuffle_wide_rows(spark, small, plan_of):
    assert get_max_shuffle_width(plan_of(training.design_matrix(spark, small))) <= 30


@pytest.mark.usefixtures("built_once")
def test_feature_shift_does_not_shuffle_wide_rows(spark, small, plan_of):
    assert get_max_shuffle_width(plan_of(training.feature_shift(spark, small))) <= 30
