"""Tests that approximate and randomized queries stay within their documented bounds."""

import math

import numpy as np
import pytest

from panelcast.domain import KEY
from panelcast.operators.lags import with_jitter
from panelcast.operators.relational import create_local_dataframe
from panelcast.plans import brands, contacts, lags, training
from panelcast.plans.contacts_sql import EXACT_HCP_REACH
from panelcast.plans.lags_sql import LAG_FEATURES
from panelcast.plans.panel_sql import VALID_SALES
from panelcast.plans.training_sql import GROUP_FOLDS
from panelcast.series.layout import LongSeries
from panelcast.series.similarity import sample_entropy
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parametrize_datasets,
    records,
    run_sql,
    write_inputs,
)


@parametrize_datasets("medium", "messy")
def test_reach_is_within_five_percent(spark, data_dir):
    key_cols = ["brand", "specialty", "month"]
    exact = (
        run_sql(EXACT_HCP_REACH, data_dir).to_pandas().set_index(key_cols).sort_index()
    )
    approx = (
        contacts.approx_hcp_reach(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert approx.n_records.equals(exact.n_records)
    assert ((approx - exact).abs() <= np.maximum(2, 0.05 * exact)).all(axis=None)


@parametrize_datasets("medium", "messy")
def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    periods_sql = f"SELECT *, unnest([month, 'all']) AS period FROM ({VALID_SALES})"
    groups = run_sql(
        f"SELECT brand, period, list(sales) FROM ({periods_sql}) GROUP BY ALL", data_dir
    )
    estimates = brands.approx_sales_quartiles(spark, data_dir).collect()
    estimates_by_key = {(row.brand, row.period): row for row in estimates}
    assert len(estimates_by_key) == groups.num_rows
    for brand, period, values in map(dict.values, records(groups)):
        n, *quartiles = estimates_by_key[brand, period][2:]
        assert n == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert np.sum(np.array(values) < estimate) <= (quantile + 0.001) * n + 1
            assert np.sum(np.array(values) <= estimate) >= (quantile - 0.001) * n - 1


def test_long_series_sample_entropy_is_within_tolerance(spark):
    x = np.exp(
        np.random.default_rng(2).normal(size=11_000) + np.sin(np.arange(11_000) / 500)
    )
    points_df = create_local_dataframe(
        spark, [(1, *point) for point in enumerate(x)], "id int, at int, v double"
    )
    estimate_df = sample_entropy(LongSeries.from_rows(points_df, ["id"], ["at"], "v"))
    assert_same_rows(
        estimate_df.drop("id"), list(brute_force.sample_entropy(x)), absolute=0.01
    )


def test_jitter_adds_independent_gaussian_noise_to_lags_only(spark, small):
    baseline = (
        run_sql(LAG_FEATURES, small).to_pandas().set_index(list(KEY)).sort_index()
    )
    jittered = (
        lags.jittered_lags(spark, small).toPandas().set_index(list(KEY)).sort_index()
    )
    assert jittered.isna().equals(baseline.isna())
    noise = jittered - baseline
    assert noise[list(lags.LAGGED_COLUMNS)].abs().max(axis=None) < 1e-9
    noise = noise.filter(like="_lag_")
    samples = noise.stack()
    assert samples.mean() == pytest.approx(0, abs=2.5 / len(samples) ** 0.5)
    assert samples.std() == pytest.approx(0.5, abs=2 / len(samples) ** 0.5)
    assert (samples.abs() < 0.5).mean() == pytest.approx(
        0.6827, abs=2.5 / len(samples) ** 0.5
    )
    non_null = noise.notna().astype(int)
    z_scores = noise.corr() * np.sqrt(non_null.T @ non_null)
    assert np.abs(np.triu(z_scores, k=1)).max() < 6


def test_jitter_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(200).selectExpr("id", "0D AS v")
    jittered_df = with_jitter(df, ["id"], ["v"], 1.0, seed=1)
    assert_same_rows(
        with_jitter(df.repartition(7), ["id"], ["v"], 1.0, seed=1), jittered_df, 0, 0
    )
    assert jittered_df.intersect(with_jitter(df, ["id"], ["v"], 1.0, seed=2)).isEmpty()


def test_growth_curves_fit_averaged_positive_target_sales(spark, tmp_path):
    observations = [
        ("2019-11", 0.0),
        ("2019-12", 9.0),
        ("2019-12", 11.0),
        ("2020-01", 15.0),
    ]
    observations += [("2020-02", math.nan), ("2020-03", 33.75), ("2020-13", 1.0)]
    sales = [
        (month, "a", brand, y)
        for month, y in observations
        for brand in ("brand_1", "brand_3")
    ]
    curves_df = brands.regional_growth_curves(
        spark, write_inputs(tmp_path, sales_train=sales)
    )
    expected_fit = {"n_points": 3, "a": 10.0, "b": math.log(1.5), "squared_error": 0.0}
    assert_same_rows(curves_df, [{"region": "a", "brand": "brand_1"} | expected_fit])


def test_stable_folds_count_every_training_key(spark, messy):
    folds_df = training.stable_group_folds(spark, messy)
    assert_same_rows(folds_df.drop("fold"), run_sql(GROUP_FOLDS, messy).drop("fold"))
    assert folds_df.where("fold NOT BETWEEN 0 AND 4").isEmpty()
