"""Tests for region effects and per-feature contributions to predictions."""

from dataclasses import replace

import numpy as np
import pytest

from panelcast.domain import KEY
from panelcast.plans.explanations import (
    EFFECT_SETTINGS,
    fit_region_effects,
    forecast_explanations,
    region_effects,
    compute_share_lifts,
)
from panelcast.plans.explanations_sql import REGION_LIFTS
from panelcast.plans.features_sql import FEATURES_WITHOUT_COMPONENTS
from panelcast.sources.inputs import Inputs
from tests.support import assert_same_rows, parametrize_datasets, run_sql, write_inputs


@parametrize_datasets("medium", "messy")
def test_effects_approximate_mean_lifts_and_unseen_regions_share_default(
    spark, data_dir
):
    actual = region_effects(spark, data_dir).toArrow()
    assert_same_rows(actual.drop("effect"), run_sql(REGION_LIFTS, data_dir))
    effects = actual.to_pandas()
    frequent = effects[effects.n_rows >= 20]
    unseen = effects[effects.n_rows == 0]
    assert np.mean(
        (frequent.effect - frequent.mean_lift) ** 2
    ) <= 0.05 * frequent.mean_lift.var(ddof=0)
    assert list(unseen.effect.unique()) == [pytest.approx(0, abs=0.01)]


def test_effects_approximate_mean_lifts_with_multi_digit_region_codes(spark, medium):
    inputs = Inputs(spark, medium)
    settings = replace(EFFECT_SETTINGS, max_arity=8)
    lifts_df = compute_share_lifts(inputs["sales_train"])
    effects = fit_region_effects(
        lifts_df, inputs["submission_sample"], settings
    ).toPandas()
    frequent = effects[effects.n_rows >= 20]
    unseen = effects[effects.n_rows == 0]
    assert np.mean(
        (frequent.effect - frequent.mean_lift) ** 2
    ) <= 0.05 * frequent.mean_lift.var(ddof=0)
    assert frequent.effect.nunique() > 8**2
    assert list(unseen.effect.unique()) == [pytest.approx(0, abs=0.01)]


def test_region_effects_are_zero_without_sales(spark, tmp_path):
    requests = [("2020-01", "a", "brand_1", 0.0, 0.0, 0.0)]
    effects_df = region_effects(
        spark, write_inputs(tmp_path, submission_sample=requests)
    )
    assert list(map(tuple, effects_df.collect())) == [("a", 0, None, 0.0)]


@pytest.mark.usefixtures("shared_features")
def test_explanations_list_unique_sorted_features_per_request(spark, messy):
    actual = forecast_explanations(spark, messy).toArrow()
    assert_same_rows(
        actual.select(KEY), run_sql("FROM submission_sample", messy).select(KEY)
    )
    input_cols = set(run_sql(FEATURES_WITHOUT_COMPONENTS, messy).column_names) - {
        "month",
        "date_month",
    }
    for row in actual.to_pandas().itertuples():
        assert list(row.features) == sorted(set(row.features)) and all(
            row.contributions
        )
        assert {
            name for name in row.features if not name.startswith("pca_")
        } <= input_cols
        assert row.base + sum(row.contributions) == pytest.approx(
            row.prediction, abs=1e-9
        )
