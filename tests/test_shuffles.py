"""Check that expensive operations limit the number of shuffled rows without changing results."""

import numpy as np
import pytest
from panelcast.operators import joins
from panelcast.operators.lags import with_lags
from panelcast.operators.relational import extend, create_local_dataframe
from panelcast.plans import training
from panelcast.series import dependence, similarity, spectral
from panelcast.series.layout import LongSeries, Series, ShortSeries
from panelcast.sources.lagged import LaggedTable
from panelcast.sources.scratch import materialize
from panelcast.sources.stored import MonthlyTable
from tests import brute_force
from tests.support import assert_same_rows, records, track_shuffled_rows

VALUES = np.random.default_rng(4).uniform(size=9_001)
MONTH_EXPR = "format_string('2020-%02d', id % 10 + 1) AS month"


@pytest.fixture(scope="module")
def long_series(spark):
    points = create_local_dataframe(
        spark, [(1, *point) for point in enumerate(VALUES)], "id int, i long, x double"
    )
    return LongSeries.from_positions(points, ["id"])


@pytest.fixture(scope="module")
def feature_table(spark):
    columns = [
        MONTH_EXPR,
        "'r' || (id div 10) AS region",
        "'brand_1' AS brand",
        "id AS feature",
    ]
    return materialize(spark.range(2_000).selectExpr(*columns))


def test_stored_features_are_joined_without_sorting(feature_table):
    subset_df = extend(
        feature_table.filter("feature < 50"), region="nullif(region, 'r1')"
    )
    keys_df = materialize(subset_df.union(subset_df).drop("feature"))
    actual = training.with_features(keys_df, feature_table)
    assert "Sort" not in actual._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(actual, keys_df.join(feature_table, keys_df.columns, "left"))


def test_feature_join_keeps_each_region_in_one_partition(feature_table):
    actual = training.with_features(
        materialize(feature_table.drop("feature")), feature_table
    )
    rows = records(extend(actual, task="spark_partition_id()"))
    assert len(rows) == 2_000 and len({row["task"] for row in rows}) > 1
    assert len({(row["region"], row["task"]) for row in rows}) == 200


def test_unrequested_regions_are_not_shuffled(spark, feature_table, monkeypatch):
    subset_df = extend(
        feature_table.filter("feature < 50"), region="replace(region, 'r1', 'unknown')"
    )
    requests_df = materialize(subset_df.drop("feature"))
    with track_shuffled_rows(spark) as shuffled_row_counts:
        actual = records(training.with_requested_features(requests_df, feature_table))
    assert sum(shuffled_row_counts) < 200
    assert_same_rows(
        actual, requests_df.join(feature_table, requests_df.columns, "left")
    )
    monkeypatch.setattr(joins, "KEY_HASHES", 2)
    assert_same_rows(
        training.with_requested_features(requests_df, feature_table), actual
    )


def test_long_series_fourier_transform_shuffles_values_in_chunks(spark, long_series):
    with track_shuffled_rows(spark) as shuffled_row_counts:
        actual = records(spectral.spectral_shape(long_series).drop("id"))
    assert sum(shuffled_row_counts) < len(VALUES) / 8
    assert_same_rows(actual, list(brute_force.spectral_shape(VALUES)))


def test_entropy_grid_cells_are_shuffled_in_tiles(spark, long_series):
    with track_shuffled_rows(spark) as shuffled_row_counts:
        (actual,) = similarity.template_entropy(long_series).collect()
    assert sum(shuffled_row_counts) < len(VALUES) / 10
    radius = 0.2 * VALUES.std()
    assert actual.sample_entropy == pytest.approx(
        -np.log(2 * radius - radius**2), abs=0.03
    )


@pytest.mark.parametrize(
    "describe", [dependence.autocorrelation, dependence.autoregression]
)
def test_lag_products_do_not_explode_series_into_rows(spark, monkeypatch, describe):
    array_df = create_local_dataframe(
        spark, [(1, VALUES[:60].tolist())], "id int, xs array<double>"
    )
    monkeypatch.delattr(Series, "points")
    actual = describe(ShortSeries.from_arrays(array_df, ["id"])).drop("id")
    assert_same_rows(actual, list(getattr(brute_force, describe.__name__)(VALUES[:60])))


@pytest.mark.parametrize("changed", ["id % 10 BETWEEN 2 AND 6", "id % 3 > 0"])
def test_large_lagged_table_upsert_merges_in_one_shuffle(spark, tmp_path, changed):
    df = spark.range(2_000).selectExpr(
        "id", MONTH_EXPR, "id div 10 AS name", "double(id) AS v"
    )
    initial_df = df.filter("id % 7 > 0")
    updated_df = extend(
        df.filter(f"id % 7 > 0 OR {changed}"), v=f"if({changed}, v + 0.5, v)"
    )
    table = MonthlyTable(spark, str(tmp_path))
    lag_args = (["name"], "month", ["v"], 2)
    table.replace(with_lags(initial_df.drop("id"), *lag_args))
    partitions_before = table.folders()
    with track_shuffled_rows(spark) as shuffled_row_counts:
        LaggedTable(table, ["name"], ["v"], 2).upsert(
            updated_df.filter(changed).drop("id")
        )
    # One shuffle merges existing and new rows by series; another repartitions by month for the write.
    assert sum(count >= 500 for count in shuffled_row_counts) == 2
    assert_same_rows(table.read(), with_lags(updated_df.drop("id"), *lag_args))
    assert ("2020-02" in table.changed_since(partitions_before)) == (
        changed == "id % 3 > 0"
    )
