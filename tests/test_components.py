"""Tests for the descriptor catalogs and for PCA, using NumPy's SVD as the PCA reference."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.matrix import Matrix, fit_pca
from panelcast.operators.relational import create_local_dataframe
from panelcast.plans import descriptors, descriptors_sql
from panelcast.plans.panel_sql import SALES_PER_KEY
from panelcast.series.catalog import FAMILIES, SCALABLE_FAMILIES, SHORT_SERIES_FAMILIES
from tests import brute_force
from tests.support import assert_same_rows, parametrize_datasets, records, run_sql


def expected_components(
    pdf: pd.DataFrame, key: str, count=None, variance=None
) -> list[dict]:
    values = pdf.set_index(key).astype(float).dropna(axis=1).sort_index(axis=1)
    values = values.loc[:, values.min() < values.max()]
    standardized = (values - values.mean()) / values.std(ddof=0)
    _, singular_values, loadings = np.linalg.svd(standardized, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    count = min(
        count or np.sum(np.cumsum(variance_ratios) <= variance) + 1,
        np.sum(variance_ratios >= 1e-9),
    )
    rows = []
    for i, loading in enumerate(loadings[:count]):
        sign = np.sign(
            loading[np.argmax(np.abs(loading) > np.abs(loading).max() - 1e-9)]
        )
        rows += [
            {
                key: name,
                "component": i,
                "score": score,
                "variance_share": variance_ratios[i],
            }
            for name, score in (standardized @ loading * sign).items()
        ]
    return rows


def expected_catalog(values: pd.Series, families=FAMILIES) -> dict:
    catalog = {}
    for family in families:
        for row in getattr(brute_force, family.compute.__name__)(values.to_numpy()):
            axis_labels = [f"{axis}_{row.pop(axis)}" for axis in family.axes]
            for measure in row.keys() - family.leave_out:
                catalog["__".join([family.compute.__name__, measure, *axis_labels])] = (
                    row[measure]
                )
    return catalog


@parametrize_datasets("small", "messy")
def test_region_components(spark, data_dir):
    pdf = run_sql(descriptors_sql.REGION_DESCRIPTOR_MATRIX, data_dir).to_pandas()
    expected = expected_components(pdf, "region", count=10)
    assert_same_rows(descriptors.region_pca(spark, data_dir), expected, absolute=1e-7)


@parametrize_datasets("small", "messy")
def test_brand_components(spark, data_dir):
    pdf = run_sql(descriptors_sql.BRAND_SERIES_DESCRIPTORS, data_dir).to_pandas()
    expected = expected_components(pdf, "brand", variance=0.95)
    assert_same_rows(descriptors.brand_pca(spark, data_dir), expected, absolute=1e-7)


def test_incomplete_and_constant_columns_are_dropped(spark):
    rows = [("a", 1, 2, 5, 1), ("b", 2, 4, 5, None), ("c", 3, 6, 5, 9)]
    df = create_local_dataframe(
        spark, rows, "id string, x int, y int, flat int, gappy int"
    )
    components = fit_pca(Matrix.from_columns(df, ["id"]), "pc_", count=10)
    expected = [{"id": name, "pc_0": k * 3**0.5} for name, k in zip("abc", (-1, 0, 1))]
    assert_same_rows(components.scores.to_columns(), expected)
    degenerate_matrix = Matrix.from_columns(df.drop("x", "y"), ["id"])
    assert fit_pca(degenerate_matrix, "pc_").to_rows().isEmpty()


@pytest.mark.parametrize(("n_rows", "width"), [(12, 200), (300, 9)])
def test_pca_on_wide_and_tall_matrices(spark, n_rows, width):
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(n_rows, width))
    ).add_prefix("c")
    df = spark.createDataFrame(pdf.reset_index()).repartition(3)
    actual = fit_pca(Matrix.from_columns(df, ["index"]), "pc_", count=5).to_rows()
    assert_same_rows(actual, expected_components(pdf.reset_index(), "index", count=5))


@pytest.fixture
def shared_catalogs(monkeypatch):
    """Cache each catalog for reuse by downstream queries, since it is slow to compute."""
    for name in ("region_matrix", "brand_matrix"):
        monkeypatch.setattr(
            descriptors, name, cache_first_result(getattr(descriptors, name))
        )


def cache_first_result(func):
    cache = []

    def wrapper(*args, **kwargs):
        if not cache:
            cache.append(func(*args, **kwargs))
        return cache[0]

    return wrapper


@pytest.mark.usefixtures("shared_catalogs")
def test_region_catalog_and_pca_match_reference(spark, small):
    sales = run_sql(SALES_PER_KEY, small).to_pandas().sort_values("month")
    catalog = descriptors.region_descriptor_catalog(spark, small).toArrow()
    assert catalog.num_columns > 2_300
    assert sorted(catalog["region"].to_pylist()) == sorted(sales.region.unique())
    for row in records(catalog):
        expected = dict.fromkeys(row) | {"region": row["region"]}
        for brand, series in (
            sales[sales.region == row["region"]].groupby("brand").sales
        ):
            if f"{brand}__summary__mean" in row:
                expected |= {
                    f"{brand}__{k}": v for k, v in expected_catalog(series).items()
                }
        assert_same_rows([row], [expected], relative=1e-7)
    expected = expected_components(catalog.to_pandas(), "region", count=10)
    assert_same_rows(
        descriptors.region_catalog_pca(spark, small), expected, absolute=1e-6
    )


@pytest.mark.usefixtures("shared_catalogs")
def test_brand_catalog_and_pca_match_reference(spark, small):
    sales = run_sql(SALES_PER_KEY, small).to_pandas().sort_values(["month", "region"])
    catalog = descriptors.brand_descriptor_catalog(spark, small).toArrow()
    assert catalog.num_rows == sales.brand.nunique()
    for row in records(catalog):
        brand_sales = sales[sales.brand == row.pop("brand")]
        expected = expected_catalog(brand_sales.sales, SCALABLE_FAMILIES)
        for name in [name for name in row if name.startswith("estimated_")]:
            assert row.pop(name) == pytest.approx(
                expected.pop(name[len("estimated_") :]), rel=0.05
            )
        by_region = brand_sales.groupby("region").sales
        region_catalogs = [
            expected_catalog(series, SHORT_SERIES_FAMILIES) for _, series in by_region
        ]
        means = (
            pd.DataFrame(region_catalogs, dtype=float)
            .mean()
            .add_prefix("regional_mean__")
        )
        expected |= means.replace({np.nan: None}).to_dict()
        assert row.keys() == expected.keys()
        assert_same_rows([row], [{name: expected[name] for name in row}], relative=1e-7)
    expected = expected_components(catalog.to_pandas(), "brand", variance=0.95)
    assert_same_rows(
        descriptors.brand_catalog_pca(spark, small), expected, absolute=1e-6
    )
