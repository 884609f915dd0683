"""Compare each descriptor family with its brute-force reference in the short and long layouts."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.operators.relational import create_local_dataframe
from panelcast.plans import descriptors, regional_series
from panelcast.plans.panel_sql import SALES_PER_KEY
from panelcast.series import complexity, dependence, similarity, spectral
from panelcast.series.catalog import FAMILIES, core_descriptors
from panelcast.series.layout import LongSeries, ShortSeries
from tests import brute_force
from tests.support import assert_same_rows, records, run_sql

BLOCK_LENGTH = 300

DESCRIPTORS = [
    *(family.compute for family in FAMILIES),
    core_descriptors,
    dependence.autocorrelation_by_lag,
    similarity.sample_entropy,
    spectral.spectrum,
]
APPROXIMATE_FOR_LONG_SERIES = (
    complexity.lz_complexity,
    similarity.matrix_profile,
    similarity.template_entropy,
)


def make_edge_case_series() -> dict[str, np.ndarray]:
    noise = np.random.default_rng(3).normal
    series = {
        **{
            f"noise_{n}": 50 + 10 * noise(size=n)
            for n in (*range(1, 8), 12, 16, 21, 22, 60)
        },
        "zeros": np.zeros(30),
        "constant": np.full(30, 0.1),
        "line": 2.5 * np.arange(40) - 20,
        "square": np.arange(25) ** 2,
        "alternating": np.tile([1, -1], 16),
        "raised": np.tile([5000.25, 5005.25], 6),
        "sawtooth": np.tile([0, 1, 5], 12),
        "spike": np.eye(41)[17] * 1e5,
        "launch": np.concatenate(
            [np.zeros(20), np.ceil(np.abs(noise(size=25)) * 40) / 4]
        ),
        "ties": np.floor(2 * noise(size=55)),
        "tiny": 1e-4 * noise(size=40),
        "offset": 1e6 + noise(size=45),
        "whole_blocks": noise(size=2 * BLOCK_LENGTH),
        "walk": np.cumsum(noise(size=1_013)),
        "long_run": np.concatenate(
            [noise(size=70), 90 + noise(size=750), noise(size=81)]
        ),
    }
    return {name: values.astype(float) for name, values in series.items()}


@pytest.fixture(scope="module")
def odd_points(spark):
    rows = [
        (name, i, x)
        for name, xs in make_edge_case_series().items()
        for i, x in enumerate(xs)
    ]
    return create_local_dataframe(
        spark, reversed(rows), "name string, at int, value double"
    ).repartition(3)


@pytest.fixture(scope="module")
def long_series(odd_points):
    return LongSeries.from_rows(odd_points, ["name"], ["at"], "value", BLOCK_LENGTH)


def expected_rows(describe, **options) -> list[dict]:
    reference_fn = getattr(brute_force, describe.__name__)
    return [
        {"name": name} | row
        for name, x in make_edge_case_series().items()
        for row in reference_fn(x, **options)
    ]


@pytest.mark.parametrize("describe", DESCRIPTORS)
def test_short_layout_matches_brute_force(odd_points, describe):
    series = ShortSeries.from_rows(odd_points, ["name"], "at", "value")
    assert_same_rows(describe(series), expected_rows(describe), relative=1e-7)


@pytest.mark.parametrize(
    "describe", [fn for fn in DESCRIPTORS if fn not in APPROXIMATE_FOR_LONG_SERIES]
)
def test_long_layout_is_exact_across_block_boundaries(long_series, describe):
    assert_same_rows(describe(long_series), expected_rows(describe), relative=1e-7)


def compute_exact_entropies(x: np.ndarray) -> dict[str, float]:
    """Compute entropies from exact match counts, sorting windows by first value to limit comparisons."""
    windows = sliding_window_view(np.append(x, np.nan), 3)
    first, second, third = windows[np.argsort(windows[:, 0])].T.astype(
        np.float32, order="C"
    )
    entropies = {}
    for percent in (20, 10, 30, 50, 70, 90):
        radius = np.float32(percent / 100 * x.std())
        counts = np.zeros((2, len(first)))
        bounds = np.searchsorted(first, first - radius), np.searchsorted(
            first, first + radius
        )
        for i, candidates in enumerate(map(slice, *bounds)):
            matches_2 = np.abs(second[candidates] - second[i]) <= radius
            matches_3 = matches_2 & (np.abs(third[candidates] - third[i]) <= radius)
            counts[:, i] = np.count_nonzero(matches_2), np.count_nonzero(matches_3)
        counts_2, counts_3 = counts[0], counts[1][counts[1] > 0]
        if percent == 20:
            entropies["sample_entropy"] = np.log(
                (counts_2 - 1).sum() / (counts_3 - 1).sum()
            )
        else:
            phi_2, phi_3 = (
                np.log(n_matches / len(n_matches)).mean()
                for n_matches in (counts_2, counts_3)
            )
            entropies[f"approximate_entropy_{percent}"] = phi_2 - phi_3
    return entropies


def test_long_series_entropies_are_accurate_and_independent_of_block_length(spark):
    x = np.exp(
        np.random.default_rng(2).normal(size=50_000) + np.sin(np.arange(50_000) / 500)
    )
    x[np.arange(50_000) % 1_000 < 150] = 0
    points = create_local_dataframe(
        spark, [(1, *point) for point in enumerate(x)], "id int, at int, v double"
    )
    short_block_result, long_block_result = (
        records(
            similarity.template_entropy(
                LongSeries.from_rows(points, ["id"], ["at"], "v", n)
            )
        )
        for n in (BLOCK_LENGTH, 2_048)
    )
    assert_same_rows(short_block_result, long_block_result)
    assert_same_rows(
        long_block_result, [{"id": 1} | compute_exact_entropies(x)], relative=0.05
    )


def test_estimated_entropies_of_tiny_and_regular_series_are_exact(long_series):
    names = (
        "noise_1",
        "noise_2",
        "noise_3",
        "zeros",
        "constant",
        "alternating",
        "spike",
    )
    actual = records(similarity.template_entropy(long_series))
    expected = expected_rows(similarity.template_entropy)
    assert_same_rows(
        *([row for row in rows if row["name"] in names] for rows in (actual, expected))
    )


def expected_sales_descriptors(
    data_dir: str, key_columns: str, family: str
) -> list[dict]:
    """Return a descriptor family's brute-force results for sales series grouped by ``key_columns``."""
    values_expr = "list(sales ORDER BY month, region) AS xs"
    grouped_sales = run_sql(
        f"SELECT {key_columns}, {values_expr} FROM ({SALES_PER_KEY}) GROUP BY ALL",
        data_dir,
    )
    return [
        series | row
        for series in records(grouped_sales)
        for row in getattr(brute_force, family)(np.array(series.pop("xs")))
    ]


@pytest.mark.parametrize("family", [family.compute.__name__ for family in FAMILIES])
def test_regional_sales_series(spark, small, family):
    actual = getattr(regional_series, f"series_{family}")(spark, small)
    assert_same_rows(
        actual,
        expected_sales_descriptors(small, "region, brand", family),
        relative=1e-7,
    )


@pytest.mark.parametrize(
    ("query", "family"),
    [
        (descriptors.brand_series_spectrum, "spectrum"),
        (descriptors.approx_brand_sample_entropy, "sample_entropy"),
    ],
)
def test_brand_sales_series(spark, messy, query, family):
    assert_same_rows(
        query(spark, messy),
        expected_sales_descriptors(messy, "brand", family),
        relative=1e-7,
    )
