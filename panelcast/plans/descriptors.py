"""Time series descriptors of region and brand sales, with PCA for dimensionality reduction.

``figures`` holds sales with one row per key, as returned by ``panel.average_sales_per_key``.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import CONTEXT_SERIES, REGION_MONTH, SERIES_KEY
from panelcast.functions.sql import literal
from panelcast.operators.matrix import PCAResult, Matrix, fit_pca
from panelcast.operators.relational import aggregate, project
from panelcast.plans import panel
from panelcast.series import dependence, similarity, spectral
from panelcast.series.catalog import (
    MEDIAN_QUANTILES,
    SCALABLE_FAMILIES,
    SHORT_SERIES_FAMILIES,
    core_descriptors,
    build_descriptor_catalog,
)
from panelcast.series.layout import LongSeries, ShortSeries
from panelcast.session import run_concurrently
from panelcast.sources.inputs import Inputs
from panelcast.sources.scratch import materialize, new_scratch_path
from panelcast.sources.stored import StoredTable

# PCA keeps a fixed number of components for regions and uses an explained variance threshold for brands.
REGION_COMPONENTS = 10
BRAND_VARIANCE = 0.95


def regional_series(figures: DataFrame) -> ShortSeries:
    """Build an ordered series of mean monthly sales per region and brand, skipping missing months."""
    return ShortSeries.from_rows(figures, SERIES_KEY, "month", "sales")


def build_brand_series(
    figures: DataFrame, **quantiles: Sequence[Fraction]
) -> LongSeries:
    """Build one long series per brand, ordered by month and then by region name."""
    return LongSeries.from_rows(figures, ["brand"], REGION_MONTH, "sales", **quantiles)


def compute_region_descriptors(figures: DataFrame) -> DataFrame:
    """Compute each context series' core descriptors per region, as ``<series>__<descriptor>`` columns."""
    descriptors = core_descriptors(regional_series(figures.filter(panel.IS_CONTEXT)))
    pivot_exprs = {
        f"{series}__{name}": f"max({name}) FILTER (WHERE brand = {literal(series)})"
        for series in CONTEXT_SERIES
        for name in descriptors.drop(*SERIES_KEY).columns
    }
    return aggregate(descriptors, ["region"], **pivot_exprs)


def region_matrix(figures: DataFrame, full_catalog: bool = False) -> Matrix:
    """Build the region feature matrix from each context series' core descriptors or full catalog."""
    if not full_catalog:
        return Matrix.from_columns(compute_region_descriptors(figures), ["region"])
    catalog = build_descriptor_catalog(
        regional_series(figures.filter(panel.IS_CONTEXT)), group=["region"]
    )
    return catalog.side_by_side("brand", CONTEXT_SERIES)


def brand_matrix(figures: DataFrame, full_catalog: bool = False) -> Matrix:
    """Build the brand feature matrix from each long series' core descriptors or full catalog.

    Sequential parsing and pairwise window comparison do not scale to series this long. For
    Lempel-Ziv complexity and the matrix profile, the catalog instead has ``regional_mean__*``:
    the mean of their exact values over the brand's regional series.
    """
    if not full_catalog:
        descriptors = core_descriptors(
            build_brand_series(figures, middle=MEDIAN_QUANTILES)
        )
        return Matrix.from_columns(descriptors, ["brand"])
    brand_catalog, regional_catalog = run_concurrently(
        figures.sparkSession,
        lambda: build_descriptor_catalog(
            build_brand_series(figures), SCALABLE_FAMILIES
        ),
        lambda: build_descriptor_catalog(
            regional_series(figures), SHORT_SERIES_FAMILIES
        ),
    )
    return Matrix.joined(
        [brand_catalog, regional_catalog.means_per(["brand"], "regional_mean__")]
    )


def region_components(figures: DataFrame, full_catalog: bool = False) -> PCAResult:
    """Fit PCA on the region descriptors, naming the top components ``pca_region_<number>``."""
    matrix = region_matrix(figures, full_catalog)
    return fit_pca(matrix, "pca_region_", count=REGION_COMPONENTS)


def brand_components(figures: DataFrame, full_catalog: bool = False) -> PCAResult:
    """Fit PCA on the brand descriptors, naming the top components ``pca_brand_<number>``."""
    matrix = brand_matrix(figures, full_catalog)
    return fit_pca(matrix, "pca_brand_", variance=BRAND_VARIANCE)


def read_sales_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales from ``data_dir`` and average them to one row per key."""
    return panel.average_sales_per_key(Inputs(spark, data_dir)["sales_train"])


def _materialize_sales_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-key sales to avoid re-aggregating on each pass when building a long series."""
    return materialize(read_sales_per_key(spark, data_dir), "figures")


def region_descriptor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region with twelve descriptors for each of its three context series."""
    return compute_region_descriptors(read_sales_per_key(spark, data_dir))


def region_descriptor_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per region with the full descriptor catalog for its three context series."""
    table = StoredTable(spark, output_dir or new_scratch_path(spark, "region-catalog"))
    catalog = region_matrix(read_sales_per_key(spark, data_dir), full_catalog=True)
    return table.replace(catalog.to_columns())


def standardized_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-region z-scores for each non-constant core descriptor with no missing values."""
    matrix = region_matrix(read_sales_per_key(spark, data_dir))
    return project(
        matrix.standardized().to_rows(), ["region"], feature="name", z_score="value"
    )


def region_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's scores on the top ten principal components of the core descriptors."""
    return region_components(read_sales_per_key(spark, data_dir)).to_rows()


def region_catalog_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's scores on the top ten principal components of the full catalog."""
    return region_components(
        read_sales_per_key(spark, data_dir), full_catalog=True
    ).to_rows()


def brand_series_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve core descriptors of each brand's long series."""
    return core_descriptors(
        build_brand_series(
            _materialize_sales_per_key(spark, data_dir), middle=MEDIAN_QUANTILES
        )
    )


def brand_series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each brand's long series at lags 1 to 40."""
    return dependence.autocorrelation_by_lag(
        build_brand_series(_materialize_sales_per_key(spark, data_dir))
    )


def brand_series_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading Fourier magnitudes and Welch power of each brand's long series."""
    return spectral.spectrum(
        build_brand_series(_materialize_sales_per_key(spark, data_dir))
    )


def approx_brand_sample_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sample entropy of each brand's long series."""
    return similarity.sample_entropy(
        build_brand_series(_materialize_sales_per_key(spark, data_dir))
    )


def brand_descriptor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brand with the full descriptor catalog for its long series."""
    return brand_matrix(
        _materialize_sales_per_key(spark, data_dir), full_catalog=True
    ).to_columns()


def brand_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's PCA scores for the core descriptors, retaining 95% of the variance."""
    return brand_components(_materialize_sales_per_key(spark, data_dir)).to_rows()


def brand_catalog_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's PCA scores for the full catalog, retaining 95% of the variance."""
    return brand_components(
        _materialize_sales_per_key(spark, data_dir), full_catalog=True
    ).to_rows()
