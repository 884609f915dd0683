"""One query per descriptor family, over the monthly series of every region and brand."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import SERIES_KEY
from panelcast.operators.partitions import has_large_splits, limit_split_size
from panelcast.plans import panel
from panelcast.plans.descriptors import regional_series
from panelcast.series import (
    complexity,
    dependence,
    distribution,
    dynamics,
    similarity,
    spectral,
    trends,
)
from panelcast.series.layout import ShortSeries
from panelcast.sources.inputs import Inputs


def _read_series(spark: SparkSession, data_dir: str) -> ShortSeries:
    """Read the regional series, eagerly for large files because splits are sized at run time."""
    sales = Inputs(spark, data_dir)["sales_train"]
    if not has_large_splits(sales):
        return regional_series(panel.average_sales_per_key(sales))
    # Materializing adds a shuffle. Partitioning by series key before averaging saves one.
    with limit_split_size(sales):
        return regional_series(panel.average_sales_per_key(sales, SERIES_KEY)).settled()


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, level and energy statistics of each regional series."""
    return distribution.summary(_read_series(spark, data_dir))


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion, skewness and kurtosis of each regional series."""
    return distribution.moments(_read_series(spark, data_dir))


def series_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine exact deciles of each regional series."""
    return distribution.deciles(_read_series(spark, data_dir))


def series_shape_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag large standard deviation and symmetry in each regional series at 19 thresholds."""
    return distribution.shape_flags(_read_series(spark, data_dir))


def series_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each regional series' values relative to its mean, zero and tail thresholds."""
    return distribution.threshold_counts(_read_series(spark, data_dir))


def series_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate values in each regional series, a sign of constant or copied data."""
    return distribution.repeats(_read_series(spark, data_dir))


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude, direction and roughness of each regional series' first differences."""
    return dynamics.changes(_read_series(spark, data_dir))


def series_extrema_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last positions of each regional series' minimum and maximum."""
    return dynamics.extrema_locations(_read_series(spark, data_dir))


def series_longest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regional series' longest run lengths above and below its mean."""
    return dynamics.longest_runs(_read_series(spark, data_dir))


def series_peaks_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each regional series' peaks at five window sizes and its crossings of -1, 0 and 1."""
    return dynamics.peaks_crossings(_read_series(spark, data_dir))


def series_nonlinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute third-order nonlinearity and time-reversal asymmetry for each regional series."""
    return dynamics.nonlinearity(_read_series(spark, data_dir))


def series_mass_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mass quantile positions and per-segment energy shares for each regional series."""
    return dynamics.mass_profile(_read_series(spark, data_dir))


def series_corridor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each regional series' changes within its quantile bands, to exclude outliers."""
    return dynamics.corridor_changes(_read_series(spark, data_dir))


def series_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each regional series and test the significance of its slope."""
    return trends.linear_trend(_read_series(spark, data_dir))


def series_chunked_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trends to the per-chunk maximum, minimum, mean and variance of each regional series."""
    return trends.chunked_trend(_read_series(spark, data_dir))


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of each regional series."""
    return dependence.autocorrelation(_read_series(spark, data_dir))


def series_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each regional series."""
    return dependence.partial_autocorrelation(_read_series(spark, data_dir))


def series_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model of order 10 to each regional series."""
    return dependence.autoregression(_read_series(spark, data_dir))


def series_dickey_fuller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Dickey-Fuller unit-root test on each regional series to check stationarity."""
    return dependence.dickey_fuller(_read_series(spark, data_dir))


def series_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each regional series' drift as a cubic in its level and find the fixed point."""
    return dependence.drift_fit(_read_series(spark, data_dir))


def series_fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading Fourier terms of each regional series to capture seasonality."""
    return spectral.fourier_terms(_read_series(spark, data_dir))


def series_spectral_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spectral centroid, spread, skewness and kurtosis of each regional series."""
    return spectral.spectral_shape(_read_series(spark, data_dir))


def series_spectral_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Welch power spectral density and spectral entropy of each regional series."""
    return spectral.spectral_density(_read_series(spark, data_dir))


def series_wavelet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Ricker wavelet coefficients for the first points of each regional series."""
    return spectral.wavelet(_read_series(spark, data_dir))


def series_histogram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value entropy, permutation entropy and Benford fit of each regional series."""
    return complexity.histogram_stats(_read_series(spark, data_dir))


def series_lz_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lempel-Ziv complexity of each regional series at five resolutions."""
    return complexity.lz_complexity(_read_series(spark, data_dir))


def series_template_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each regional series' predictability with sample and approximate entropy."""
    return similarity.template_entropy(_read_series(spark, data_dir))


def series_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matrix profile features for each regional series, using a 12-month window."""
    return similarity.matrix_profile(_read_series(spark, data_dir))
