"""Linear trend descriptors, fitted to raw values or to per-chunk statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.sql import literal, literal_array
from panelcast.functions.statistics import exact_mean, student_t_two_sided
from panelcast.operators.relational import aggregate, extend, project, explode_rows
from panelcast.series.layout import Series

CHUNK_LENGTHS = (5, 10, 50)
CHUNK_STATISTICS = {
    "max": "max(x)",
    "min": "min(x)",
    "mean": exact_mean("x"),
    # Subtract the series minimum so rounding error doesn't make equal chunk variances differ.
    "var": "var_pop(x - lo)",
}

# Each point's contribution to the least-squares slope of x on i; null for a single-point series.
SLOPE_TERM = "try_divide(12 * (i - (n - 1) / 2) * (x - mu), n * (double(n) * n - 1))"


def linear_trend(series: Series) -> DataFrame:
    """Fit a least-squares regression of x on i, with a two-sided t-test for zero slope."""
    # Detrend first to avoid catastrophic cancellation in the residuals of a near-perfect fit.
    points = extend(
        series.with_sum("first_slope", SLOPE_TERM).points(),
        level="x - mu - first_slope * (i - (n - 1) / 2)",
    )
    fits = _fit_lines(points, series.ids, "i", "x", detrended="level")
    p_value = student_t_two_sided("slope / slope_stderr", "double(n_fitted - 2)")
    return project(
        fits,
        [*series.ids, "slope", "intercept", "r", "slope_stderr"],
        p_value="CASE WHEN r IS NULL OR slope_stderr IS NULL THEN NULL"
        f" WHEN slope_stderr = 0 THEN 0D ELSE {p_value} END",
    )


def chunked_trend(series: Series) -> DataFrame:
    """Fit a linear trend to the chunk aggregates for each ``chunk_length`` and ``statistic``."""
    keys = [*series.ids, "chunk_length"]
    points = series.extend(
        chunk_length=f"explode({literal_array(CHUNK_LENGTHS)})"
    ).points()
    chunks = aggregate(
        extend(points, chunk="i div chunk_length"),
        [*keys, "chunk"],
        **{f"chunk_{name}": expr for name, expr in CHUNK_STATISTICS.items()},
    )
    statistics = [
        {"statistic": literal(name), "y": f"chunk_{name}"} for name in CHUNK_STATISTICS
    ]
    unpivoted = explode_rows(chunks, [*keys, "chunk"], statistics)
    fits = _fit_lines(unpivoted, [*keys, "statistic"], "chunk", "y", detrended="y")
    return fits.withColumnRenamed("n_fitted", "n_chunks")


def _fit_lines(
    points: DataFrame, keys: Sequence[str], t: str, y: str, detrended: str
) -> DataFrame:
    """Regress ``y`` on ``t`` per key. ``detrended`` is ``y`` minus any linear function of ``t``."""
    moments = aggregate(
        points,
        keys,
        n_fitted="count(*)",
        mean_t=f"avg({t})",
        mean_y=exact_mean(y),
        flat=f"max({y}) - min({y}) <= 1e-13 * max(abs({y}))",
        var_t=f"var_pop({t})",
        var_y=f"var_pop({y})",
        covariance=f"covar_pop({t}, {y})",
        var_rest=f"var_pop({detrended})",
        covariance_rest=f"covar_pop({t}, {detrended})",
    )
    fits = extend(
        moments,
        slope="try_divide(if(flat, 0D, covariance), var_t)",
        residual="var_rest - try_divide(covariance_rest * covariance_rest, var_t)",
        perfect="flat OR residual <= 1e-14 * var_rest + 1e-28 * (var_y + mean_y * mean_y)",
    )
    return project(
        fits,
        [*keys, "n_fitted", "slope"],
        intercept="mean_y - slope * mean_t",
        r="if(flat, NULL, greatest(-1D, least(1D, try_divide(covariance, sqrt(var_t * var_y)))))",
        slope_stderr="CASE WHEN n_fitted < 3 THEN NULL WHEN perfect THEN 0D"
        " ELSE sqrt(residual / (n_fitted - 2) / var_t) END",
    )
