"""Serial dependence descriptors: autocorrelation, autoregression, stationarity and drift."""

from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from panelcast.functions.arrays import array_function
from panelcast.operators.relational import aggregate, extend, project
from panelcast.series.dynamics import FIRST_DIFFERENCE_EXPR
from panelcast.series.layout import Series, ahead

# Maximum lag reported individually, maximum lag in summary statistics, and the AR model order.
MAX_REPORTED_LAG = 9
MAX_SUMMARY_LAG = 40
AUTOREGRESSION_ORDER = 10
DRIFT_BINS = 30

# A system is singular if its smallest pivot or eigenvalue is below this relative tolerance.
_SINGULARITY_TOLERANCE = 1e-12


def compute_autocorrelations(series: Series, max_lag: int) -> DataFrame:
    """Return each series' length ``n`` and autocorrelation array ``acf`` for lags 0..max_lag.

    Entries are null for lags >= n and for constant series.
    """
    moments = series.summed("products", _lag_products("xs", "size", "mu", str(max_lag)))
    covariance = "if(lag < n, product / (n - lag), NULL)"
    acf_expr = f"transform(products, (product, lag) -> try_divide({covariance}, products[0] / n))"
    return project(moments, [*series.ids, "n"], acf=acf_expr)


def autocorrelation_by_lag(series: Series, max_lag: int = MAX_SUMMARY_LAG) -> DataFrame:
    """Return one row per series and ``lag`` >= 1, for lags with at least one pair of points."""
    lags = _explode_by_lag(compute_autocorrelations(series, max_lag)).filter(
        "lag BETWEEN 1 AND n - 1"
    )
    return project(lags, [*series.ids, "lag"], n_pairs="n - lag", autocorrelation="r")


def autocorrelation(series: Series) -> DataFrame:
    """Compute the ACF at lags 0-9, and its mean, median and variance over lags 1-40."""
    summary_acf = f"array_compact(slice(acf, 2, {MAX_SUMMARY_LAG}))"
    acf_df = extend(
        compute_autocorrelations(series, MAX_SUMMARY_LAG), later=summary_acf
    )
    low, high = (
        f"get(sort_array(later), int((size(later) - {offset}) / 2))"
        for offset in (1, 0)
    )

    def mean_expr(term: str) -> str:
        return f"try_divide(aggregate(later, 0D, (total, r) -> total + {term}), size(later))"

    return project(
        acf_df,
        series.ids,
        **{f"acf_{lag}": f"acf[{lag}]" for lag in range(MAX_REPORTED_LAG + 1)},
        acf_mean=mean_expr("r"),
        acf_median=f"({low} + {high}) / 2",
        acf_variance=mean_expr("(r - acf_mean) * (r - acf_mean)"),
    )


def partial_autocorrelation(series: Series) -> DataFrame:
    """Compute the PACF (last Yule-Walker coefficient) per ``lag`` by Durbin-Levinson recursion."""
    # If an order has no solution, its null propagates to all higher orders.
    explained = "aggregate(transform(fit.phi, (p, m) -> p * acf[k - 1 - m]), 0D, (a, b) -> a + b)"
    is_solvable = f"k < n div 2 AND abs(fit.error) > {_SINGULARITY_TOLERANCE}"
    reflection = f"if({is_solvable}, (acf[k] - {explained}) / fit.error, NULL)"
    # Without the cast, Spark infers non-nullable accumulator fields and reads a null as 0.
    state_schema = "struct<phi: array<double>, error: double, partial: array<double>>"
    pacf_expr = f"""aggregate(
        sequence(1, {MAX_REPORTED_LAG}),
        CAST(struct(array(), 1D, array()) AS {state_schema}),
        (fit, k) -> transform(array({reflection}), last -> named_struct(
            'phi', concat(zip_with(fit.phi, reverse(fit.phi), (p, q) -> p - last * q), array(last)),
            'error', fit.error * (1 - last * last),
            'partial', concat(fit.partial, array(last))))[0],
        fit -> fit.partial)"""
    pacf_df = compute_autocorrelations(series, MAX_REPORTED_LAG).selectExpr(
        "*", f"posexplode({pacf_expr}) AS (slot, value)"
    )
    return project(pacf_df, series.ids, lag="slot + 1", partial_autocorrelation="value")


def autoregression(series: Series, order: int = AUTOREGRESSION_ORDER) -> DataFrame:
    """Fit an autoregressive model of the given ``order``, with an intercept, by least squares.

    Spark sums the cross products. Values are mean-centred to limit floating-point cancellation.
    """
    products = _cross_products("xs", "size", "mu", str(order))
    sums = series.summed("products", products).withColumnRenamed("n", "n_points")
    fitted = sums.withColumn("fit", _solve_autoregression("products", "mu"))
    names = ["intercept", *(f"ar_{lag}" for lag in range(1, order + 1))]
    coefficients = {
        name: f"if(n_points >= {2 * order + 2}, fit[{index}], NULL)"
        for index, name in enumerate(names)
    }
    return project(fitted, [*series.ids, "n_points"], **coefficients)


def dickey_fuller(series: Series) -> DataFrame:
    """Compute the augmented Dickey-Fuller test statistic with one lag.

    The first difference is regressed on the lagged level and the lagged difference.
    """
    observations = extend(
        series.points(),
        step=f"{ahead(2)} - {ahead(1)}",
        level=f"if(i + 2 < n, {ahead(1)} - mu, NULL)",
        earlier=f"if(i + 2 < n, {FIRST_DIFFERENCE_EXPR}, NULL)",
    )
    moments = aggregate(
        observations,
        series.ids,
        n_observations="count(step)",
        step_square="avg(step * step)",
        var_s="var_pop(step)",
        var_l="var_pop(level)",
        var_e="var_pop(earlier)",
        cov_le="covar_pop(level, earlier)",
        cov_ls="covar_pop(level, step)",
        cov_es="covar_pop(earlier, step)",
    )
    fitted = extend(
        moments,
        determinant="var_l * var_e - cov_le * cov_le",
        solvable=f"n_observations > 3 AND determinant > {_SINGULARITY_TOLERANCE} * var_l * var_e"
        f" AND var_e > {_SINGULARITY_TOLERANCE**2} * var_l",
        gamma="if(solvable, (cov_ls * var_e - cov_es * cov_le) / determinant, NULL)",
        beta="if(solvable, (cov_es * var_l - cov_ls * cov_le) / determinant, NULL)",
        residual="var_s - gamma * cov_ls - beta * cov_es",
    )
    std_error = "sqrt(residual / (n_observations - 3) * var_e / determinant)"
    return project(
        fitted,
        [*series.ids, "n_observations", "gamma"],
        statistic=f"if(residual > 1e-12 * step_square, try_divide(gamma, {std_error}), NULL)",
    )


def drift_fit(series: Series) -> DataFrame:
    """Fit a cubic drift function and return its coefficients and largest fixed point.

    The mean first difference is regressed on the mean level across quantile bins.
    """
    quantiles = [Fraction(edge, DRIFT_BINS) for edge in range(DRIFT_BINS + 1)]
    with_edges = series.with_quantiles("edges", quantiles, skip_last=1).extend(
        usable=f"n >= 5 AND size(array_distinct(edges)) = {len(quantiles)}"
    )
    # Binary search for the bin index: the number of interior edges below x.
    points = extend(with_edges.points(), bin="if(usable AND i < n - 1, 0, NULL)")
    for bit in reversed(range(DRIFT_BINS.bit_length())):
        points = extend(
            points, bin=f"bin + if(get(edges, bin + {2**bit}) < x, {2**bit}, 0)"
        )
    bin_means = aggregate(
        points,
        [*series.ids, "bin"],
        level="avg(x)",
        step=f"avg({FIRST_DIFFERENCE_EXPR})",
    )
    sorted_bins = (
        "sort_array(collect_list(struct(level, step)) FILTER (WHERE bin IS NOT NULL))"
    )
    fitted = aggregate(bin_means, series.ids, bins=sorted_bins).withColumn(
        "fit", _fit_cubic("bins.level", "bins.step")
    )
    names = ("c3", "c2", "c1", "c0", "fixed_point")
    return project(
        fitted, series.ids, **{name: f"fit[{i}]" for i, name in enumerate(names)}
    )


def _explode_by_lag(autocorrelations: DataFrame) -> DataFrame:
    return autocorrelations.selectExpr("*", "posexplode_outer(acf) AS (lag, r)")


def _build_centred_windows(
    values: np.ndarray, n_windows: np.ndarray, mean: np.ndarray, lookahead: int
) -> np.ndarray:
    """Build mean-centred, zero-padded sliding windows of ``lookahead + 1`` points.

    Windows after the first ``n_windows`` in each block are set to zero.
    """
    padded = np.pad(values - mean[:, None], ((0, 0), (0, lookahead)))
    window_mask = np.arange(values.shape[1]) < n_windows[:, None]
    return sliding_window_view(padded, lookahead + 1, axis=1) * window_mask[:, :, None]


@array_function
def _lag_products(
    values: np.ndarray, size: np.ndarray, mean: np.ndarray, max_lag: np.ndarray
) -> np.ndarray:
    """Compute each block's partial sum of mean-centred products at each lag."""
    windows = _build_centred_windows(values, size, mean, max_lag[0])
    return (windows[:, :, :1] * windows).sum(axis=1)


@array_function
def _cross_products(
    values: np.ndarray, size: np.ndarray, mean: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of each block's partial Gram matrix of (1, lags, target)."""
    n_windows = np.minimum(size, values.shape[1] - order)
    reversed_windows = _build_centred_windows(values, n_windows, mean, order[0])[
        :, :, ::-1
    ]
    intercept = np.arange(values.shape[1]) < n_windows[:, None]
    terms = np.dstack(
        [intercept, reversed_windows[:, :, 1:], reversed_windows[:, :, 0]]
    )
    rows, columns = np.triu_indices(terms.shape[2])
    return (terms.transpose(0, 2, 1) @ terms)[:, rows, columns]


@array_function
def _solve_autoregression(products: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Solve the normal equations, given the upper triangle of the (1, lags, target) Gram matrix."""
    size = int(np.sqrt(2 * products.shape[1]))
    upper = np.triu_indices(size)
    gram = np.empty((len(products), size, size))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
    norms = np.sqrt(np.einsum("sii->si", gram)[:, :-1])
    norms[~(norms > 0)] = 1
    scaled = np.nan_to_num(gram[:, :-1, :-1] / norms[:, :, None] / norms[:, None, :])
    is_singular = np.linalg.eigvalsh(scaled)[:, 0] < _SINGULARITY_TOLERANCE
    scaled[is_singular] = np.eye(size - 1)
    coefficients = (
        np.linalg.solve(scaled, (gram[:, :-1, -1] / norms)[:, :, None])[:, :, 0] / norms
    )
    coefficients[:, 0] += mean * (1 - coefficients[:, 1:].sum(axis=1))
    coefficients[is_singular] = np.nan
    return coefficients


@array_function
def _fit_cubic(levels: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Fit a cubic and return its coefficients (highest degree first) and largest real root."""
    fits = np.full((len(levels), 5), np.nan)
    if levels.shape[1] < 4:
        return fits
    # Rescale the levels to [-1, 1] to keep the Vandermonde matrix well conditioned.
    centre = (levels[:, -1] + levels[:, 0]) / 2
    radius = (levels[:, -1] - levels[:, 0]) / 2
    powers = ((levels - centre[:, None]) / radius[:, None])[:, :, None] ** np.arange(
        3, -1, -1
    )
    cubics = (np.linalg.pinv(powers) @ steps[:, :, None])[:, :, 0]
    cubics[
        np.abs(cubics)
        < _SINGULARITY_TOLERANCE * np.abs(steps).max(axis=1, keepdims=True)
    ] = 0
    a, b, c, d = (cubics / radius[:, None] ** np.arange(3, -1, -1)).T
    fits[:, 0], fits[:, 1] = a, b - 3 * a * centre
    fits[:, 2] = c - centre * (2 * b - 3 * a * centre)
    fits[:, 3] = d - centre * (c - centre * (b - a * centre))
    fits[:, 4] = centre + radius * _find_largest_real_roots(cubics)
    return fits


def _find_largest_real_roots(cubics: np.ndarray) -> np.ndarray:
    """Find each polynomial's largest real root via its companion matrix, batched by degree."""
    largest_roots = np.full(len(cubics), np.nan)
    degrees = ((cubics != 0) * np.arange(3, -1, -1)).max(axis=1)
    for degree in (1, 2, 3):
        coefficients = cubics[degrees == degree, 3 - degree :]
        companions = np.tile(np.eye(degree, k=-1), (len(coefficients), 1, 1))
        companions[:, 0] = -coefficients[:, 1:] / coefficients[:, :1]
        roots = np.linalg.eigvals(companions)
        real_roots = np.where(roots.imag == 0, roots.real, np.nan)
        largest_roots[degrees == degree] = np.fmax.reduce(real_roots, axis=1)
    return largest_roots
