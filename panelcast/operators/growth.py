"""Exponential growth curves ``a * exp(b * t)`` fitted to monthly values, one per series.

The input has at most one row per series and valid month. Only positive values are fitted, and
``t`` is the number of calendar months since the first positive value.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.arrays import array_function
from panelcast.functions.calendar import month_index
from panelcast.functions.sql import quote
from panelcast.operators.relational import aggregate, project

MAX_RATE = 0.5
MIN_POINTS = 3
_BISECTIONS = 40


def fit_log_linear_growth(
    df: DataFrame, keys: Sequence[str], month: str, value_col: str
) -> DataFrame:
    """Fit each series by least squares in log space, returning ``n_points``, ``a`` and ``b``."""
    value_col = quote(value_col)
    points_df = project(
        df,
        keys,
        _t=f"if({value_col} > 0, {month_index(quote(month))}, NULL)",
        _y=f"ln({value_col})",
    )
    return aggregate(
        points_df,
        keys,
        n_points="count(_t)",
        a="exp(avg(_y) - regr_slope(_y, _t) * (avg(_t) - min(_t)))",
        b="regr_slope(_y, _t)",
    )


def fit_least_squares_growth(
    df: DataFrame, keys: Sequence[str], month: str, value_col: str
) -> DataFrame:
    """Return ``n_points`` and the ``a`` and ``b`` that minimize ``squared_error`` for each series.

    ``abs(b)`` is bounded by ``MAX_RATE``. The fit is null with fewer than ``MIN_POINTS`` points.
    """
    value_col = quote(value_col)
    point_expr = (
        f"named_struct('t', {month_index(quote(month))}, 'y', double({value_col}))"
    )
    series_df = aggregate(
        df.filter(f"{value_col} > 0"),
        keys,
        n_points="count(*)",
        _points=f"sort_array(collect_list({point_expr}))",
    )
    fitted_df = series_df.withColumn("_fit", _best_curve("_points.y", "_points.t"))
    return project(
        fitted_df,
        [*keys, "n_points"],
        a="_fit[0]",
        b="_fit[1]",
        squared_error="_fit[2]",
    )


@array_function
def _best_curve(y: np.ndarray, month: np.ndarray) -> np.ndarray:
    """Fit each series by searching over the rate only, since the optimal ``a`` has a closed form.

    The error can have several local minima. A grid search brackets them, bisection refines each
    one, and the best fit is selected from these minima and the two rate bounds.
    """
    if y.shape[1] < MIN_POINTS:
        return np.full((len(y), 3), np.nan)
    t = (month - month[:, :1]).astype(float)
    # Longer series are more sensitive to rate changes near zero, so the grid is denser there.
    grid_bound = np.arcsinh(MAX_RATE * t.max())
    grid = (
        np.sinh(np.linspace(-grid_bound, grid_bound, 33 + int(16 * grid_bound)))
        / t.max()
    )
    grid = grid.clip(-MAX_RATE, MAX_RATE)
    decreasing = np.stack(
        [_is_error_decreasing(y, t, np.full(len(y), rate)) for rate in grid], axis=1
    )
    series_index, grid_index = np.nonzero(decreasing[:, :-1] & ~decreasing[:, 1:])
    low, high = grid[grid_index], grid[grid_index + 1]
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        decreasing_at_mid = _is_error_decreasing(y[series_index], t[series_index], mid)
        low = np.where(decreasing_at_mid, mid, low)
        high = np.where(decreasing_at_mid, high, mid)

    series_index = np.concatenate([series_index, np.tile(np.arange(len(y)), 2)])
    rate = np.concatenate([high, np.repeat([-MAX_RATE, MAX_RATE], len(y))])
    curve = _fit_curve_at_rate(y[series_index], t[series_index], rate)
    error = np.square(y[series_index] - curve).sum(axis=1)
    sort_order = np.lexsort((error, series_index))
    best_index = sort_order[np.unique(series_index[sort_order], return_index=True)[1]]
    return np.column_stack([curve[best_index, 0], rate[best_index], error[best_index]])


def _fit_curve_at_rate(y: np.ndarray, t: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Return the least-squares curve for each rate, shifting exponents to avoid overflow."""
    exponent = rate[:, None] * t
    basis = np.exp(exponent - exponent.max(axis=1, keepdims=True))
    return basis * ((y * basis).sum(axis=1) / np.square(basis).sum(axis=1))[:, None]


def _is_error_decreasing(y: np.ndarray, t: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Return whether the squared error has a negative derivative at ``rate``."""
    curve = _fit_curve_at_rate(y, t, rate)
    return ((y - curve) * curve * t).sum(axis=1) > 0
