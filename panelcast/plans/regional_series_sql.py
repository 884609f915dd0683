"""DuckDB SQL equivalents of the simpler queries in :mod:`panelcast.plans.regional_series`."""

from panelcast.plans.descriptors_sql import REGIONAL_POINTS

_SERIES_WINDOW = "PARTITION BY region, brand ORDER BY i"


def _aggregate_series_sql(
    columns: str, subquery: str = REGIONAL_POINTS, extra_keys: str = ""
) -> str:
    keys = f"region, brand, {extra_keys}" if extra_keys else "region, brand"
    return f"SELECT {keys}, {columns} FROM ({subquery}) GROUP BY {keys}"


def _add_columns_sql(columns: str, subquery: str = REGIONAL_POINTS) -> str:
    return f"SELECT *, {columns} FROM ({subquery})"


SERIES_SUMMARY = _aggregate_series_sql("""
    count(*) AS n_points, sum(x) AS total, avg(x) AS mean, min(x) AS minimum, max(x) AS maximum,
    sum(x * x) AS energy, sqrt(avg(x * x)) AS root_mean_square
""")

SERIES_MOMENTS = _aggregate_series_sql(
    """
    max(sigma * sigma) AS variance, max(sigma) AS standard_deviation,
    max(sigma / nullif(mu, 0)) AS variation_coefficient,
    avg(pow(z, 3) * sqrt(n * (n - 1)) / (n - 2)) FILTER (n > 2) AS skewness,
    avg(((n + 1) * (pow(z, 4) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))) FILTER (n > 3) AS kurtosis
    """,
    _add_columns_sql("(x - mu) / nullif(sigma, 0) AS z"),
)

SERIES_DECILES = _aggregate_series_sql(
    ", ".join(f"quantile_cont(x, 0.{decile}) AS q{decile}0" for decile in range(1, 10))
)

SERIES_SHAPE_FLAGS = _aggregate_series_sql(
    """
    max(sigma) > r_percent / 100 * max(hi - lo) AS large_deviation,
    abs(max(mu) - median(x)) < r_percent / 100 * max(hi - lo) AS looks_symmetric,
    max(sigma * sigma > sigma) AS variance_above_deviation
    """,
    _add_columns_sql("unnest(range(5, 100, 5))::INTEGER AS r_percent"),
    "r_percent",
)

_TAIL_SHARES = ", ".join(
    f"count(*) FILTER (abs(x - mu) > {multiple} * sigma * (1 + 1e-12)) / count(*)"
    f" AS beyond_{multiple.replace('.', '_')}_sigma"
    for multiple in ("0.5", "1", "1.5", "2", "2.5", "3", "5", "6", "7", "10")
)

SERIES_THRESHOLD_COUNTS = _aggregate_series_sql(f"""
    count(*) FILTER (x > mu) AS n_above_mean, count(*) FILTER (x < mu) AS n_below_mean,
    count(*) FILTER (x = -1) AS n_minus_one, count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x = 1) AS n_one, count(*) FILTER (x >= -1 AND x < 1) AS n_in_unit_range,
    count(*) FILTER (x >= 0) / count(*) AS share_nonnegative,
    count(*) FILTER (x <= 0) / count(*) AS share_nonpositive,
    {_TAIL_SHARES}
""")

SERIES_REPEATS = _aggregate_series_sql(
    """
    bool_or(repeated) AS has_repeat,
    bool_or(repeated AND x = lo) AS minimum_repeats,
    bool_or(repeated AND x = hi) AS maximum_repeats,
    count(DISTINCT x) FILTER (repeated) / count(DISTINCT x) AS repeated_value_share,
    count(*) FILTER (repeated) / count(*) AS repeated_point_share,
    coalesce(sum(DISTINCT x) FILTER (repeated), 0) AS repeated_value_sum,
    coalesce(sum(x) FILTER (repeated), 0) AS repeated_point_sum,
    count(DISTINCT x) / count(*) AS distinct_share
    """,
    _add_columns_sql("count(*) OVER (PARTITION BY region, brand, x) > 1 AS repeated"),
)

SERIES_CHANGES = _aggregate_series_sql(
    """
    coalesce(sum(abs(step)), 0) AS abs_change_sum, avg(abs(step)) AS mean_abs_change,
    avg(step) AS mean_change, avg((next_step - step) / 2) AS mean_second_derivative,
    sqrt(coalesce(sum(step * step), 0)) AS complexity,
    coalesce(complexity / nullif(max(sigma), 0), 0) AS complexity_normalized
    """,
    _add_columns_sql(f"lead(step) OVER ({_SERIES_WINDOW}) AS next_step"),
)

SERIES_EXTREMA_LOCATIONS = _aggregate_series_sql("""
    min(i / n) FILTER (x = lo) AS first_minimum, max((i + 1) / n) FILTER (x = lo) AS last_minimum,
    min(i / n) FILTER (x = hi) AS first_maximum, max((i + 1) / n) FILTER (x = hi) AS last_maximum
""")

SERIES_LONGEST_RUNS = _aggregate_series_sql("""
    count(*) AS n_points,
    max(if(x > mu, run_length, 0)) AS longest_above, max(if(x < mu, run_length, 0)) AS longest_below
""")

_SUPPORTS = (1, 3, 5, 10, 50)

SERIES_PEAKS_CROSSINGS = _aggregate_series_sql(
    f"""
    {", ".join(f"count(*) FILTER (is_peak_{s}) AS peaks_{s}" for s in _SUPPORTS)},
    count(*) FILTER ((x > -1) != (next_x > -1)) AS crossings_minus_one,
    count(*) FILTER ((x > 0) != (next_x > 0)) AS crossings_zero,
    count(*) FILTER ((x > 1) != (next_x > 1)) AS crossings_one
    """,
    _add_columns_sql(
        ", ".join(
            f"i >= {s} AND i < n - {s} AND x > max(x) OVER ({_SERIES_WINDOW}"
            f" ROWS BETWEEN {s} PRECEDING AND {s} FOLLOWING EXCLUDE CURRENT ROW) AS is_peak_{s}"
            for s in _SUPPORTS
        )
    ),
)

_WITH_VALUES = _add_columns_sql(
    f"list(x) OVER ({_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS xs"
)

SERIES_AUTOCORRELATION = _aggregate_series_sql(
    f"""
    {", ".join(f"max(r) FILTER (lag = {lag}) AS acf_{lag}" for lag in range(10))},
    avg(r) FILTER (lag > 0) AS acf_mean, median(r) FILTER (lag > 0) AS acf_median,
    var_pop(r) FILTER (lag > 0) AS acf_variance
    """,
    _aggregate_series_sql(
        "avg((x - mu) * (xs[i + 1 + lag] - mu) / nullif(sigma * sigma, 0)) AS r",
        _add_columns_sql("unnest(range(41)) AS lag", _WITH_VALUES),
        "lag",
    ),
)

SERIES_NONLINEARITY = _aggregate_series_sql(
    """
    avg(x * xs[i + 1 + lag] * xs[i + 1 + 2 * lag]) AS triple_product,
    avg(xs[i + 1 + lag] * (pow(xs[i + 1 + 2 * lag], 2) - x * x)) AS reversal_asymmetry
    """,
    _add_columns_sql("unnest([1, 2, 3]) AS lag", _WITH_VALUES),
    "lag",
)

SERIES_MASS_PROFILE = _aggregate_series_sql(
    """
    min((i + 1) / n) FILTER (mass > 0 AND 10 * reached >= tenth * mass) AS mass_location,
    sum(if(segment = tenth, x * x, 0)) / nullif(sum(x * x), 0) AS energy_share
    """,
    _add_columns_sql(
        "unnest(range(1, 11))::INTEGER AS tenth",
        _add_columns_sql(f"""
            ntile(10) OVER ({_SERIES_WINDOW}) AS segment,
            sum(abs(x)::DECIMAL(30, 10)) OVER ({_SERIES_WINDOW}) AS reached,
            sum(abs(x)::DECIMAL(30, 10)) OVER (PARTITION BY region, brand) AS mass
        """),
    ),
    "tenth",
)
