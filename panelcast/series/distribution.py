"""Order-independent descriptors of a series' value distribution."""

from fractions import Fraction

from pyspark.sql import DataFrame

from panelcast.functions.sql import literal, literal_array
from panelcast.operators.relational import aggregate, project
from panelcast.series.layout import Series

# Thresholds as percentages of a series' range, and as multiples of its standard deviation.
RANGE_PERCENTS = tuple(range(5, 100, 5))
SIGMA_MULTIPLES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 5.0, 6.0, 7.0, 10.0)


def with_deciles(series: Series) -> Series:
    """Add the block column ``deciles`` (quantiles 0, 0.1, ..., 1) if it is not already present."""
    if "deciles" in series.blocks.columns:
        return series
    return series.with_quantiles(
        "deciles", [Fraction(decile, 10) for decile in range(11)]
    )


def summary(series: Series) -> DataFrame:
    """Compute the count, sum, mean, minimum, maximum, energy and root mean square."""
    return series.aggregate(
        n_points="count(*)",
        total="sum(x)",
        mean="any_value(mu)",
        minimum="min(x)",
        maximum="max(x)",
        energy="sum(x * x)",
        root_mean_square="sqrt(avg(x * x))",
    )


def moments(series: Series) -> DataFrame:
    """Compute population dispersion statistics, and bias-corrected skewness and excess kurtosis."""
    z = "try_divide(x - mu, sigma)"
    stats = series.aggregate(
        n="double(count(*))",
        mu="any_value(mu)",
        sigma="any_value(sigma)",
        variance="avg((x - mu) * (x - mu))",
        third=f"avg({z} * {z} * {z})",
        fourth=f"avg({z} * {z} * {z} * {z})",
    )
    return project(
        stats,
        [*series.ids, "variance"],
        standard_deviation="sigma",
        variation_coefficient="try_divide(sigma, mu)",
        skewness="if(n < 3, NULL, third * sqrt(n * (n - 1)) / (n - 2))",
        kurtosis="if(n < 4, NULL, ((n + 1) * (fourth - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)))",
    )


def deciles(series: Series) -> DataFrame:
    """Compute the nine exact deciles using linear interpolation."""
    columns = {f"q{10 * decile}": f"deciles[{decile}]" for decile in range(1, 10)}
    return project(with_deciles(series).heads(), series.ids, **columns)


def shape_flags(series: Series) -> DataFrame:
    """Compute dispersion and symmetry flags for each threshold, ``r_percent`` of the range.

    Checks whether the standard deviation is above the threshold and |mean - median| is below it.
    """
    expanded = with_deciles(series).extend(median="deciles[5]")
    expanded = expanded.extend(r_percent=f"explode({literal_array(RANGE_PERCENTS)})")
    threshold = "r_percent / 100 * (hi - lo)"
    return project(
        expanded.heads(),
        [*series.ids, "r_percent"],
        large_deviation=f"sigma > {threshold}",
        looks_symmetric=f"abs(mu - median) < {threshold}",
        variance_above_deviation="sigma > 1",
    )


def threshold_counts(series: Series) -> DataFrame:
    """Compute point counts and fractions relative to the mean, -1, 0, 1 and sigma thresholds."""

    def fraction_beyond(n_sigmas: float) -> str:
        # Points often lie exactly on a threshold (e.g. any two-point series at one sigma), so use
        # a tolerance to avoid counting them because of floating-point error.
        threshold = f"{literal(n_sigmas)} * sigma"
        return f"avg(int(abs(x - mu) - {threshold} > 1e-14 * (abs(mu) + {threshold})))"

    return series.aggregate(
        n_above_mean="count_if(x > mu)",
        n_below_mean="count_if(x < mu)",
        n_minus_one="count_if(x = -1)",
        n_zero="count_if(x = 0)",
        n_one="count_if(x = 1)",
        n_in_unit_range="count_if(x >= -1 AND x < 1)",
        share_nonnegative="avg(int(x >= 0))",
        share_nonpositive="avg(int(x <= 0))",
        **{
            f"beyond_{r:g}_sigma".replace(".", "_"): fraction_beyond(r)
            for r in SIGMA_MULTIPLES
        },
    )


def repeats(series: Series) -> DataFrame:
    """Compute duplicate value statistics for each series."""
    value_counts = series.aggregate(
        "x", times="count(*)", is_lo="max(x = lo)", is_hi="max(x = hi)"
    )
    return aggregate(
        value_counts,
        series.ids,
        has_repeat="max(times > 1)",
        minimum_repeats="max(times > 1 AND is_lo)",
        maximum_repeats="max(times > 1 AND is_hi)",
        repeated_value_share="avg(int(times > 1))",
        repeated_point_share="sum(if(times > 1, times, 0)) / sum(times)",
        repeated_value_sum="sum(if(times > 1, x, 0))",
        repeated_point_sum="sum(if(times > 1, x * times, 0))",
        distinct_share="count(*) / sum(times)",
    )
