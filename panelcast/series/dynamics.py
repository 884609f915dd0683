"""Descriptors of series dynamics: differences, runs, peaks and mass distribution over time."""

from itertools import combinations

from pyspark.sql import DataFrame

from panelcast.functions.sql import array
from panelcast.operators.relational import aggregate, extend, over_clause, explode_rows
from panelcast.series.distribution import with_deciles
from panelcast.series.layout import Series, ahead

# Neighbours on each side of a peak, crossing thresholds, lags of the third-order statistics,
# cumulative mass deciles, and the percentile ranges within which differences are measured.
PEAK_SUPPORTS = (1, 3, 5, 10, 50)
CROSSING_LEVELS = {"minus_one": -1, "zero": 0, "one": 1}
NONLINEAR_LAGS = (1, 2, 3)
DECILE_INDICES = tuple(range(1, 11))
QUANTILE_RANGES = tuple(combinations(range(0, 101, 20), 2))

FIRST_DIFFERENCE_EXPR = f"({ahead(1)} - x)"


def changes(series: Series) -> DataFrame:
    """Compute the magnitude, direction and complexity of changes between consecutive points."""
    diff_norm = f"sqrt(sum({FIRST_DIFFERENCE_EXPR} * {FIRST_DIFFERENCE_EXPR}))"
    return series.aggregate(
        abs_change_sum=f"coalesce(sum(abs({FIRST_DIFFERENCE_EXPR})), 0D)",
        mean_abs_change=f"avg(abs({FIRST_DIFFERENCE_EXPR}))",
        mean_change=f"avg({FIRST_DIFFERENCE_EXPR})",
        mean_second_derivative=f"avg(({ahead(2)} - {ahead(1)} - {FIRST_DIFFERENCE_EXPR}) / 2)",
        complexity=f"coalesce({diff_norm}, 0D)",
        complexity_normalized=f"coalesce(try_divide({diff_norm}, any_value(sigma)), 0D)",
    )


def extrema_locations(series: Series) -> DataFrame:
    """Return the first and last positions of the minimum and maximum, relative to series length."""
    return series.aggregate(
        first_minimum="min(if(x = lo, i, NULL)) / count(*)",
        last_minimum="max(if(x = lo, i + 1, NULL)) / count(*)",
        first_maximum="min(if(x = hi, i, NULL)) / count(*)",
        last_maximum="max(if(x = hi, i + 1, NULL)) / count(*)",
    )


def with_longest_runs(series: Series, **conditions: str) -> Series:
    """Add a column per named condition on x with the longest run length reached in each block.

    A run can span any number of blocks; it starts after the last point that failed the condition.
    """
    last_break_exprs = {
        f"_break_{name}": "array_max(transform(slice(xs, 1, size),"
        f" (x, j) -> if({condition}, NULL, start + j)))"
        for name, condition in conditions.items()
    }
    longest_run_exprs = {name: f"""aggregate(
            slice(xs, 1, size),
            named_struct('now', start - 1 - _break_{name}, 'best', 0L),
            (run, x) -> if({condition},
                named_struct('now', run.now + 1, 'best', greatest(run.best, run.now + 1)),
                named_struct('now', 0L, 'best', run.best)),
            run -> run.best)""" for name, condition in conditions.items()}
    return series.with_carry("max", "-1L", **last_break_exprs).extend(
        **longest_run_exprs
    )


def longest_runs(series: Series) -> DataFrame:
    """Return the lengths of the longest runs strictly above and strictly below the mean."""
    return aggregate(
        with_longest_runs(series, above="x > mu", below="x < mu").blocks,
        series.ids,
        n_points="max(n)",
        longest_above="max(above)",
        longest_below="max(below)",
    )


def peaks_crossings(series: Series) -> DataFrame:
    """Count local maxima for each support size, and level crossings at -1, 0 and 1."""

    def count_peaks(support: int) -> str:
        # Count each peak at the start of its window, so that only lookahead is needed.
        centre = ahead(support)
        return (
            f"count_if(i + {2 * support} < n AND {centre} > x"
            f" AND {centre} > array_max(slice(xs, j + 1, {support}))"
            f" AND {centre} > array_max(slice(xs, j + {support + 2}, {support})))"
        )

    return series.aggregate(
        **{f"peaks_{support}": count_peaks(support) for support in PEAK_SUPPORTS},
        **{
            f"crossings_{name}": f"count_if((x > {level}) != ({ahead(1)} > {level}))"
            for name, level in CROSSING_LEVELS.items()
        },
    )


def nonlinearity(series: Series) -> DataFrame:
    """Compute the C3 nonlinearity and time reversal asymmetry statistics for each ``lag``.

    Both are third-order moments that are 0 for a zero-mean, linear, time-symmetric process.
    """
    lead, double_lead = ahead("lag"), ahead("2 * lag")
    return series.extend(lag=f"explode({array(map(str, NONLINEAR_LAGS))})").aggregate(
        "lag",
        triple_product=f"avg(x * {lead} * {double_lead})",
        reversal_asymmetry=f"avg({lead} * ({double_lead} - x) * ({double_lead} + x))",
    )


def mass_profile(series: Series) -> DataFrame:
    """Compute the index mass quantile and segment energy ratio for each decile (``tenth``).

    ``mass_location`` is the relative position where the cumulative sum of |x| reaches the decile.
    ``energy_share`` is the corresponding segment's fraction of the total sum of squares.
    """
    block_mass = "aggregate(slice(xs, 1, size), 0D, (mass, x) -> mass + abs(x))"
    # The first n % 10 of the ten segments each have one extra point.
    segment = "if(i < (n % 10) * (n div 10 + 1), i div (n div 10 + 1), (i - n % 10) div (n div 10))"
    cumulative_window = over_clause(
        [*series.ids, "start"], "i", "ROWS UNBOUNDED PRECEDING"
    )
    points = extend(
        series.with_sum("mass", "abs(x)")
        .with_carry("sum", "0D", earlier=block_mass)
        .points(),
        reached=f"earlier + sum(abs(x)) {cumulative_window}",
        segment=f"{segment} + 1",
    )
    # A constant series lands exactly on each decile boundary, so allow for floating-point error.
    bounds = {
        f"end_{k}": f"min(if(10 * reached >= ({k} - 1e-13) * mass, i, NULL))"
        for k in DECILE_INDICES
    }
    # The total mass is reached at the last nonzero point, regardless of summation order.
    bounds["end_10"] = "max(if(x != 0, i, NULL))"
    energies = {
        f"energy_{k}": f"sum(if(segment = {k}, x * x, 0))" for k in DECILE_INDICES
    }
    totals = aggregate(
        points, series.ids, n="count(*)", energy="sum(x * x)", **bounds, **energies
    )
    rows = [
        {
            "tenth": str(k),
            "mass_location": f"if(end_10 IS NULL, NULL, (end_{k} + 1) / n)",
            "energy_share": f"try_divide(energy_{k}, energy)",
        }
        for k in DECILE_INDICES
    ]
    return explode_rows(totals, series.ids, rows)


def corridor_changes(series: Series) -> DataFrame:
    """Compute the mean and variance of changes with both endpoints within each quantile range."""
    ranges = array(
        f"named_struct('low', {low}, 'high', {high})" for low, high in QUANTILE_RANGES
    )
    with_ranges = (
        with_deciles(series)
        .extend(corridor=f"explode({ranges})")
        .extend(
            low_percent="corridor.low",
            high_percent="corridor.high",
            bottom="deciles[int(corridor.low / 10)]",
            top="deciles[int(corridor.high / 10)]",
        )
    )
    in_range = f"x BETWEEN bottom AND top AND {ahead(1)} BETWEEN bottom AND top"
    return aggregate(
        extend(
            with_ranges.points(), step=f"if({in_range}, {FIRST_DIFFERENCE_EXPR}, NULL)"
        ),
        [*series.ids, "low_percent", "high_percent"],
        n_steps="count(step)",
        mean_change="coalesce(avg(step), 0D)",
        change_variance="coalesce(var_pop(step), 0D)",
        mean_abs_change="coalesce(avg(abs(step)), 0D)",
        abs_change_variance="coalesce(var_pop(abs(step)), 0D)",
    )
