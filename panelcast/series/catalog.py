"""Descriptor sets with one row per series: twelve core descriptors, or the full catalog."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame

from panelcast.functions.sql import array, double_array, literal, literal_array
from panelcast.operators.matrix import Matrix
from panelcast.operators.relational import aggregate, project
from panelcast.series import (
    complexity,
    dependence,
    distribution,
    dynamics,
    similarity,
    spectral,
    trends,
)
from panelcast.series.layout import LongSeries, Series, ahead
from panelcast.session import map_concurrently
from panelcast.sources.scratch import cached, materialize

MEDIAN_QUANTILES = (Fraction(1, 2),)


def core_descriptors(series: Series) -> DataFrame:
    """Compute twelve level, dispersion, trend and persistence descriptors in a single pass."""
    if "middle" not in series.blocks.columns:
        series = series.with_quantiles("middle", MEDIAN_QUANTILES)
    with_runs = dynamics.with_longest_runs(series, above="x > mu")
    return with_runs.aggregate(
        length="count(*)",
        mean="any_value(mu)",
        median="any_value(middle[0])",
        minimum="min(x)",
        maximum="max(x)",
        standard_deviation="any_value(sigma)",
        variation_coefficient="try_divide(any_value(sigma), any_value(mu))",
        mean_abs_change=f"avg(abs({dynamics.FIRST_DIFFERENCE_EXPR}))",
        trend_slope=f"sum({trends.SLOPE_TERM})",
        autocorrelation_1=f"try_divide(avg((x - mu) * ({ahead(1)} - mu)), avg(sigma * sigma))",
        longest_above_mean="max(above)",
        first_maximum="min(if(x = hi, i, NULL)) / count(*)",
    )


@dataclass(frozen=True)
class Family:
    """A descriptor function and the layout of its output in the catalog.

    ``compute`` returns at most one row per series and parameter combination in ``grid``. Each
    combination has one value per column in ``axes``. ``long_name`` overrides the family name for
    long series, where the result is an estimate.
    """

    compute: Callable[[Series], DataFrame]
    axes: tuple[str, ...] = ()
    grid: tuple[tuple, ...] = ((),)
    leave_out: tuple[str, ...] = ()
    long_name: str | None = None


def _build_param_grid(*values: Iterable) -> tuple[tuple, ...]:
    return tuple(product(*values))


# Families that support series of any length.
SCALABLE_FAMILIES = (
    Family(distribution.summary),
    Family(distribution.moments),
    Family(distribution.deciles),
    Family(
        distribution.shape_flags,
        ("r_percent",),
        _build_param_grid(distribution.RANGE_PERCENTS),
    ),
    Family(distribution.threshold_counts),
    Family(distribution.repeats),
    Family(dynamics.changes),
    Family(dynamics.extrema_locations),
    Family(dynamics.longest_runs, leave_out=("n_points",)),
    Family(dynamics.peaks_crossings),
    Family(dynamics.nonlinearity, ("lag",), _build_param_grid(dynamics.NONLINEAR_LAGS)),
    Family(
        dynamics.mass_profile, ("tenth",), _build_param_grid(dynamics.DECILE_INDICES)
    ),
    Family(
        dynamics.corridor_changes,
        ("low_percent", "high_percent"),
        dynamics.QUANTILE_RANGES,
        leave_out=("n_steps",),
    ),
    Family(trends.linear_trend),
    Family(
        trends.chunked_trend,
        ("chunk_length", "statistic"),
        _build_param_grid(trends.CHUNK_LENGTHS, trends.CHUNK_STATISTICS),
        leave_out=("n_chunks",),
    ),
    Family(dependence.autocorrelation),
    Family(
        dependence.partial_autocorrelation,
        ("lag",),
        _build_param_grid(range(1, dependence.MAX_REPORTED_LAG + 1)),
    ),
    Family(dependence.autoregression, leave_out=("n_points",)),
    Family(dependence.dickey_fuller, leave_out=("n_observations",)),
    Family(dependence.drift_fit),
    Family(
        spectral.fourier_terms,
        ("term",),
        _build_param_grid(range(spectral.FOURIER_TERMS)),
    ),
    Family(spectral.spectral_shape),
    Family(spectral.spectral_density),
    Family(
        spectral.wavelet,
        ("width", "position"),
        _build_param_grid(spectral.WAVELET_WIDTHS, range(spectral.WAVELET_POSITIONS)),
    ),
    Family(complexity.histogram_stats),
    Family(similarity.template_entropy, long_name="estimated_template_entropy"),
)
# Short series only: Lempel-Ziv parsing is sequential; the matrix profile compares all window pairs.
SHORT_SERIES_FAMILIES = (
    Family(
        complexity.lz_complexity,
        ("n_levels",),
        _build_param_grid(complexity.SYMBOL_LEVELS),
        leave_out=("n_phrases",),
    ),
    Family(similarity.matrix_profile, leave_out=("n_windows",)),
)
FAMILIES = (*SCALABLE_FAMILIES, *SHORT_SERIES_FAMILIES)


def build_descriptor_catalog(
    series: Series, families: Sequence[Family] = FAMILIES, group: Sequence[str] = ()
) -> Matrix:
    """Compute every descriptor in ``families``, about 800 per series by default.

    Descriptors are named ``<family>__<column>``, plus ``__<axis>_<value>`` for each parameter.
    The names do not depend on the data; a descriptor is null if the series is too short for it.
    Series with the same values in the ``group`` ID columns are placed in the same partition.
    """
    prepared = distribution.with_deciles(series.settled())
    with cached(prepared.blocks) as blocks:
        matrices = map_concurrently(
            blocks.sparkSession,
            lambda family: _materialize_family(family, prepared),
            families,
        )
    return Matrix.joined(matrices, group)


def _materialize_family(family: Family, series: Series) -> Matrix:
    """Materialize a family as one row per series, to avoid one query plan for all families."""
    result = family.compute(series)
    excluded_columns = (*series.ids, *family.axes, *family.leave_out)
    measures = [column for column in result.columns if column not in excluded_columns]
    prefix = (
        isinstance(series, LongSeries) and family.long_name
    ) or family.compute.__name__
    descriptor_names = tuple(
        "__".join(
            [
                prefix,
                measure,
                *(f"{axis}_{value}" for axis, value in zip(family.axes, params)),
            ]
        )
        for params in family.grid
        for measure in measures
    )
    if family.axes:
        result = _pivot_by_grid(result, series.ids, family, measures)
    else:
        result = project(result, series.ids, cells=double_array(measures))
    return Matrix(materialize(result, prefix), series.ids, descriptor_names)


def _pivot_by_grid(
    df: DataFrame, ids: Sequence[str], family: Family, measures: Sequence[str]
) -> DataFrame:
    """Pivot each series' rows into one array in grid order, with nulls for missing combinations."""
    key_expr = f"concat_ws(',', {', '.join(family.axes)})"
    measure_map = (
        f"map_from_entries(collect_list(struct({key_expr}, {double_array(measures)})))"
    )
    grid_keys = literal_array(",".join(map(str, params)) for params in family.grid)
    nulls = array([f"double({literal(None)})"] * len(measures))
    # Wrap the map in a single-element array so it is evaluated once, not once per grid point.
    cells = (
        f"transform(array({measure_map}),"
        f" found -> flatten(transform({grid_keys}, point -> coalesce(found[point], {nulls}))))[0]"
    )
    return aggregate(df, ids, cells=cells)
