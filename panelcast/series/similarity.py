"""Self-similarity descriptors: sample entropy, approximate entropy and the matrix profile.

Pairwise window comparison is quadratic. Short series are compared exactly within a single task,
in bounded chunks, so pairs are never materialized as rows. Exact comparison is infeasible for
long series, so their entropies are estimated here and in ``entropy_grid``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from panelcast.functions.arrays import array_function
from panelcast.functions.sql import array, literal
from panelcast.operators.partitions import repartition_by_input_size
from panelcast.operators.relational import aggregate, extend, project
from panelcast.series.entropy_grid import matches_on_grid
from panelcast.series.layout import Series, ShortSeries, ahead

# Match radii, as percentages of the standard deviation.
SAMPLE_ENTROPY_PERCENT = 20
APPROXIMATE_ENTROPY_PERCENTS = (10, 30, 50, 70, 90)
# Matrix profile window length, and the exclusion zone radius for trivial matches.
PROFILE_WINDOW = 12
PROFILE_EXCLUSION = 3

# Minimum number of comparisons for an estimate, in total and per window.
MIN_PAIRS = 20_000_000
MIN_PARTNERS = 256

_PAIRS_PER_CHUNK = 2**16


def template_entropy(series: Series) -> DataFrame:
    """Compute sample entropy and approximate entropy.

    Both measure how often matching windows still match when extended by one point. Long series
    use a grid-based estimate that counts each window against all others.
    """
    count_matches = (
        _count_template_matches if isinstance(series, ShortSeries) else matches_on_grid
    )
    return aggregate(
        _with_entropies(
            count_matches(
                series, (SAMPLE_ENTROPY_PERCENT, *APPROXIMATE_ENTROPY_PERCENTS)
            )
        ),
        series.ids,
        sample_entropy=f"max(if(percent = {SAMPLE_ENTROPY_PERCENT}, sample_entropy, NULL))",
        **{
            f"approximate_entropy_{percent}": f"max(if(percent = {percent}, approximate_entropy, NULL))"
            for percent in APPROXIMATE_ENTROPY_PERCENTS
        },
    )


def sample_entropy(series: Series) -> DataFrame:
    """Return the sample entropy, length and match ``radius`` of each series.

    Windows of a long series are hash-bucketed by position and compared within each bucket.
    Every window is used and every pair is equally likely to be compared, giving an unbiased
    estimate of the match rate in linear time. Series of up to about 6,000 points fit in one
    bucket, so their result is exact.
    """
    return project(
        _with_entropies(_count_template_matches(series, (SAMPLE_ENTROPY_PERCENT,))),
        series.ids,
        n_points="n",
        radius=_radius_expr(SAMPLE_ENTROPY_PERCENT),
        sample_entropy="sample_entropy",
    )


def matrix_profile(series: ShortSeries) -> DataFrame:
    """Return summary statistics of the nearest-neighbour distances between z-normalised windows."""
    profiles = series.whole().withColumn("profile", _nearest_distances("xs"))
    quartiles = "percentile(distance, array(0.25D, 0.5D, 0.75D))"
    return aggregate(
        project(profiles, series.ids, distance="explode_outer(profile)"),
        series.ids,
        n_windows="count(distance)",
        minimum="min(distance)",
        maximum="max(distance)",
        mean="avg(distance)",
        q25=f"{quartiles}[0]",
        median=f"{quartiles}[1]",
        q75=f"{quartiles}[2]",
    )


def _radius_expr(percent: int) -> str:
    return f"{literal(percent / 100)} * sigma"


def _count_template_matches(series: Series, percents: Sequence[int]) -> DataFrame:
    """Compute matching pair counts and mean log match rates per series, radius and window length."""
    group_stats = _build_window_groups(series).withColumn(
        "tallies",
        _tally_matches("first", "second", "third", array(map(_radius_expr, percents))),
    )
    per_radius = group_stats.selectExpr(
        "*", f"posexplode({array(map(str, percents))}) AS (slot, percent)"
    )
    agg_exprs = {}
    for length_index, length in enumerate((2, 3)):
        n_windows, n_pairs, log_rate_sum = (
            f"tallies[6 * slot + {3 * length_index + field}]" for field in range(3)
        )
        match_rate = f"try_divide(sum({n_pairs}), sum({n_windows} * ({n_windows} - 1)))"
        agg_exprs[f"pairs_{length}"] = (
            f"{match_rate} * sum({n_windows}) * (sum({n_windows}) - 1)"
        )
        agg_exprs[f"phi_{length}"] = (
            f"try_divide(sum({log_rate_sum}), sum({n_windows}))"
        )
    return aggregate(per_radius, [*series.ids, "n", "sigma", "percent"], **agg_exprs)


def _with_entropies(matches: DataFrame) -> DataFrame:
    return extend(
        matches,
        sample_entropy="ln(try_divide(pairs_2, pairs_3))",
        approximate_entropy="if(n < 4, NULL, abs(phi_2 - phi_3))",
    )


def _build_window_groups(series: Series) -> DataFrame:
    """Group windows for pairwise comparison, as arrays of their first, second and third values.

    The last window of a series has only two points, so its third value is null.
    """
    keys = [*series.ids, "n", "sigma"]
    if isinstance(series, ShortSeries):
        return project(
            series.blocks,
            keys,
            first="slice(xs, 1, size - 1)",
            second="slice(xs, 2, size - 1)",
            third="slice(concat(xs, array(double(NULL))), 3, size - 1)",
        )
    bucket_size = f"greatest({MIN_PARTNERS}, {2 * MIN_PAIRS} / n)"
    bucketed_points = extend(
        series.points(),
        hand=f"pmod(xxhash64(i), greatest(1, floor(n / {bucket_size})))",
    )
    window_struct = (
        f"named_struct('i', i, 'first', x, 'second', {ahead(1)}, 'third', {ahead(2)})"
    )
    windows = project(
        bucketed_points, [*keys, "hand"], window=f"if(i + 1 < n, {window_struct}, NULL)"
    )
    buckets = aggregate(
        repartition_by_input_size(windows, [*series.ids, "hand"]),
        [*keys, "hand"],
        windows="sort_array(collect_list(window))",
    )
    return project(
        buckets,
        keys,
        first="windows.first",
        second="windows.second",
        third="windows.third",
    )


@array_function
def _tally_matches(
    first: np.ndarray, second: np.ndarray, third: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Count windows and ordered matching pairs, and sum ln(match rate), per radius and window length."""
    counts = np.zeros((len(first), radii.shape[1], 2, first.shape[1]))
    for rows, chunk in _iter_chunk_slices(*first.shape):
        diffs = [
            np.abs(x[rows, chunk, None] - x[rows, None, :])
            for x in (first, second, third)
        ]
        distance_2d = np.maximum(diffs[0], diffs[1])
        for length_index, distance in enumerate(
            (distance_2d, np.maximum(distance_2d, diffs[2]))
        ):
            is_match = distance[:, None] <= radii[rows, :, None, None]
            counts[rows, :, length_index, chunk] = is_match.sum(axis=-1, dtype=np.int32)
    # Every complete window matches itself, so only incomplete windows have a zero count.
    n_windows = (counts > 0).sum(axis=-1)
    log_rate_sum = np.log(counts / n_windows[..., None]).sum(axis=-1, where=counts > 0)
    stats = np.stack(
        [n_windows, counts.sum(axis=-1) - n_windows, log_rate_sum], axis=-1
    )
    return stats.reshape(len(first), -1)


@array_function
def _nearest_distances(values: np.ndarray) -> np.ndarray:
    """Compute the matrix profile, with NaN for windows that are constant or have no valid neighbour."""
    if values.shape[1] < PROFILE_WINDOW:
        return np.empty((len(values), 0))
    windows = sliding_window_view(values, PROFILE_WINDOW, axis=1)
    is_nonconstant = windows.max(axis=2) > windows.min(axis=2)
    z_scores = (windows - windows.mean(axis=2, keepdims=True)) / windows.std(
        axis=2, keepdims=True
    )
    starts = np.arange(windows.shape[1])
    distances = np.empty(is_nonconstant.shape)
    for rows, chunk in _iter_chunk_slices(*is_nonconstant.shape):
        is_candidate = is_nonconstant[rows, None, :] & (
            np.abs(starts[chunk, None] - starts) > PROFILE_EXCLUSION
        )
        similarity = z_scores[rows, chunk] @ z_scores[rows].transpose(0, 2, 1)
        nearest = np.where(is_candidate, similarity, -np.inf).argmax(axis=2)
        # Compute the distance directly; deriving it from the dot product loses precision near 0.
        diffs = z_scores[rows, chunk] - np.take_along_axis(
            z_scores[rows], nearest[:, :, None], 1
        )
        has_neighbour = is_nonconstant[rows, chunk] & is_candidate.any(axis=2)
        distances[rows, chunk] = np.where(
            has_neighbour, np.linalg.norm(diffs, axis=2), np.nan
        )
    return distances


def _iter_chunk_slices(n_rows: int, n_windows: int) -> Iterator[tuple[slice, slice]]:
    """Yield (row, window) slices that each cover about ``_PAIRS_PER_CHUNK`` window pairs."""
    windows_per_chunk = max(1, _PAIRS_PER_CHUNK // max(1, n_windows))
    rows_per_chunk = max(1, windows_per_chunk // max(1, n_windows))
    for row in range(0, n_rows, rows_per_chunk):
        for window in range(0, n_windows, windows_per_chunk):
            yield slice(row, row + rows_per_chunk), slice(
                window, window + windows_per_chunk
            )
