"""Exact quantiles for groups of any size, without sorting or collecting a group.

Spark's ``percentile`` buffers all values of a group in one task. This module instead uses a
histogram to find the narrow value range (bracket) containing each target rank, and restricts the
next pass to those brackets. Two passes are typical, and doubles need at most eight. Only bucket
counts are shuffled. The initial histogram covers every value, so it can also provide group moments.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame

from panelcast.functions.sql import array, literal_array, quote
from panelcast.functions.statistics import exact_mean, interpolate
from panelcast.operators.joins import attach
from panelcast.operators.relational import (
    aggregate,
    extend,
    over_clause,
    over_preceding_clause,
    project,
)
from panelcast.sources.scratch import MaterializedTable, measure

# Brackets up to this row count get one bucket per distinct value; larger ones are split into ranges.
RESOLVABLE_ROWS = 500_000
_N_SUB_BUCKETS = 1_024

# The columns of ``moments.moment_exprs``, plus the sum of the values.
MOMENTS = ("n_values", "mean", "variance", "lowest", "highest", "total")

# Sixteen buckets per power of two, preserving value order. log2 of a double is never below -1,100.
_INITIAL_BUCKET_EXPR = (
    "if(_value = 0, 0, floor(signum(_value) * 16 * (1100 + log2(abs(_value)))))"
)


def sorted_array_quantiles(array_expr: str, fractions: Sequence[Fraction]) -> str:
    """Return a SQL expression for the linearly interpolated quantiles of a sorted array."""
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    lower, upper, weight = _bounding_rank_exprs(
        "units", denominator, f"size({array_expr})"
    )
    interpolated = interpolate(
        f"get({array_expr}, int({lower}))", f"get({array_expr}, int({upper}))", weight
    )
    return f"transform({literal_array(int(q * denominator) for q in fractions)}, units -> {interpolated})"


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[Fraction],
    name: str = "quantiles",
    resolvable_rows: int = RESOLVABLE_ROWS,
    with_moments: bool = False,
) -> DataFrame:
    """Return one row per group, with linearly interpolated quantiles in the array column ``name``.

    ``keys`` must not be null, and ``value`` must be finite. ``with_moments`` adds the ``MOMENTS``
    columns without another pass over the data.
    """
    values = project(frame, keys, _value=f"double({quote(value)})")
    moment_cols = MOMENTS if with_moments else ()
    oversized_count_expr = f"count_if(_low < _high AND _size > {resolvable_rows})"
    target_buckets = _filter_buckets_with_ranks(
        _build_initial_histogram(values, keys, fractions), [*keys, *moment_cols]
    )
    brackets = initial_brackets = measure(
        target_buckets, "brackets", too_large=oversized_count_expr
    )
    while brackets.totals["too_large"]:
        target_buckets = _refine_brackets(values, brackets, keys, resolvable_rows)
        brackets = measure(target_buckets, "brackets", too_large=oversized_count_expr)
    rank_values = extend(
        _refine_brackets(values, brackets, keys, resolvable_rows),
        _rank="explode(_ranks)",
    )
    if with_moments:
        # These rows have a null rank, so they contribute moments without affecting the quantiles.
        rank_values = rank_values.unionByName(
            initial_brackets.rows, allowMissingColumns=True
        )

    def quantile_expr(fraction: Fraction) -> str:
        lower, upper, weight = _bounding_rank_exprs(
            *fraction.as_integer_ratio(), "_count"
        )
        lower_value, upper_value = (
            f"max(if(_rank = {rank}, _low, NULL))" for rank in (lower, upper)
        )
        return interpolate(lower_value, upper_value, weight)

    agg_exprs = {name: array(map(quantile_expr, fractions))} | {
        column: f"max({column})" for column in moment_cols
    }
    return aggregate(rank_values, [*keys, "_count"], **agg_exprs).drop("_count")


def _bounding_rank_exprs(
    numerator: int | str, denominator: int, count_expr: str
) -> tuple[str, str, str]:
    """Return SQL expressions for a quantile's two bounding 0-based ranks and the upper rank's weight.

    Integer arithmetic avoids rounding errors when a quantile falls exactly on a rank.
    """
    scaled_rank = f"({numerator} * ({count_expr} - 1))"
    divisor = denominator
    lower = f"({scaled_rank} div {divisor})"
    upper = f"(({scaled_rank} + {divisor - 1}) div {divisor})"
    return lower, upper, f"{scaled_rank} % {divisor} / {divisor}"


def _build_initial_histogram(
    values: DataFrame, keys: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    """Build each group's initial histogram, with its ``MOMENTS`` and target ``_ranks`` on every row.

    Bucket means are centred before squaring to avoid losing precision when the mean is large.
    """
    bucket_aggs = {
        "_sum": "sum(_value)",
        "_mean": exact_mean("_value"),
        "_spread": "var_pop(_value)",
    }
    buckets = _build_histogram(
        extend(values, _bucket=_INITIAL_BUCKET_EXPR), keys, **bucket_aggs
    )
    group_window = over_clause(keys)
    with_group_stats = extend(
        buckets,
        _count=f"sum(_size) {group_window}",
        total=f"sum(_sum) {group_window}",
        lowest=f"min(_low) {group_window}",
        highest=f"max(_high) {group_window}",
    )
    sum_of_squares = (
        f"sum(_size * (_spread + pow(_mean - total / _count, 2))) {group_window}"
    )
    rank_bounds = [
        _bounding_rank_exprs(*fraction.as_integer_ratio(), "_count")
        for fraction in fractions
    ]
    return extend(
        with_group_stats,
        n_values="_count",
        mean="if(lowest = highest, lowest, total / _count)",
        variance=f"if(lowest = highest, 0D, {sum_of_squares} / _count)",
        _ranks=array(
            rank for lower, upper, _ in rank_bounds for rank in (lower, upper)
        ),
    )


def _refine_brackets(
    values: DataFrame,
    brackets: MaterializedTable,
    keys: Sequence[str],
    resolvable_rows: int,
) -> DataFrame:
    """Split brackets with multiple distinct values, keeping sub-buckets that contain a target rank."""
    unresolved = project(
        brackets.rows.filter("_low < _high"),
        [*keys, "_count", "_ranks", "_size"],
        _from="_low",
        _to="_high",
        _skipped="_before",
    )
    # The unresolved brackets are a subset, so the measured table size is still an upper bound.
    joined = attach(values, replace(brackets, rows=unresolved), keys, "inner")
    in_range = joined.filter("_value BETWEEN _from AND _to")
    sub_bucket_expr = f"floor((_value - _from) / (_to - _from) * {_N_SUB_BUCKETS})"
    sub_buckets = _build_histogram(
        extend(
            in_range,
            _bucket=f"if(_size <= {resolvable_rows}, _value, {sub_bucket_expr})",
        ),
        [*keys, "_count", "_ranks", "_skipped"],
    )
    refined = _filter_buckets_with_ranks(
        extend(sub_buckets, _before="_before + _skipped"), keys
    )
    return project(brackets.rows.filter("_low = _high"), refined.columns).union(refined)


def _build_histogram(
    values: DataFrame, keys: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Compute each ``_bucket``'s count, min, max, ``agg_exprs`` and number of preceding values."""
    base_aggs = {"_size": "count(*)", "_low": "min(_value)", "_high": "max(_value)"}
    buckets = aggregate(values, [*keys, "_bucket"], **base_aggs, **agg_exprs)
    return extend(
        buckets,
        _before=f"coalesce(sum(_size) {over_preceding_clause(keys, '_bucket')}, 0)",
    )


def _filter_buckets_with_ranks(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranks_in_bucket = (
        "filter(_ranks, rank -> rank >= _before AND rank < _before + _size)"
    )
    brackets = project(
        buckets,
        [*keys, "_count", "_before", "_size", "_low", "_high"],
        _ranks=ranks_in_bucket,
    )
    return brackets.filter("size(_ranks) > 0")
