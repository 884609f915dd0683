"""Single-pass approximate aggregations using mergeable sketches that do not grow with group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.sql import literal_array, quote
from panelcast.operators.relational import aggregate, over_clause, project

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
_RANK_ACCURACY = 4_000


def estimate_cumulative_reach(
    frame: DataFrame, keys: Sequence[str], period_col: str, member_col: str
) -> DataFrame:
    """Count records and estimate per-period and cumulative distinct members for each key and period.

    The input is scanned once; ``reach_to_date`` comes from merging the per-period sketches.
    """
    sketches = aggregate(
        frame.filter(f"{quote(member_col)} IS NOT NULL"),
        [*keys, period_col],
        n_records="count(*)",
        # Hash first, because the sketch would otherwise ignore empty strings.
        _sketch=f"hll_sketch_agg(xxhash64({quote(member_col)}), {_REGISTER_BITS})",
    )
    return project(
        sketches,
        [*keys, period_col, "n_records"],
        reach="hll_sketch_estimate(_sketch)",
        reach_to_date=f"hll_sketch_estimate(hll_union_agg(_sketch) {over_clause(keys, quote(period_col))})",
    )


def estimate_quantiles(
    frame: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Return each group's exact ``n_rows`` and one approximate quantile per named fraction."""
    fractions_expr = literal_array(fractions.values())
    estimates = aggregate(
        frame,
        keys,
        n_rows="count(*)",
        _estimates=f"percentile_approx({quote(value)}, {fractions_expr}, {_RANK_ACCURACY})",
    )
    quantile_exprs = {
        name: f"_estimates[{index}]" for index, name in enumerate(fractions)
    }
    return project(estimates, [*keys, "n_rows"], **quantile_exprs)
