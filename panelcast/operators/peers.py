"""Leave-one-out group statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.sql import quote
from panelcast.operators.joins import attach, attach_bounded
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize


def compute_peer_statistics(
    df: DataFrame,
    group_keys: Sequence[str],
    member_col: str,
    value_col: str,
    few_groups: bool = False,
) -> DataFrame:
    """Compute the leave-one-out count, sum, mean, min and max for each member of a group.

    Members with only null values still get a row. No self-join is needed: the results follow from
    each group's totals and its two lowest and two highest members. Set ``few_groups`` if the group
    count does not grow with the data, to broadcast the group statistics without a size check.
    """
    value_col = quote(value_col)
    join_lookup = attach_bounded if few_groups else attach
    member_stats_df = aggregate(
        df,
        [*group_keys, member_col],
        _count=f"count({value_col})",
        _total=f"sum({value_col})",
        _low=f"min({value_col})",
        _high=f"max({value_col})",
    )
    member_stats_df = materialize(member_stats_df, "members")
    extremes_df = aggregate(
        member_stats_df,
        group_keys,
        _lowest="min(_low)",
        _highest="max(_high)",
        _heaviest="max(abs(_total))",
    )
    group_stats_df = aggregate(
        join_lookup(member_stats_df, extremes_df, group_keys),
        [*group_keys, "_lowest", "_highest", "_heaviest"],
        _all="sum(_count)",
        _next_low="if(count_if(_low = _lowest) > 1, _lowest, min(nullif(_low, _lowest)))",
        _next_high="if(count_if(_high = _highest) > 1, _highest, max(nullif(_high, _highest)))",
        # Sum the largest totals separately to avoid catastrophic cancellation when subtracting one.
        _heavy="sum(if(abs(_total) = _heaviest, _total, 0))",
        _light="sum(if(abs(_total) < _heaviest, _total, 0))",
    )
    peer_stats_df = extend(
        join_lookup(member_stats_df, group_stats_df, group_keys),
        n_other="_all - _count",
        _rest="if(abs(_total) = _heaviest,"
        " (_heavy - _total) + _light, _heavy + (_light - coalesce(_total, 0)))",
    )
    return project(
        peer_stats_df,
        [*group_keys, member_col, "n_other"],
        other_total="if(n_other > 0, _rest, NULL)",
        other_mean="try_divide(_rest, n_other)",
        other_min="if(_low = _lowest, _next_low, _lowest)",
        other_max="if(_high = _highest, _next_high, _highest)",
    )
