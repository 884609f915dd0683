"""Row numbers and prefix sums for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.sql import quote
from panelcast.operators.joins import attach
from panelcast.operators.partitions import estimate_task_count
from panelcast.operators.relational import (
    aggregate,
    extend,
    over_preceding_clause,
    project,
)
from panelcast.sources.scratch import materialize


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "position",
    drop_order: bool = False,
) -> DataFrame:
    """Add each row's 0-based position within its group. ``order_cols`` must be unique per group.

    ``row_number`` would send a whole group to one task. Instead, the table is range-partitioned
    evenly, rows are numbered within each partition, and offsets from the partition sizes give the
    final positions. The sorted table is materialized because its range boundaries are sampled and
    must be the same for both reads. ``keys`` must not be null.
    """
    sort_cols = [quote(column) for column in (*keys, *order_cols)]
    partition_args = [n_tasks] if (n_tasks := estimate_task_count(df)) else []
    sorted_df = df.repartitionByRange(*partition_args, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    if drop_order:
        sorted_df = sorted_df.drop(*order_cols)
    indexed_df = materialize(
        extend(
            sorted_df,
            _range="spark_partition_id()",
            _row="monotonically_increasing_id()",
        ),
        "sorted",
    )
    range_keys = [*keys, "_range"]
    range_stats_df = aggregate(
        indexed_df, range_keys, _size="count(*)", _first="min(_row)"
    )
    offsets_df = project(
        range_stats_df,
        range_keys,
        _shift=f"coalesce(sum(_size) {over_preceding_clause(keys, '_range')}, 0) - _first",
    )
    joined_df = attach(indexed_df, offsets_df, range_keys, "inner")
    return project(joined_df, sorted_df.columns, **{output_col: "_row + _shift"})


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], /, **exprs: str
) -> DataFrame:
    """Add the exclusive prefix sum of each expression in ``exprs`` within each group.

    As in :func:`with_positions`, groups are range-partitioned and each range is offset by the
    preceding totals. ``keys`` must not be null, and ``order_cols`` must be unique per group.
    """
    partitioned_df = df.repartitionByRange(*map(quote, (*keys, *order_cols)))
    ranges_df = materialize(
        extend(partitioned_df, _range="spark_partition_id()"), "ranges"
    )
    range_keys = [*keys, "_range"]
    range_window = over_preceding_clause(keys, "_range")
    offsets_df = project(
        aggregate(
            ranges_df,
            range_keys,
            **{name: f"sum({expr})" for name, expr in exprs.items()},
        ),
        range_keys,
        **{name: f"coalesce(sum({quote(name)}) {range_window}, 0)" for name in exprs},
    )
    row_window = over_preceding_clause(range_keys, ", ".join(map(quote, order_cols)))
    prefix_sum_exprs = {
        name: f"{quote(name)} + coalesce(sum({expr}) {row_window}, 0)"
        for name, expr in exprs.items()
    }
    return project(
        attach(ranges_df, offsets_df, range_keys, "inner"),
        df.columns,
        **prefix_sum_exprs,
    )
