"""Joins that handle key skew and broadcast only tables known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from panelcast.functions.sql import quote
from panelcast.operators.partitions import repartition_by_keys, estimate_task_count
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_totals,
    measure,
)

# A table is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20
# Higher row limit for name or code lists, to avoid shuffling wide rows. The byte limit still holds.
MAX_BROADCAST_NAMES = 500_000

# Above these limits, keys with over 1/HOT_KEYS of the rows are salted into N_SALT_BUCKETS buckets.
HOT_KEYS = 10_000
N_SALT_BUCKETS = 1_024

# Maximum number of distinct key hashes used to prefilter a table, which bounds the size of the
# broadcast.
KEY_HASHES = 2**20
# Compressed input bytes per task for the build side and the stream side of a hash join.
_BUILD_SIDE_BYTES = 2 * 2**20
_STREAM_SIDE_BYTES = 32 * 2**20


def attach(
    rows: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left- or inner-join ``rows`` to a ``lookup`` table with few rows per join key.

    The lookup is eagerly materialized and measured, unless it already has been. A small lookup is
    broadcast to avoid shuffling ``rows``. A large one uses a shuffle join with the hot keys of
    ``rows`` salted. Salting is skipped for streaming input, whose keys are not known in advance.
    Neither side is computed twice.
    """
    lookup_table = (
        lookup if isinstance(lookup, MaterializedTable) else measure(lookup, "lookup")
    )
    if is_broadcastable(lookup_table, broadcast_rows):
        return rows.join(broadcast(lookup_table.rows), list(keys), how)
    if rows.isStreaming:
        return join_large(rows, lookup_table.rows, keys, how)
    return _salted_join(rows, lookup_table.rows, list(keys), how)


def attach_bounded(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`attach`, but broadcast a lookup known to be small without materializing it."""
    return rows.join(broadcast(lookup), list(keys), how)


def join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have few rows per join key.

    Spark estimates their sizes from compressed files, often far too low, and would otherwise
    broadcast one side based on that estimate.
    """
    return left.join(right.hint("merge"), list(keys), how)


def join_wide(
    narrow: DataFrame, wide: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Like :func:`join_copartitioned`, but avoid sorting or spilling the rows of ``wide``.

    Uses a shuffle hash join with ``narrow`` as the build side. This requires known task sizes, so
    inputs that are not file-based fall back to a sort-merge join. Rows in a ``group`` stay
    co-located, so their shared values compress well in both the shuffle and any written output.
    """
    task_counts = [
        estimate_task_count(narrow, bytes_per_task=_BUILD_SIDE_BYTES),
        estimate_task_count(wide, bytes_per_task=_STREAM_SIDE_BYTES),
    ]
    if None in task_counts:
        return join_large(narrow, wide, keys, "left")
    build_df, probe_df = (
        repartition_by_keys(df, group, max(task_counts)) for df in (narrow, wide)
    )
    return _join_groups(build_df.hint("shuffle_hash"), probe_df, keys, group)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` occur in ``keys_df``, plus some false positives.

    Key types must match. ``rows`` is not shuffled. False positives grow with the number of keys.
    """
    hash_expr = f"pmod(xxhash64({', '.join(map(quote, keys))}), {KEY_HASHES})"
    hashes_df = broadcast(
        materialize(project(keys_df, [], _hash=hash_expr).distinct(), "hashes")
    )
    return rows.join(hashes_df, expr(f"{hash_expr} = _hash"), "left_semi")


def join_copartitioned(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Left-join on ``keys`` without reshuffling a side partitioned by their subset ``group``.

    Spark would reshuffle both sides by all equi-join keys, so keys outside ``group`` use a range
    predicate instead, evaluated on every pair of rows in a group. ``right`` must have a bounded
    number of rows per group, e.g. one row per month and target brand for each region.
    """
    return _join_groups(left, right.hint("merge"), keys, group)


def _join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_other_{index}" for index, key in enumerate(keys)}
    conditions = [
        (
            f"{quote(key)} = {alias}"
            if key in group
            else f"{quote(key)} BETWEEN {alias} AND {alias}"
        )
        for key, alias in key_aliases.items()
    ]
    renamed_df = right.withColumnsRenamed(key_aliases)
    return left.join(renamed_df, expr(" AND ".join(conditions)), "left").drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Measure the right side of a join without key skew, and add a broadcast or sort-merge hint."""
    table = measure(frame, "lookup")
    return table.rows.hint(
        "broadcast" if is_broadcastable(table, max_rows) else "merge"
    )


def is_broadcastable(
    table: MaterializedTable, max_rows: int = MAX_BROADCAST_ROWS
) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits."""
    return table.n_rows <= max_rows and table.n_bytes <= BROADCAST_BYTES


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    rows, totals = materialize_with_totals(rows, "facts", n_rows="count(*)")
    # Fewer than HOT_KEYS keys can exceed this threshold, which bounds the broadcast size.
    frequent_keys_df = aggregate(rows, keys, _rows="count(*)").filter(
        col("_rows") > max(totals["n_rows"] // HOT_KEYS, N_SALT_BUCKETS)
    )
    hot_keys_df = broadcast(
        materialize(project(frequent_keys_df, keys, _hot="true"), "hot-keys")
    )
    # Salt with the source partition ID. Unlike a hash it also separates identical rows, and
    # unlike a random number it is stable across task retries.
    # Null keys never match, so their rows can take any salt.
    needs_salt = " OR ".join(["_hot", *(f"{quote(key)} IS NULL" for key in keys)])
    salted_df = extend(
        rows.join(hot_keys_df, keys, "left"),
        _salt=f"if({needs_salt}, spark_partition_id() % {N_SALT_BUCKETS}, 0)",
    )
    replicated_df = extend(
        lookup.join(hot_keys_df, keys, "left"),
        _salt=f"explode(sequence(0, if(_hot, {N_SALT_BUCKETS - 1}, 0)))",
    )
    return join_large(
        salted_df.drop("_hot"), replicated_df.drop("_hot"), [*keys, "_salt"], how
    ).drop("_salt")
