"""Group k-fold cross-validation: each group is assigned to exactly one fold."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from panelcast.functions.sql import quote
from panelcast.operators.joins import attach
from panelcast.operators.ordering import with_positions
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_dataframe,
)

N_FOLDS = 5


def with_hashed_folds(
    groups_df: DataFrame, group_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a ``fold`` column by hashing the group key, so it stays stable as the data grows."""
    return extend(groups_df, fold=f"int(pmod(xxhash64({quote(group_col)}), {n_folds}))")


def with_balanced_folds(
    groups_df: DataFrame, group_col: str, size_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a ``fold`` column by greedily assigning groups, largest first, to the least loaded fold.

    Ties are broken by group name and by lowest fold index. Sizes must be positive.

    Groups of equal size are assigned round-robin, which avoids looping over every group. Only the
    histogram of group sizes is collected (n rows allow fewer than sqrt(2n) distinct sizes), and
    each group's fold is derived from its rank among groups of the same size.
    """
    ranked_df = with_positions(groups_df, [size_col], [group_col], "_rank")
    histogram = aggregate(ranked_df, [size_col], _groups="count(*)").collect()
    rotations_df = create_local_dataframe(
        groups_df.sparkSession,
        fold_rotations(sorted(map(tuple, histogram), reverse=True), n_folds),
        f"{quote(size_col)} bigint, _from bigint, _until bigint, _folds array<int>",
    )
    joined_df = attach(ranked_df, rotations_df, [size_col], "inner").filter(
        "_rank >= _from AND _rank < _until"
    )
    return project(
        joined_df, groups_df.columns, fold="_folds[int((_rank - _from) % size(_folds))]"
    )


def fold_rotations(
    histogram: Iterable[tuple[int, int]], n_folds: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield round-robin fold assignments as ``(size, start rank, exclusive end rank, folds)``.

    ``histogram`` lists ``(size, number of groups)``, largest size first. Folds whose load is within
    one group size of the minimum are filled round-robin until they catch up with the next fold.
    """
    loads = [0] * n_folds
    for size, n_groups in histogram:
        rank = 0
        while rank < n_groups:
            folds_by_load = sorted(range(n_folds), key=loads.__getitem__)
            min_load = loads[folds_by_load[0]]
            rotation = [fold for fold in folds_by_load if loads[fold] < min_load + size]
            n_assigned = n_groups - rank
            if len(rotation) < n_folds:
                n_rounds = (loads[folds_by_load[len(rotation)]] - min_load) // size
                n_assigned = min(n_assigned, n_rounds * len(rotation))
            yield size, rank, rank + n_assigned, rotation
            for offset, fold in enumerate(rotation):
                loads[fold] += size * len(range(offset, n_assigned, len(rotation)))
            rank += n_assigned
