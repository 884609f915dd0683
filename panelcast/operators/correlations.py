"""Pearson correlations between all pairs of many columns, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.arrays import to_numpy
from panelcast.functions.sql import double_array, literal_array
from panelcast.operators.relational import aggregate, extend, over_clause, project

# The partial aggregates each task emits for a column pair (x, y), and the functions that merge them.
_PER_COLUMN_AGGREGATES = {"sum": "sum", "squares": "sum", "low": "min", "high": "max"}
_MERGE_AGGREGATES = {"n": "sum", "products": "sum"} | {
    f"{name}_{side}": agg_func
    for side in "xy"
    for name, agg_func in _PER_COLUMN_AGGREGATES.items()
}


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair of ``columns``, with ``column_a`` sorting before ``column_b``.

    ``n_rows`` counts the rows where both are finite, and ``correlation`` is null if either is
    constant over those rows. Each task pre-aggregates its partition with matrix products, so only
    a few values per pair and task are shuffled, and ``df`` is read once.
    """
    names = sorted(columns)
    # An all-null row affects no statistics, but ensures every pair is emitted even for empty input.
    null_array = f"array_repeat(double(NULL), {len(names)})"
    null_row_df = project(
        df.sparkSession.range(1, numPartitions=1), [], cells=null_array
    )
    packed_df = project(df, [], cells=double_array(names)).union(null_row_df)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _PairSums(len(names))
        for batch in batches:
            sums.add(to_numpy(batch["cells"]))
        yield sums.report()

    partial_cols = [*_MERGE_AGGREGATES, "centre_x", "centre_y"]
    schema = ", ".join(
        ["a bigint", "b bigint", *(f"{name} double" for name in partial_cols)]
    )
    merge_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in _MERGE_AGGREGATES.items()
    }
    denominator = " * ".join(
        f"sqrt(squares_{side} - pow(sum_{side}, 2) / n)" for side in "xy"
    )
    correlation = f"try_divide(products - sum_x * sum_y / n, {denominator})"
    return project(
        aggregate(
            _recenter_partial_sums(packed_df.mapInArrow(summarize_partition, schema)),
            ["a", "b"],
            **merge_exprs,
        ),
        [],
        column_a=f"{literal_array(names)}[a]",
        column_b=f"{literal_array(names)}[b]",
        n_rows="bigint(n)",
        correlation=f"if(low_x < high_x AND low_y < high_y, {_clip_correlation(correlation)}, NULL)",
    )


def _recenter_partial_sums(partials_df: DataFrame) -> DataFrame:
    """Recenter each task's partial sums from its local centers to the pair's global means."""
    window = over_clause(["a", "b"])
    shifts, recentered = {}, {}
    for side in "xy":
        mean = (
            f"try_divide(sum(n * centre_{side} + sum_{side}) {window}, sum(n) {window})"
        )
        shift, total = f"shift_{side}", f"sum_{side}"
        shifts[shift] = f"coalesce(centre_{side} - {mean}, 0D)"
        recentered[f"squares_{side}"] = (
            f"squares_{side} + {shift} * (2 * {total} + n * {shift})"
        )
        recentered[total] = f"{total} + n * {shift}"
    products = "products + shift_x * sum_y + shift_y * sum_x + n * shift_x * shift_y"
    return extend(extend(partials_df, **shifts), products=products, **recentered)


class _PairSums:
    """Running pairwise statistics. Entry (i, j) covers column i over rows where j is also finite."""

    def __init__(self, width: int):
        self.n, self.products, self.sum, self.squares = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)
        self.centres = np.zeros(width)

    def add(self, values: np.ndarray) -> None:
        """Update the statistics with a batch of rows."""
        is_finite = np.isfinite(values)
        # Without centering, the variance of a column such as the year would lose most of its precision.
        is_new = is_finite.any(axis=0) & (self.n.diagonal() == 0)
        self.centres[is_new] = values[:, is_new].mean(
            axis=0, where=is_finite[:, is_new]
        )
        centered = np.where(is_finite, values - self.centres, 0)
        weights = is_finite.astype(float)
        self.n += weights.T @ weights
        self.products += centered.T @ centered
        self.sum += centered.T @ weights
        self.squares += np.square(centered).T @ weights
        # Columns with the same missing-value mask share one min/max computation.
        columns_by_mask: dict[bytes, list[int]] = {}
        for column, mask in enumerate(is_finite.T):
            columns_by_mask.setdefault(mask.tobytes(), []).append(column)
        for columns in columns_by_mask.values():
            both_finite = is_finite & is_finite[:, columns[:1]]
            minima = values.min(axis=0, where=both_finite, initial=np.inf)[:, None]
            maxima = values.max(axis=0, where=both_finite, initial=-np.inf)[:, None]
            self.low[:, columns] = np.minimum(self.low[:, columns], minima)
            self.high[:, columns] = np.maximum(self.high[:, columns], maxima)

    def report(self) -> pa.RecordBatch:
        """Return the partial aggregates, one row per column pair."""
        a, b = np.triu_indices(len(self.n), 1)
        columns = {"a": a, "b": b, "n": self.n[a, b], "products": self.products[a, b]}
        for side, indices in (("x", (a, b)), ("y", (b, a))):
            columns |= {
                f"{name}_{side}": getattr(self, name)[indices]
                for name in _PER_COLUMN_AGGREGATES
            }
        return pa.record_batch(
            columns | {"centre_x": self.centres[a], "centre_y": self.centres[b]}
        )


def _clip_correlation(value: str) -> str:
    return f"if(abs({value}) > 1, signum({value}), {value})"
