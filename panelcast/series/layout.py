"""Block layout shared by short and long series, so each descriptor is implemented only once.

A series x[0..n-1] is stored as a sequence of *blocks*: rows with the series ids and these columns:

=========================  ==================================================================
``start``, ``size``        position of the block's first point, and its length without overlap
``xs``                     the block's values, followed by up to ``OVERLAP`` from the next block
``n``, ``total``           length and sum of the whole series
``mu``, ``sigma``          series mean and population standard deviation
``lo``, ``hi``             series minimum and maximum; equal if and only if it is constant
=========================  ==================================================================

Most descriptors aggregate over *points*, rows exploded from the blocks that add the value ``x``,
its position ``i`` in the series and its position ``j`` in ``xs``. Use :func:`ahead` to read
subsequent values without a window function.

:class:`ShortSeries` have one block each, so aggregating them needs no further shuffle.
:class:`LongSeries` are distributed across the cluster, and only partial aggregates are shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame

from panelcast.functions.sql import quote
from panelcast.operators.joins import attach
from panelcast.operators.moments import moment_exprs
from panelcast.operators.ordering import with_positions
from panelcast.operators.partitions import repartition_by_input_size
from panelcast.operators.quantiles import (
    MOMENTS,
    exact_quantiles,
    sorted_array_quantiles,
)
from panelcast.operators.relational import (
    aggregate,
    extend,
    over_preceding_clause,
    project,
)
from panelcast.session import map_concurrently, run_concurrently
from panelcast.sources.scratch import (
    MaterializedTable,
    checkpoint,
    materialize,
    measure,
)

BLOCK_LENGTH = 2_048
# Maximum lookahead of any descriptor: the rest of a 256-point Welch segment.
OVERLAP = 255
_BLOCKS_PER_GROUP = 16_384


def ahead(offset: int | str) -> str:
    """Return SQL for the value ``offset`` points ahead, or null past the end of the series."""
    return f"get(xs, j + {offset})"


@dataclass(frozen=True)
class Series(ABC):
    """A collection of finite-valued series, keyed by the non-null columns ``ids``."""

    blocks: DataFrame
    ids: tuple[str, ...]

    def points(self) -> DataFrame:
        """Explode the blocks into one row per point, keeping all block columns."""
        exploded = self.blocks.selectExpr(
            "*", "posexplode(slice(xs, 1, size)) AS (j, x)"
        )
        return exploded.selectExpr("*", "start + j AS i")

    def heads(self) -> DataFrame:
        """Return the first block of each series."""
        return self.blocks.filter("start = 0")

    def aggregate(self, *extra_keys: str, **exprs: str) -> DataFrame:
        """Aggregate the points, grouped by the series ids and the block columns ``extra_keys``."""
        return aggregate(self.points(), [*self.ids, *extra_keys], **exprs)

    def extend(self, **exprs: str) -> Self:
        """Add columns to the blocks. An ``explode`` repeats each block once per parameter value."""
        return replace(self, blocks=extend(self.blocks, **exprs))

    def settled(self) -> Self:
        """Return the series prepared for repeated reads, checkpointing if needed."""
        return self

    @abstractmethod
    def summed(self, name: str, array_col: Column) -> DataFrame:
        """Sum equal-length block arrays element-wise per series as ``name``, keeping ``n`` and ``mu``."""

    @abstractmethod
    def with_sum(self, name: str, expr: str) -> Self:
        """Add the per-series sum of ``expr``, a SQL expression in x and i, as block column ``name``."""

    @abstractmethod
    def with_quantiles(
        self, name: str, probabilities: Sequence[Fraction], skip_last: int = 0
    ) -> Self:
        """Add exact quantiles as array column ``name``, excluding the last ``skip_last`` points."""

    @abstractmethod
    def with_carry(self, agg_func: str, initial: str, **block_exprs: str) -> Self:
        """Add a running ``agg_func`` ('sum' or 'max') of each expression over all preceding blocks."""


class ShortSeries(Series):
    """Series of bounded length, such as those with one point per month."""

    @classmethod
    def from_rows(
        cls, frame: DataFrame, ids: Sequence[str], order: str, value: str
    ) -> Self:
        """Collect rows into one block per series. Rows must be unique on ``ids`` and ``order``."""
        point_expr = f"named_struct('at', {quote(order)}, 'x', double({quote(value)}))"
        # collect_list does not shrink the data, so repartition first to skip map-side aggregation.
        partitioned = repartition_by_input_size(frame, ids)
        return cls.from_arrays(
            aggregate(partitioned, ids, xs=f"sort_array(collect_list({point_expr})).x"),
            ids,
        )

    @classmethod
    def from_arrays(cls, frame: DataFrame, ids: Sequence[str]) -> Self:
        """Build blocks from one row per series, with its values in the non-empty array ``xs``."""
        blocks = extend(
            project(frame, [*ids, "xs"]),
            start="0L",
            size="size(xs)",
            n="bigint(size(xs))",
            lo="array_min(xs)",
            hi="array_max(xs)",
            total=_array_sum_expr("x"),
            mu="if(lo = hi, lo, total / n)",
            sigma=f"sqrt({_array_sum_expr('(x - mu) * (x - mu)')} / n)",
        )
        return cls(blocks, tuple(ids))

    def whole(self) -> DataFrame:
        """Return each full series as one row, for descriptors that can't be computed blockwise."""
        return self.blocks

    def settled(self) -> Self:
        # Checkpointing sizes partitions to the data but loses the partitioning metadata.
        # Repartitioning by series once avoids a shuffle in every downstream aggregation.
        blocks = checkpoint(self.blocks)
        by_series = blocks.repartition(
            max(1, blocks.rdd.getNumPartitions()), *map(quote, self.ids)
        )
        return replace(self, blocks=by_series)

    def summed(self, name: str, array_col: Column) -> DataFrame:
        return project(
            self.blocks.withColumn(name, array_col), [*self.ids, "n", "mu", name]
        )

    def with_sum(self, name: str, expr: str) -> Self:
        return self.extend(
            **{name: _array_sum_expr("x", f"transform(xs, (x, i) -> {expr})")}
        )

    def with_quantiles(
        self, name: str, probabilities: Sequence[Fraction], skip_last: int = 0
    ) -> Self:
        with_sorted = self.extend(
            _sorted=f"sort_array(slice(xs, 1, size - {skip_last}))"
        )
        return with_sorted.extend(
            **{name: sorted_array_quantiles("_sorted", probabilities)}
        )

    def with_carry(self, agg_func: str, initial: str, **block_exprs: str) -> Self:
        return self.extend(**dict.fromkeys(block_exprs, initial))


class LongSeries(Series):
    """Series of arbitrary length. A task holds at most one block of a series at a time."""

    @classmethod
    def from_rows(
        cls,
        frame: DataFrame,
        ids: Sequence[str],
        order: Sequence[str],
        value: str,
        block_length: int = BLOCK_LENGTH,
        **quantiles: Sequence[Fraction],
    ) -> Self:
        """Index rows and split them into blocks. Rows must be unique on ``ids`` and ``order``.

        Series statistics and any ``quantiles`` (see :meth:`with_quantiles`) are order-independent
        and computed concurrently with the sort, so ``frame`` is scanned several times.
        """
        values = project(frame, [*ids, *order], x=f"double({quote(value)})")
        quantile_specs = list(quantiles.items())
        summary_jobs = [
            partial(_compute_series_stats, values, ids, *quantile_specs[:1])
        ] + [
            partial(exact_quantiles, values, ids, "x", probabilities, name)
            for name, probabilities in quantile_specs[1:]
        ]
        points, summaries = run_concurrently(
            frame.sparkSession,
            lambda: with_positions(values, ids, order, "i", drop_order=True),
            lambda: map_concurrently(
                frame.sparkSession, lambda job: measure(job()), summary_jobs
            ),
        )
        return cls._in_blocks(points, ids, block_length, summaries)

    @classmethod
    def from_positions(
        cls, points: DataFrame, ids: Sequence[str], block_length: int = BLOCK_LENGTH
    ) -> Self:
        """Build blocks from points with a value ``x`` and a contiguous index ``i``."""
        return cls._in_blocks(
            points, ids, block_length, [measure(_compute_series_stats(points, ids))]
        )

    @classmethod
    def _in_blocks(
        cls,
        points: DataFrame,
        ids: Sequence[str],
        block_length: int,
        summaries: Sequence[MaterializedTable],
    ) -> Self:
        if block_length < OVERLAP:
            raise ValueError(f"Blocks must hold at least {OVERLAP} points")
        first_block = f"greatest(i - {OVERLAP}, 0) div {block_length}"
        assigned = extend(
            points, _block=f"explode(sequence({first_block}, i div {block_length}))"
        )
        block_arrays = aggregate(
            assigned, [*ids, "_block"], xs="sort_array(collect_list(struct(i, x))).x"
        )
        blocks = project(
            block_arrays,
            [*ids, "xs"],
            start=f"_block * {block_length}",
            size=f"least(size(xs), {block_length})",
        )
        for summary in summaries:
            blocks = attach(blocks, summary, ids, "inner")
        return cls(materialize(blocks, "blocks"), tuple(ids))

    def summed(self, name: str, array_col: Column) -> DataFrame:
        keys = [*self.ids, "n", "mu"]
        partial_sums = self.blocks.withColumn("_parts", array_col)
        sums = aggregate(
            partial_sums.selectExpr("*", "posexplode(_parts) AS (_slot, _part)"),
            [*keys, "_slot"],
            _sum="if(count(_part) = count(*), sum(_part), NULL)",
        )
        return aggregate(
            sums, keys, **{name: "sort_array(collect_list(struct(_slot, _sum)))._sum"}
        )

    def with_sum(self, name: str, expr: str) -> Self:
        return self._with_columns_of(self.aggregate(**{name: f"sum({expr})"}))

    def with_quantiles(
        self, name: str, probabilities: Sequence[Fraction], skip_last: int = 0
    ) -> Self:
        points = self.points().filter(f"i < n - {skip_last}")
        return self._with_columns_of(
            exact_quantiles(points, self.ids, "x", probabilities, name)
        )

    def with_carry(self, agg_func: str, initial: str, **block_exprs: str) -> Self:
        # Even one row per block is too much for a single task, so use a two-level prefix scan:
        # one window within each group of blocks (`_chapter`), and one across a series' groups.
        group_keys = [*self.ids, "_chapter"]
        block_values = project(
            self.blocks,
            [*self.ids, "start"],
            _chapter=f"start div {BLOCK_LENGTH * _BLOCKS_PER_GROUP}",
            **block_exprs,
        )
        group_totals = aggregate(
            block_values,
            group_keys,
            **{name: f"{agg_func}({name})" for name in block_exprs},
        )
        across_groups = over_preceding_clause(self.ids, "_chapter")
        within_group = over_preceding_clause(group_keys, "start")
        group_prefixes = project(
            group_totals,
            group_keys,
            **{
                f"_{name}": f"{agg_func}({name}) {across_groups}"
                for name in block_exprs
            },
        )
        merge_template = {"sum": "{} + {}", "max": "greatest({}, {})"}[agg_func]
        prefix_exprs = {
            name: merge_template.format(
                f"coalesce(_{name}, {initial})",
                f"coalesce({agg_func}({name}) {within_group}, {initial})",
            )
            for name in block_exprs
        }
        block_keys = [*self.ids, "start"]
        block_prefixes = project(
            block_values.join(group_prefixes, group_keys), block_keys, **prefix_exprs
        )
        return replace(
            self, blocks=self.blocks.join(block_prefixes, block_keys, "left")
        )

    def _with_columns_of(self, series_stats: DataFrame) -> Self:
        return replace(self, blocks=attach(self.blocks, series_stats, self.ids))


def _compute_series_stats(
    points: DataFrame,
    ids: Sequence[str],
    quantiles: tuple[str, Sequence[Fraction]] | None = None,
) -> DataFrame:
    """Compute the series-level block columns, sharing a scan with the optional ``quantiles``."""
    if quantiles is None:
        stats = aggregate(points, ids, **moment_exprs("x"), total="sum(x)")
    else:
        name, probabilities = quantiles
        stats = exact_quantiles(
            points, ids, "x", probabilities, name, with_moments=True
        )
    return project(
        stats,
        stats.drop(*MOMENTS).columns,
        n="n_values",
        lo="lowest",
        hi="highest",
        total="total",
        mu="mean",
        sigma="if(lowest = highest, 0D, sqrt(variance))",
    )


def _array_sum_expr(element_expr: str, array_expr: str = "xs") -> str:
    return f"aggregate({array_expr}, 0D, (so_far, x) -> so_far + {element_expr})"
