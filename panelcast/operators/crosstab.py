"""Cross-tabs: one row per key and one column per category.

All cross-tabs of a table share one scan and a two-stage aggregation. The first stage groups by key
and member (the value being distinct-counted), which spreads a hot key over many tasks. The second
sums over the members, so no set of distinct values is ever held in memory.

A small list of declared categories is aggregated directly into columns. Categories discovered from
the data can have high cardinality, so they are aggregated in long format and pivoted afterwards.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelcast.functions.sql import (
    finite_or_null,
    is_one_of,
    literal,
    literal_array,
    quote,
    truncate_sum,
)
from panelcast.operators.joins import attach
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_dataframe,
    explode_rows,
    union_all,
)
from panelcast.sources.scratch import materialize

_MAX_SLUG_LENGTH = 48


class Measure(Enum):
    """The aggregation applied to the non-null values in a cell."""

    COUNT = auto()
    DISTINCT = auto()
    SUM = auto()
    TRUNCATED_SUM = auto()


@dataclass(frozen=True)
class CrossTab:
    """Cross-tab spec: the ``measure`` of ``value`` for each of the ``categories`` of column ``by``.

    An empty cell is 0, but all cells of a key are null if ``by`` is null in all its rows.
    """

    prefix: str
    by: str
    measure: Measure
    value: str
    categories: tuple[str | int, ...]

    @property
    def name(self) -> str:
        """The prefix in snake case."""
        return _slugify(self.prefix)

    @property
    def columns(self) -> list[str]:
        """The output column names, derived only from the prefix and the category.

        Spark column names are case-insensitive, so a category that is not plain lower-case words
        gets a hash of its exact text appended to avoid collisions.
        """
        return [
            f"{self.name}_{_column_suffix(str(category))}"
            for category in self.categories
        ]


def cross_tabulate(
    df: DataFrame, keys: Sequence[str], tabs: Sequence[CrossTab]
) -> DataFrame:
    """Return one row per key, with a column for each declared category in ``tabs``.

    ``df`` may be a streaming DataFrame. All distinct counts must use the same column.
    """
    distinct_cols = sorted(
        {tab.value for tab in tabs if tab.measure is Measure.DISTINCT}
    )
    if len(distinct_cols) > 1:
        raise ValueError(
            f"Distinct counts of different columns need separate calls: {distinct_cols}"
        )
    if df.isStreaming:
        partial_df = _stream_contributions(df, keys, tabs)
    else:
        partial_df = _aggregate_by_member(df, [*keys, *distinct_cols], tabs)

    agg_exprs = []
    for tab_index, tab in enumerate(tabs):
        for cell_col in _dense_cell_exprs(tab_index, tab):
            sum_expr = f"coalesce(sum({cell_col}), 0)"
            cell_expr = (
                truncate_sum(sum_expr)
                if tab.measure is Measure.TRUNCATED_SUM
                else sum_expr
            )
            agg_exprs.append(f"if(max(_seen_{tab_index}), {cell_expr}, NULL)")
    output_cols = [name for tab in tabs for name in tab.columns]
    return aggregate(partial_df, keys, **dict(zip(output_cols, agg_exprs, strict=True)))


@dataclass(frozen=True)
class DiscoveredCrossTabs:
    """``tabs`` with sorted categories discovered from a table, and their ``cells`` in long format.

    Each row has the ``keys``, the ``tab`` index, the column index across all tabs (``slot``) and
    the integer ``cell`` value. Empty cells have no row.
    """

    keys: Sequence[str]
    tabs: Sequence[CrossTab]
    cells: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], tabs: Sequence[CrossTab]) -> Self:
        """Build the cross-tabs from ``df``. Per-row cost is independent of the category count."""
        exploded_df = explode_rows(
            df,
            keys,
            [_sparse_cell_exprs(tab_index, tab) for tab_index, tab in enumerate(tabs)],
        )
        cell_keys = [*keys, "tab", "category"]
        per_member_df = aggregate(
            exploded_df.filter("category IS NOT NULL"),
            [*cell_keys, "member"],
            whole="sum(whole)",
            fraction="sum(fraction)",
        )
        cell_expr = (
            f"coalesce(sum(whole), {truncate_sum('sum(fraction)')}, count(member))"
        )
        cells_df = materialize(
            aggregate(per_member_df, cell_keys, cell=cell_expr), "cells"
        )

        category_rows = cells_df.select("tab", "category").distinct().collect()
        dtypes = dict(df.dtypes)
        resolved_tabs, slots = [], []
        for tab_index, tab in enumerate(tabs):
            parse = int if dtypes[tab.by].endswith("int") else str
            categories = sorted(
                parse(text) for index, text in category_rows if index == tab_index
            )
            resolved_tabs.append(replace(tab, categories=tuple(categories)))
            slots += [
                (tab_index, str(category), slot)
                for slot, category in enumerate(categories, len(slots))
            ]
        lookup_df = create_local_dataframe(
            df.sparkSession, slots, "tab int, category string, slot int"
        )
        return cls(
            keys,
            resolved_tabs,
            attach(cells_df, lookup_df, ["tab", "category"], "inner"),
        )

    def wide(self, only_tab: CrossTab | None = None) -> DataFrame:
        """Pivot all tabs, or just ``only_tab``, to one row per key that has a cell in them."""
        selected_indices = [
            tab_index
            for tab_index, tab in enumerate(self.tabs)
            if only_tab in (None, tab)
        ]
        sparse_df = aggregate(
            self.cells.filter(is_one_of("tab", selected_indices)),
            self.keys,
            _tabs="collect_set(tab)",
            _cells="sort_array(collect_list(struct(slot, cell)))",
        )
        padding_expr = (
            "array_repeat(0L, own.slot - coalesce(get(_cells, n - 1).slot + 1, 0))"
        )
        dense_df = extend(
            sparse_df,
            _row=f"flatten(transform(_cells, (own, n) -> array_append({padding_expr}, own.cell)))",
        )
        tab_columns = [
            (tab_index, name)
            for tab_index, tab in enumerate(self.tabs)
            for name in tab.columns
        ]
        column_exprs = {
            name: f"if(array_contains(_tabs, {tab_index}), coalesce(get(_row, {slot}), 0L), NULL)"
            for slot, (tab_index, name) in enumerate(tab_columns)
            if tab_index in selected_indices
        }
        return project(dense_df, self.keys, **column_exprs)

    def report(self) -> DataFrame:
        """Return ``n_nonzero``, ``total`` and the tab's ``n_keys`` for each raw ``column_name``."""
        tab_keys_df = self.cells.select(*self.keys, "tab").distinct()
        key_counts_df = aggregate(tab_keys_df, ["tab"], n_keys="count(*)")
        totals_df = aggregate(
            self.cells,
            ["tab", "category"],
            n_nonzero="count_if(cell != 0)",
            total="sum(cell)",
        )
        prefix_expr = f"{literal_array(tab.prefix for tab in self.tabs)}[tab]"
        report_df = extend(
            totals_df.join(broadcast(key_counts_df), "tab"),
            column_name=f"{prefix_expr} || category",
        )
        return project(report_df, ["column_name", "n_keys", "n_nonzero", "total"])


def _sparse_cell_exprs(tab_index: int, tab: CrossTab) -> dict[str, str]:
    """Build expressions for a row's contribution to its cell: a member, an integer or a double."""
    value_col = quote(tab.value)
    null_exprs = {
        "member": "string(NULL)",
        "whole": "bigint(NULL)",
        "fraction": "double(NULL)",
    }
    exprs_by_measure = {
        Measure.COUNT: {"whole": f"bigint({value_col} IS NOT NULL)"},
        Measure.DISTINCT: {"member": f"string({value_col})"},
        Measure.SUM: {"whole": f"bigint({value_col})"},
        Measure.TRUNCATED_SUM: {"fraction": finite_or_null(f"double({value_col})")},
    }
    key_exprs = {"tab": str(tab_index), "category": f"string({quote(tab.by)})"}
    return key_exprs | null_exprs | exprs_by_measure[tab.measure]


def _slugify(text: str) -> str:
    return re.sub("[^a-z0-9]+", "_", text.lower())[:_MAX_SLUG_LENGTH].strip("_")


def _column_suffix(category: str) -> str:
    slug = _slugify(category)
    if slug and slug.replace("_", " ") == category:
        return slug
    return f"{slug}__{hashlib.sha256(category.encode()).hexdigest()[:12]}"


def _dense_cell_exprs(tab_index: int, tab: CrossTab) -> dict[str, str]:
    """Build expressions for a row's contribution to every cell of a cross-tab."""
    value_col = quote(tab.value)
    value_expr = {
        Measure.SUM: value_col,
        Measure.TRUNCATED_SUM: finite_or_null(value_col),
    }.get(tab.measure, f"int({value_col} IS NOT NULL)")
    return {
        f"_cell_{tab_index}_{slot}": f"if({quote(tab.by)} = {literal(category)}, {value_expr}, 0)"
        for slot, category in enumerate(tab.categories)
    }


def _aggregate_by_member(
    df: DataFrame, keys: Sequence[str], tabs: Sequence[CrossTab]
) -> DataFrame:
    agg_exprs = {}
    for tab_index, tab in enumerate(tabs):
        agg_func = "max" if tab.measure is Measure.DISTINCT else "sum"
        agg_exprs[f"_seen_{tab_index}"] = f"max({quote(tab.by)} IS NOT NULL)"
        for cell_col, cell_expr in _dense_cell_exprs(tab_index, tab).items():
            agg_exprs[cell_col] = f"{agg_func}({cell_expr})"
    return aggregate(df, keys, **agg_exprs)


def _stream_contributions(
    stream_df: DataFrame, keys: Sequence[str], tabs: Sequence[CrossTab]
) -> DataFrame:
    """Return cell contributions, deduplicating members since a stream can't be aggregated twice."""
    exprs_by_tab = [
        _dense_cell_exprs(tab_index, tab) for tab_index, tab in enumerate(tabs)
    ]
    seen_exprs = {
        f"_seen_{tab_index}": f"{quote(tab.by)} IS NOT NULL"
        for tab_index, tab in enumerate(tabs)
    }
    defaults = dict.fromkeys(seen_exprs, "false") | {
        name: "0" for cell_exprs in exprs_by_tab for name in cell_exprs
    }
    row_exprs = defaults | seen_exprs
    distinct_dfs = []
    for tab, cell_exprs in zip(tabs, exprs_by_tab):
        if tab.measure is Measure.DISTINCT:
            members_df = project(stream_df, [*keys, tab.by, tab.value]).dropna(
                subset=tab.value
            )
            members_df = members_df.filter(is_one_of(quote(tab.by), tab.categories))
            members_df = members_df.mapInArrow(
                _deduplicate_batches, members_df.schema
            ).dropDuplicates()
            distinct_dfs.append(project(members_df, keys, **defaults | cell_exprs))
        else:
            row_exprs |= cell_exprs
    return union_all([project(stream_df, keys, **row_exprs), *distinct_dfs])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch map-side, since streaming ``dropDuplicates`` shuffles every row."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
