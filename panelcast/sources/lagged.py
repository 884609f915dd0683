"""Incremental updates to a stored table with lag columns, at a cost proportional to the change.

A changed row affects the next few rows of its series and depends on the previous few. These
neighbours are found using only key columns: first in adjacent months, then in other months only
for series with gaps. Only months that contain a neighbour are read in full, and only those with
changed values are rewritten. When a change is large relative to the table, nearly every row is a
neighbour, so it is merged with the whole table in a single shuffle instead.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from panelcast.functions.sql import is_one_of, quote
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.lags import refresh_lags
from panelcast.operators.partitions import repartition_by_input_size
from panelcast.operators.relational import aggregate, extend, over_clause, project
from panelcast.sources.scratch import materialize
from panelcast.sources.stored import MonthlyTable

# Change types for a key. If several apply, the highest takes precedence.
_UNCHANGED, _REMOVED, _WRITTEN = range(3)
# A change is large if the table has at most this many times as many months and rows.
_LARGE_FACTOR = 3
_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class LaggedTable:
    """A ``table`` with one row per month and ``series``, and ``periods`` lags of ``columns``."""

    table: MonthlyTable
    series: Sequence[str]
    columns: Sequence[str]
    periods: int

    def upsert(self, source_df: DataFrame) -> None:
        """Idempotently insert or update the rows of ``source_df``, which has no lag columns."""
        self.replace_months(source_df, ())

    def replace_months(
        self, source_df: DataFrame, months_to_clear: Collection[str], **metadata: Any
    ) -> None:
        """Delete all rows in ``months_to_clear`` and upsert ``source_df`` in a single commit."""
        table, key_cols = self.table, self._key
        source_df = materialize(source_df, "arrivals")
        affected_months = {*months_to_clear, *table.months_in(source_df)}
        if not affected_months:
            return
        if not months_to_clear and self._is_large(source_df, affected_months):
            self._merge(source_df, affected_months, metadata)
            return
        changes_df = project(source_df, key_cols, _fate=str(_WRITTEN)).unionByName(
            project(table.read(months_to_clear), key_cols, _fate=str(_REMOVED))
        )
        neighbour_keys_df = broadcast_if_small(
            self._neighbours(changes_df, affected_months)
        )
        neighbours_df = table.read(table.months_in(neighbour_keys_df)).join(
            neighbour_keys_df, key_cols
        )
        combined_df = neighbours_df.unionByName(
            extend(source_df, _is_new="true"), allowMissingColumns=True
        )
        refreshed_df = refresh_lags(
            combined_df, self.series, table.month, self.columns, self.periods
        )
        updates_df = materialize(
            refreshed_df.filter("_is_new OR (_follows AND lags_changed)"), "updates"
        )

        months_to_rewrite = {*months_to_clear, *table.months_in(updates_df)}
        existing_df = table.read(months_to_rewrite.difference(months_to_clear))
        unchanged_df = existing_df.join(
            broadcast_if_small(project(updates_df, key_cols)), key_cols, "left_anti"
        )
        table.replace(
            project(updates_df, existing_df.columns).unionByName(unchanged_df),
            months_to_rewrite,
            **metadata,
        )

    @property
    def _key(self) -> list[str]:
        return [self.table.month, *self.series]

    def _is_large(self, source_df: DataFrame, affected_months: set[str]) -> bool:
        if len(self.table.folders()) > _LARGE_FACTOR * len(affected_months):
            return False
        return self.table.read().count() <= _LARGE_FACTOR * source_df.count()

    def _merge(
        self, source_df: DataFrame, affected_months: set[str], metadata: dict[str, Any]
    ) -> None:
        """Upsert ``source_df`` by merging it with the whole table in one shuffle by series."""
        table = self.table
        month_col = quote(self.table.month)
        existing_df = self.table.read()
        combined_df = existing_df.unionByName(
            extend(source_df, _is_new="true"), allowMissingColumns=True
        )
        # An existing row sorts immediately before the new row that replaces it.
        next_month_expr = (
            f"lead({month_col}) {over_clause(self.series, f'{month_col}, _is_new')}"
        )
        ordered_df = extend(
            repartition_by_input_size(combined_df, self.series, _BYTES_PER_TASK),
            _following=next_month_expr,
        )
        deduplicated_df = ordered_df.filter(
            f"_is_new OR NOT ({month_col} <=> _following)"
        )
        merged_df = refresh_lags(
            deduplicated_df, self.series, table.month, self.columns, self.periods
        )
        if not affected_months.issuperset(table.folders()):
            merged_df = materialize(merged_df, "merged")
            affected_months = affected_months.union(
                table.months_in(merged_df.filter("lags_changed"))
            )
            merged_df = merged_df.filter(is_one_of(month_col, sorted(affected_months)))
        table.replace(
            project(merged_df, existing_df.columns), affected_months, **metadata
        )

    def _neighbours(
        self, changes_df: DataFrame, affected_months: set[str]
    ) -> DataFrame:
        """Return unchanged keys within lag range of a change; ``_follows`` flags those after one."""
        months = sorted({*self.table.folders(), *affected_months})
        max_lag = self.periods
        adjacent_months = {
            month
            for index, centre_month in enumerate(months)
            if centre_month in affected_months
            for month in months[max(0, index - max_lag) : index + max_lag + 1]
        }
        adjacent_keys_df = self._stored_keys(
            adjacent_months, project(changes_df, self.series).distinct()
        )
        keys_df = aggregate(
            adjacent_keys_df.unionByName(changes_df), self._key, _fate="max(_fate)"
        )
        if other_months := set(months) - adjacent_months:
            keys_df = materialize(keys_df, "keys")
            month_counts_df = aggregate(
                keys_df, self.series, _months=f"count_if(_fate != {_REMOVED})"
            )
            series_with_gaps_df = month_counts_df.filter(
                f"_months < {len(adjacent_months)}"
            )
            keys_df = keys_df.unionByName(
                self._stored_keys(other_months, series_with_gaps_df)
            )

        series_window = over_clause(self.series, quote(self.table.month))
        ranked_df = extend(
            keys_df, _rank=f"count_if(_fate != {_REMOVED}) {series_window}"
        )

        def has_change_expr(lookahead: int) -> str:
            window_frame = (
                f"RANGE BETWEEN {max_lag} PRECEDING AND {lookahead} FOLLOWING"
            )
            return f"max(_fate) {over_clause(self.series, '_rank', window_frame)} != {_UNCHANGED}"

        flagged_df = extend(
            ranked_df, _is_near=has_change_expr(max_lag), _follows=has_change_expr(0)
        )
        return project(
            flagged_df.filter(f"_is_near AND _fate = {_UNCHANGED}"),
            [*self._key, "_follows"],
        )

    def _stored_keys(self, months: set[str], series_df: DataFrame) -> DataFrame:
        keys_df = project(self.table.read(months), self._key, _fate=str(_UNCHANGED))
        return keys_df.join(
            broadcast_if_small(series_df), list(self.series), "left_semi"
        )
