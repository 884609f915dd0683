"""Category indexing of string columns for one-hot encoding.

MLlib's ``StringIndexer`` keeps every category in one in-memory list, which does not scale to a
column such as the region, whose cardinality grows with the data. Here only low-cardinality columns
are collected to the driver; the rest stay in a lookup table and are joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import is_one_of, literal, literal_array, quote
from panelcast.operators.joins import MAX_BROADCAST_NAMES, attach
from panelcast.operators.ordering import with_positions
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_dataframe,
    explode_rows,
)
from panelcast.sources.scratch import MaterializedTable, checkpoint

MISSING = "missing"
MAX_COLLECTED_CATEGORIES = 256
_TABLE_SCHEMA = "source string, category string, position bigint"
# Per-row overhead of a lookup table, excluding the category string.
_BYTES_PER_ENTRY = 16


@dataclass(frozen=True)
class CategoryIndex:
    """The categories seen in each column during fitting, as strings in code-point order.

    ``sizes`` holds each column's cardinality. Categories are either collected in ``listed`` or
    stored in ``table``. ``n_bytes`` is computed once, so encoding a few rows never materializes
    that table just to measure its size.
    """

    sizes: dict[str, int]
    n_bytes: dict[str, int]
    listed: dict[str, list[str]]
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_collected: int = MAX_COLLECTED_CATEGORIES,
    ) -> Self:
        """Fit an index on the categories of ``columns``. Nulls map to the category 'missing'."""
        return cls.from_pairs(
            checkpoint(get_distinct_categories(df, columns)), columns, max_collected
        )

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        columns: Sequence[str],
        max_collected: int = MAX_COLLECTED_CATEGORIES,
    ) -> Self:
        """Index the output of :func:`get_distinct_categories`, which is read several times."""
        entry_bytes = f"{_BYTES_PER_ENTRY} + octet_length(category)"
        counts = aggregate(
            pairs, ["source"], size="count(*)", n_bytes=f"sum({entry_bytes})"
        ).collect()
        sizes = dict.fromkeys(columns, 0) | {row.source: row.size for row in counts}
        n_bytes = {row.source: row.n_bytes for row in counts}
        collected = {
            column: [] for column, size in sizes.items() if size <= max_collected
        }
        for source, category in sorted(
            pairs.filter(is_one_of("source", collected)).collect()
        ):
            collected[source].append(category)
        if len(collected) == len(columns):
            return cls(sizes, n_bytes, collected)
        high_cardinality_df = pairs.filter(f"NOT ({is_one_of('source', collected)})")
        return cls(
            sizes,
            n_bytes,
            collected,
            with_positions(high_cardinality_df, ["source"], ["category"]),
        )

    @property
    def width(self) -> int:
        """The number of one-hot indicators: one per column and category."""
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The index of each column's first indicator."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    @property
    def slot_columns(self) -> list[str]:
        """The columns that :meth:`with_slots` adds."""
        return [f"{column}_slot" for column in self.sizes]

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_slot``: the row's one-hot index, or null for an unseen category."""
        joined_df, slots = df, {}
        for index, (column, offset) in enumerate(self.offsets.items()):
            if column in self.listed:
                vocabulary = (
                    f"CAST({literal_array(self.listed[column])} AS array<string>)"
                )
                position = (
                    f"nullif(array_position({vocabulary}, {_category(column)}), 0) - 1"
                )
            else:
                position = f"_position_{index}"
                categories_df = self.table.filter(f"source = {literal(column)}")
                entries = project(
                    categories_df, [], _category="category", **{position: "position"}
                )
                lookup = MaterializedTable(
                    entries, self.sizes[column], self.n_bytes[column], {}
                )
                keyed_df = extend(joined_df, _category=_category(column))
                joined_df = attach(
                    keyed_df, lookup, ["_category"], broadcast_rows=MAX_BROADCAST_NAMES
                )
            slots[f"{column}_slot"] = f"int({offset} + {position})"
        return project(joined_df, df.columns, **slots)

    def indicators(self, spark: SparkSession) -> DataFrame:
        """Return one row per indicator, with its ``slot``, ``source`` column and ``category``."""
        rows = [
            (column, category, position)
            for column, categories in self.listed.items()
            for position, category in enumerate(categories)
        ]
        categories_df = create_local_dataframe(spark, rows, _TABLE_SCHEMA)
        if self.table is not None:
            categories_df = categories_df.unionByName(self.table)
        offsets = ", ".join(
            f"{literal(column)}, {offset}" for column, offset in self.offsets.items()
        )
        slot = f"int(map({offsets})[source] + position)"
        return project(categories_df, ["source", "category"], slot=slot)

    def save(self, path: str) -> dict[str, Any]:
        """Write the table, if any, to a new ``path`` and return the metadata for :meth:`load`."""
        if self.table is not None:
            self.table.write.parquet(path)
        return {"sizes": self.sizes, "n_bytes": self.n_bytes, "listed": self.listed}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        """Load an index from the files and metadata produced by :meth:`save`."""
        has_table = metadata["sizes"].keys() != metadata["listed"].keys()
        table = spark.read.schema(_TABLE_SCHEMA).parquet(path) if has_table else None
        return cls(metadata["sizes"], metadata["n_bytes"], metadata["listed"], table)


def get_distinct_categories(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct (``source`` column, ``category``) pairs for each ``keep_cols`` group."""
    pair_exprs = [
        {"source": literal(column), "category": _category(column)} for column in columns
    ]
    if not pair_exprs:
        return project(df, keep_cols, source="''", category="''").limit(0)
    return explode_rows(df, keep_cols, pair_exprs).distinct()


def _category(column: str) -> str:
    return f"coalesce(string({quote(column)}), {literal(MISSING)})"
