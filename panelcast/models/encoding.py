"""Encoding of feature columns into model input vectors."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from panelcast.functions.sql import array, double_array, finite_or_null, literal, quote
from panelcast.models.bins import SAMPLE_ROWS, bin_borders, bin_numbers
from panelcast.operators.categories import CategoryIndex, get_distinct_categories
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_dataframe,
)
from panelcast.session import run_concurrently
from panelcast.sources.scratch import checkpoint, materialize

CODES = "input_codes"
VECTOR = "input_vector"
BINS, RANKS = "_bins", "_ranks"
_INDICATOR_INDICES = "_slots"
# The code for categories not seen during training.
UNSEEN_CODE = 0


@dataclass(frozen=True)
class ColumnRoles:
    """A model's numeric and categorical feature columns. A column can be both.

    ``open_ended`` lists the categorical columns whose cardinality may grow with the data, such as
    the region. These often contain unseen categories at forecast time.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    open_ended: tuple[str, ...] = ()

    @classmethod
    def from_schema(
        cls,
        schema: StructType,
        ignore: Collection[str] = (),
        also_categorical: Sequence[str] = (),
        fixed_cardinality: Collection[str] = (),
    ) -> Self:
        """Infer roles: numbers and booleans are numeric (sorted by name), strings are categorical.

        String columns are open-ended unless listed in ``fixed_cardinality``.
        """
        dtypes = {
            field.name: field.dataType for field in schema if field.name not in ignore
        }
        numeric_cols = [
            name
            for name in dtypes
            if isinstance(dtypes[name], NumericType | BooleanType)
        ]
        string_cols = [name for name in dtypes if isinstance(dtypes[name], StringType)]
        open_ended = tuple(
            name for name in string_cols if name not in fixed_cardinality
        )
        return cls(
            tuple(sorted(numeric_cols)), (*string_cols, *also_categorical), open_ended
        )

    def check(self, df: DataFrame) -> None:
        """Raise ``ValueError`` listing inputs that are missing from ``df`` or have the wrong type."""
        numeric_cols = ColumnRoles.from_schema(df.schema).numeric
        invalid_cols = set(self.numeric).difference(numeric_cols) | set(
            self.categorical
        ) - set(df.columns)
        if invalid_cols:
            raise ValueError(
                f"Model inputs are missing or not numeric: {sorted(invalid_cols)}"
            )

    def pack(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select ``keep_cols``, the categorical columns and a packed ``numeric_values`` array."""
        self.check(df)
        columns = dict.fromkeys([*keep_cols, *self.categorical])
        return project(df, columns, numeric_values=double_array(self.numeric))

    def pack_for_passes(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Like :meth:`pack`, but materialize first, as columns compress far better than arrays."""
        self.check(df)
        columns = dict.fromkeys([*keep_cols, *self.categorical, *self.numeric])
        return self.pack(materialize(project(df, columns), "model-inputs"), keep_cols)


def with_indicator_indices(
    df: DataFrame, keep_cols: Sequence[str], categories: CategoryIndex
) -> DataFrame:
    """Select ``keep_cols`` and each row's one-hot indices for :func:`build_design_matrix`.

    High-cardinality lookups require a shuffle, which is best done while the rows are narrow.
    """
    slots = f"CAST({array(map(quote, categories.slot_columns))} AS array<int>)"
    return project(categories.with_slots(df), keep_cols, **{_INDICATOR_INDICES: slots})


def build_design_matrix(
    df: DataFrame,
    keep_cols: Sequence[str],
    roles: ColumnRoles,
    categories: CategoryIndex,
    indexed_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the full design matrix in sparse form, for any estimator that accepts missing values.

    A row's vector has ``width`` positions: its ``numeric_values``, then one indicator per category,
    of which those at ``hot_positions`` are 1. For each of ``indexed_cols``, ``<column>_index``
    holds the category's index within that column. The category lookup is skipped if ``df`` has
    already been through :func:`with_indicator_indices`.
    """
    n_numeric = len(roles.numeric)
    if _INDICATOR_INDICES in df.columns:
        packed_df = roles.pack(df, [*keep_cols, _INDICATOR_INDICES])
    else:
        packed_df = with_indicator_indices(
            roles.pack(df, keep_cols), [*keep_cols, "numeric_values"], categories
        )
    slots = {
        column: f"{_INDICATOR_INDICES}[{index}]"
        for index, column in enumerate(categories.sizes)
    }
    positions = array(f"{n_numeric} + {slot}" for slot in slots.values())
    return project(
        packed_df,
        [*keep_cols, "numeric_values"],
        hot_positions=f"array_compact({positions})",
        width=str(n_numeric + categories.width),
        **{
            f"{name}_index": f"{slots[name]} - {categories.offsets[name]}"
            for name in indexed_cols
        },
    )


def design_layout(
    spark: SparkSession, roles: ColumnRoles, categories: CategoryIndex
) -> DataFrame:
    """Return the ``feature`` name at each ``position`` of :func:`build_design_matrix`."""
    numeric_features = create_local_dataframe(
        spark, enumerate(roles.numeric), "position int, feature string"
    )
    indicators = project(
        categories.indicators(spark),
        [],
        position=f"{len(roles.numeric)} + slot",
        feature="concat(source, '=', category)",
    )
    return numeric_features.unionByName(indicators)


@dataclass(frozen=True)
class InputEncoding:
    """A fitted encoding that maps any row to non-null integer codes.

    The codes are each numeric feature's bin within its ``borders``, with missing values imputed by
    the training mean; a missing-value flag for each numeric position in ``flagged``; and one code
    per categorical column: the category's 1-based rank, or ``UNSEEN_CODE``. The width therefore
    depends only on the columns, never on their cardinality. Input rows must be in the format
    returned by :meth:`ColumnRoles.pack`.
    """

    roles: ColumnRoles
    means: tuple[float, ...]
    borders: tuple[tuple[float, ...], ...]
    flagged: tuple[int, ...]
    categories: CategoryIndex

    @classmethod
    def fit(cls, packed_df: DataFrame, roles: ColumnRoles) -> Self:
        """Fit the means, bins, missing-value flags and categories on ``packed_df``."""
        return EncodingSummary.of(packed_df, roles).encoding()

    @property
    def sources(self) -> list[str]:
        """The source column of each code position. Open-ended categorical columns come last."""
        numeric_cols = self.roles.numeric
        return [
            *numeric_cols,
            *(numeric_cols[position] for position in self.flagged),
            *self._nominal,
        ]

    @property
    def arities(self) -> dict[int, int]:
        """The number of codes at each categorical position, including ``UNSEEN_CODE``."""
        indexed_cols = enumerate(self._nominal, len(self.means) + len(self.flagged))
        return {
            position: self.categories.sizes[name] + 1 for position, name in indexed_cols
        }

    def transform(self, packed_df: DataFrame) -> DataFrame:
        """Replace ``numeric_values`` with CODES. ``packed_df`` may be a streaming DataFrame."""
        codes = f"concat(CAST({BINS} AS array<int>), {RANKS})"
        keep_cols = packed_df.drop("numeric_values").columns
        return project(self.with_bins_and_ranks(packed_df), keep_cols, **{CODES: codes})

    def with_bins_and_ranks(self, packed_df: DataFrame) -> DataFrame:
        """Like :meth:`transform`, but split into BINS (bins and flags as bytes) and category RANKS."""
        offsets = self.categories.offsets
        ranks = array(
            f"coalesce({quote(f'{name}_slot')} - {offsets[name]} + 1, {UNSEEN_CODE})"
            for name in self._nominal
        )
        bins = expr("CAST(array() AS array<tinyint>)")
        if self.means:
            bins = bin_numbers("numeric_values", self.means, self.borders, self.flagged)
        # High-cardinality lookups require a shuffle, so shrink the numeric features to bytes first.
        binned_df = packed_df.withColumn(BINS, bins).drop("numeric_values")
        indexed_df = self.categories.with_slots(binned_df)
        return project(
            indexed_df, binned_df.columns, **{RANKS: f"CAST({ranks} AS array<int>)"}
        )

    def vector(
        self, positions: Sequence[int], extra_arities: Mapping[str, int] | None = None
    ) -> Column:
        """Assemble the codes at ``positions`` into the MLlib ``VECTOR`` column.

        ``extra_arities`` maps each additional categorical column to append to its arity.
        """
        extra_arities = extra_arities or {}
        if list(positions) == list(range(len(positions))) and not extra_arities:
            selected = f"slice({CODES}, 1, {len(positions)})"
        else:
            selected = array(
                [
                    *(f"get({CODES}, {position})" for position in positions),
                    *extra_arities,
                ]
            )
        vector = array_to_vector(expr(f"CAST({selected} AS array<double>)"))
        arities = [*map(self.arities.get, positions), *extra_arities.values()]
        return vector.alias(VECTOR, metadata=build_vector_metadata(arities))

    def save(self, path: str) -> dict[str, Any]:
        """Write any category table to a new ``path`` and return the metadata for :meth:`load`."""
        return {
            "roles": asdict(self.roles),
            "means": self.means,
            "borders": self.borders,
            "flagged": self.flagged,
            "categories": self.categories.save(path),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        """Load an encoding from the files and metadata produced by :meth:`save`."""
        return cls(
            ColumnRoles(
                **{role: tuple(names) for role, names in metadata["roles"].items()}
            ),
            tuple(metadata["means"]),
            tuple(map(tuple, metadata["borders"])),
            tuple(metadata["flagged"]),
            CategoryIndex.load(spark, path, metadata["categories"]),
        )

    @property
    def _nominal(self) -> list[str]:
        return sorted(
            self.roles.categorical, key=lambda name: name in self.roles.open_ended
        )


@dataclass(frozen=True)
class EncodingSummary:
    """Per-fold statistics for fitting encodings, so a fold can be held out without a rescan.

    ``fold_sizes`` holds each fold's row count. ``numbers`` holds the count and sum of values per
    fold and position, plus a checksum of the rows where the value is missing. ``categories`` holds
    each fold's distinct categories. Only the bin borders come from a ``sample``, like MLlib's own
    split candidates: at most ``SAMPLE_ROWS`` rows, selected by content hash.
    """

    roles: ColumnRoles
    fold_sizes: dict[int, int]
    numbers: list[Row]
    categories: DataFrame
    sample: pa.Table

    @classmethod
    def of(cls, packed_df: DataFrame, roles: ColumnRoles, fold_expr: str = "0") -> Self:
        """Summarize ``packed_df`` for each value of the SQL expression ``fold_expr``."""
        # The sum of row hashes identifies a set of rows. Hashes are truncated to avoid overflow.
        hashed_df = extend(
            packed_df,
            _fold=fold_expr,
            _row=f"shiftright({_content_hash(packed_df)}, 8)",
        )
        fold_sizes = dict(aggregate(hashed_df, ["_fold"], n_rows="count(*)").collect())
        exploded_df = hashed_df.selectExpr(
            "_fold", "_row", "posexplode(numeric_values) AS (position, value)"
        )
        numeric_stats = aggregate(
            extend(exploded_df, value=finite_or_null("value")),
            ["_fold", "position"],
            n_values="count(value)",
            total="coalesce(sum(value), 0D)",
            gaps="sum(_row) FILTER (WHERE value IS NULL)",
        )
        sampled_df = hashed_df.filter(
            f"_row % {sum(fold_sizes.values()) // SAMPLE_ROWS + 1} = 0"
        )
        sorted_sample = project(
            sampled_df, ["_row", "_fold", "numeric_values"]
        ).orderBy("_row", "_fold")
        results = run_concurrently(
            packed_df.sparkSession,
            lambda: sorted(numeric_stats.collect()),
            lambda: checkpoint(
                get_distinct_categories(hashed_df, roles.categorical, ["_fold"])
            ),
            sorted_sample.limit(SAMPLE_ROWS).toArrow,
        )
        return cls(roles, fold_sizes, *results)

    @property
    def greatest_width(self) -> int:
        """An upper bound on the number of codes per row, whichever fold is held out."""
        nullable_positions = {
            row.position for row in self.numbers if row.gaps is not None
        }
        return (
            len(self.roles.numeric)
            + len(nullable_positions)
            + len(self.roles.categorical)
        )

    def n_rows(self, without_fold: int | None = None) -> int:
        """Return the row count, excluding ``without_fold`` if given."""
        return sum(
            size for fold, size in self.fold_sizes.items() if fold != without_fold
        )

    def encoding(self, without_fold: int | None = None) -> InputEncoding:
        """Fit an encoding from the summary, excluding ``without_fold`` if given."""
        if not self.n_rows(without_fold):
            raise ValueError("There are no rows to learn from")
        counts = Counter()
        totals = Counter()
        null_checksums = Counter()
        for fold, position, n_values, total, checksum in self.numbers:
            if fold != without_fold:
                counts[position] += n_values
                totals[position] += total
                if checksum is not None:
                    null_checksums[position] += checksum
        means = tuple(
            totals[position] / max(1, counts[position]) for position in sorted(counts)
        )
        # Columns from the same join are null in the same rows, so they share one missing-value flag.
        flag_positions = {
            null_checksums[position]: position
            for position in sorted(null_checksums, reverse=True)
        }
        pairs = self.categories.filter(f"NOT _fold <=> {literal(without_fold)}").drop(
            "_fold"
        )
        return InputEncoding(
            self.roles,
            means,
            tuple(map(bin_borders, self._sampled_columns(without_fold), means)),
            tuple(sorted(flag_positions.values())),
            CategoryIndex.from_pairs(pairs.distinct(), self.roles.categorical),
        )

    def _sampled_columns(self, without_fold: int | None) -> np.ndarray:
        values = self.sample["numeric_values"].combine_chunks().flatten()
        shape = (self.sample.num_rows, len(self.roles.numeric))
        train_mask = self.sample["_fold"].to_numpy() != without_fold
        return values.to_numpy(zero_copy_only=False).reshape(shape)[train_mask].T


def build_vector_metadata(arities: Sequence[int | None]) -> dict[str, Any]:
    """Build MLlib vector metadata that marks entries with an arity as nominal.

    Trees can then split the categories into any two subsets, rather than at a threshold as they
    would for a continuous feature.
    """
    nominal = [
        {"idx": index, "num_vals": arity}
        for index, arity in enumerate(arities)
        if arity
    ]
    attributes = {"attrs": {"nominal": nominal}} if nominal else {}
    return {"ml_attr": {"num_attrs": len(arities), **attributes}}


def _content_hash(df: DataFrame) -> str:
    """Build SQL that hashes rows at float precision, as trailing digits vary with summation order."""
    downcasts = {"double": "float", "array<double>": "array<float>"}
    values = (
        f"CAST({quote(name)} AS {downcasts.get(dtype, dtype)})"
        for name, dtype in df.dtypes
    )
    return f"hash({', '.join(values)})"
