"""Very wide numeric tables stored as one array per row, with principal component analysis (PCA).

Query plans with thousands of columns are slow to analyze and lose whole-stage codegen, so the
arrays are only unpacked into named columns in the final step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.functions.arrays import array_function, to_list_array, to_numpy
from panelcast.functions.sql import double_array, literal, literal_array, quote
from panelcast.operators.columns import compute_array_statistics
from panelcast.operators.partitions import repartition_by_input_size
from panelcast.operators.relational import aggregate, project, union_all
from panelcast.sources.scratch import materialize

# Components below this explained variance ratio are numerical noise.
_MIN_VARIANCE_RATIO = 1e-9
# Loadings whose magnitudes are within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9
# Matrix values compress poorly, so each task can read more file bytes than the default.
_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class Matrix:
    """``frame`` holds the ``keys`` and ``cells``, an ``array<double>`` with one entry per name."""

    frame: DataFrame
    keys: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def from_columns(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Pack all columns other than ``keys`` into the ``cells`` array."""
        names = tuple(name for name in df.columns if name not in keys)
        return cls(project(df, keys, cells=double_array(names)), tuple(keys), names)

    @classmethod
    def joined(
        cls, matrices: Sequence[Self], partition_keys: Sequence[str] = ()
    ) -> Self:
        """Concatenate the columns of ``matrices``, which must all have rows for the same keys.

        If given, ``partition_keys`` is the subset of the keys to partition the result by.
        """
        keys = matrices[0].keys
        union_df = union_all(
            project(matrix.frame, [*keys, "cells"], part=str(index))
            for index, matrix in enumerate(matrices)
        )
        if partition_keys:
            union_df = repartition_by_input_size(
                union_df, partition_keys, _BYTES_PER_TASK
            )
        cells_expr = "flatten(sort_array(collect_list(struct(part, cells))).cells)"
        names = tuple(name for matrix in matrices for name in matrix.names)
        return cls(aggregate(union_df, keys, cells=cells_expr), keys, names)

    def to_columns(self) -> DataFrame:
        """Unpack the ``cells`` array into one column per name."""
        column_exprs = {
            name: f"cells[{index}]" for index, name in enumerate(self.names)
        }
        return project(self.frame, self.keys, **column_exprs)

    def to_rows(self) -> DataFrame:
        """Unpivot to one row per key and name, with ``position``, ``name`` and ``value``."""
        exploded_df = self.frame.selectExpr(
            "*", "posexplode(cells) AS (position, value)"
        )
        name_expr = f"string({literal_array(self.names)}[position])"
        return project(exploded_df, [*self.keys, "position", "value"], name=name_expr)

    def side_by_side(self, pivot_key: str, pivot_values: Sequence[str]) -> Self:
        """Pivot on ``pivot_key`` into ``<value>__<name>`` columns, null where a value is absent."""
        keys = tuple(key for key in self.keys if key != pivot_key)
        null_array = f"array_repeat(double(NULL), {len(self.names)})"
        concat_args = ", ".join(
            f"coalesce(first(cells) FILTER (WHERE {quote(pivot_key)} = {literal(value)}), {null_array})"
            for value in pivot_values
        )
        names = tuple(
            f"{value}__{name}" for value in pivot_values for name in self.names
        )
        return type(self)(
            aggregate(self.frame, keys, cells=f"concat({concat_args})"), keys, names
        )

    def means_per(self, keys: Sequence[str], prefix: str) -> Self:
        """Group by ``keys`` and compute each column's mean, named ``<prefix><name>``."""
        means_df = aggregate(self.to_rows(), [*keys, "position"], mean="avg(value)")
        cells_expr = "sort_array(collect_list(struct(position, mean))).mean"
        packed_df = aggregate(means_df, keys, cells=cells_expr)
        return type(self)(
            packed_df, tuple(keys), tuple(prefix + name for name in self.names)
        )

    def written(self) -> Self:
        """Materialize the matrix so that it is cheap to read repeatedly."""
        return replace(self, frame=materialize(self.frame, "matrix"))

    def standardized(self) -> "Matrix":
        """Drop constant columns and those with missing values, and convert the rest to z-scores."""
        materialized = self.written()
        return Scaling.fit(materialized).apply(materialized)


@dataclass(frozen=True)
class Scaling:
    """Means and standard deviations of a matrix's non-constant columns without missing values."""

    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, matrix: Matrix) -> Self:
        """Compute the scaling parameters of ``matrix`` in a single pass."""
        column_stats = compute_array_statistics(
            matrix.frame, "cells", len(matrix.names)
        )
        valid_stats = {
            name: stats
            for name, stats in zip(matrix.names, column_stats)
            if stats.verdict == "complete"
        }
        return cls(
            list(valid_stats),
            [s.mean for s in valid_stats.values()],
            [s.deviation for s in valid_stats.values()],
        )

    def apply(self, matrix: Matrix) -> Matrix:
        """Convert the fitted columns to z-scores, imputing missing values with the mean."""
        index_by_name = {name: index for index, name in enumerate(matrix.names)}
        indices_expr = f"CAST({literal_array(index_by_name[name] for name in self.names)} AS array<int>)"
        means = literal_array(self.means)
        stddevs = literal_array(self.deviations)
        z_score_expr = f"coalesce((cells[slot] - {means}[k]) / {stddevs}[k], 0D)"
        cells_expr = f"transform({indices_expr}, (slot, k) -> {z_score_expr})"
        scaled_df = project(matrix.frame, matrix.keys, cells=cells_expr)
        return Matrix(scaled_df, matrix.keys, tuple(self.names))


@dataclass(frozen=True)
class Projection:
    """A fitted PCA transform: a ``scaling`` followed by each named component's loadings."""

    scaling: Scaling
    loadings: dict[str, list[float]]

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        """Deserialize a projection from the output of ``dataclasses.asdict``."""
        return cls(Scaling(**record["scaling"]), record["loadings"])

    def apply(self, matrix: Matrix) -> Matrix:
        """Compute component scores for any matrix that has the fitted columns."""
        standardized = self.scaling.apply(matrix)
        if not self.loadings:
            return standardized
        loadings = np.array(list(self.loadings.values())).T

        @array_function
        def compute_scores(rows: np.ndarray) -> np.ndarray:
            return rows @ loadings

        scores_df = standardized.frame.withColumn("cells", compute_scores("cells"))
        return Matrix(scores_df, matrix.keys, tuple(self.loadings))


@dataclass(frozen=True)
class PCAResult:
    """Per-row ``scores``, explained variance ratios, and the ``projection`` to score new rows."""

    scores: Matrix
    shares: tuple[float, ...]
    projection: Projection

    def to_rows(self) -> DataFrame:
        """Return one row per key and ``component``, with its ``score`` and ``variance_share``."""
        return project(
            self.scores.to_rows(),
            self.scores.keys,
            component="position",
            score="value",
            variance_share=f"double({literal_array(self.shares)}[position])",
        )


def fit_pca(
    matrix: Matrix, prefix: str, count: int | None = None, variance: float | None = None
) -> PCAResult:
    """Standardize ``matrix`` and project it onto its top components, named ``<prefix><index>``.

    Keeps at most ``count`` components, stopping once the cumulative explained variance ratio
    exceeds ``variance``. Rows stay distributed. Only the correlation matrix is collected and
    decomposed, which NumPy does in seconds at widths where MLlib's solver needs minutes.
    """
    materialized = matrix.written()
    scaling = Scaling.fit(materialized)
    standardized = scaling.apply(materialized)
    if not standardized.names:
        return PCAResult(standardized, (), Projection(scaling, {}))
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_gram_matrix(standardized.frame))
    variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
    variance_ratios = variance_ratios[variance_ratios >= _MIN_VARIANCE_RATIO][:count]
    if variance is not None:
        variance_ratios = variance_ratios[
            : np.searchsorted(np.cumsum(variance_ratios), variance, side="right") + 1
        ]
    loadings = _normalize_signs(
        eigenvectors[:, ::-1][:, : len(variance_ratios)], standardized.names
    )
    loadings_by_name = {
        f"{prefix}{index}": vector for index, vector in enumerate(loadings.T.tolist())
    }
    projection = Projection(scaling, loadings_by_name)
    return PCAResult(
        projection.apply(materialized), tuple(variance_ratios.tolist()), projection
    )


def _compute_gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute ``Z.T @ Z`` per partition, then sum the partial matrices row by row in Spark."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_numpy(batch["cells"]) for batch in batches if batch.num_rows)
        product = sum(block.T @ block for block in blocks)
        if isinstance(product, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(product)), "part": to_list_array(product)}
            )

    # Each task emits a full square matrix, so cap the partition count at the number of cores.
    cells_df = df.select("cells").coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    partials_df = cells_df.mapInArrow(
        compute_partial_gram, "row bigint, part array<double>"
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(col("part"))))
    gram = (
        partials_df.groupBy("row").agg(sum_expr.alias("total")).toArrow().sort_by("row")
    )
    return to_numpy(gram["total"].combine_chunks())


def _normalize_signs(loadings: np.ndarray, names: Sequence[str]) -> np.ndarray:
    """Make each component's largest-magnitude loading positive, breaking ties by column name."""
    sorted_loadings = loadings[sorted(range(len(names)), key=names.__getitem__)]
    max_indices = np.argmax(
        np.abs(sorted_loadings) >= np.abs(sorted_loadings).max(axis=0) - _TIE_TOLERANCE,
        axis=0,
    )
    return loadings * np.sign(
        sorted_loadings[max_indices, np.arange(loadings.shape[1])]
    )
