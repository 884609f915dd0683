"""Summary statistics, mean imputation and standardization for many numeric columns at once."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import double_array, finite_or_null, literal_array
from panelcast.functions.statistics import deviation, exact_mean
from panelcast.operators.relational import (
    aggregate,
    extend,
    map_columns,
    create_local_dataframe,
)
from panelcast.sources.stored import VersionLog


@dataclass(frozen=True)
class ColumnStatistics:
    """Summary statistics for one column. NaN and infinity count as missing values."""

    n_rows: int = 0
    n_missing: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    deviation: float | None = None

    @property
    def verdict(self) -> str:
        """The first status that applies: 'empty', 'incomplete', 'constant' or 'complete'."""
        if self.n_missing == self.n_rows:
            return "empty"
        if self.n_missing:
            return "incomplete"
        return "constant" if self.minimum == self.maximum else "complete"


def compute_array_statistics(
    df: DataFrame, array_expr: str, width: int
) -> list[ColumnStatistics]:
    """Compute statistics for each position of ``array_expr``, an ``array<double>`` SQL expression.

    Grouping by position keeps the plan narrow, so whole-stage codegen applies for any ``width``.
    """
    exploded_df = df.selectExpr(f"posexplode({array_expr}) AS (position, value)")
    summary = aggregate(
        extend(exploded_df, value=finite_or_null("value")),
        ["position"],
        n_rows="count(*)",
        n_missing="count_if(value IS NULL)",
        minimum="min(value)",
        maximum="max(value)",
        mean=exact_mean("value"),
        deviation=deviation("value"),
    )
    stats_by_position = {
        position: ColumnStatistics(*fields) for position, *fields in summary.collect()
    }
    return [
        stats_by_position.get(position, ColumnStatistics()) for position in range(width)
    ]


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute statistics for the given numeric or boolean columns in a single pass over ``df``."""
    return dict(
        zip(columns, compute_array_statistics(df, double_array(columns), len(columns)))
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row for each of ``columns``, with its statistics and verdict."""
    rows = [
        (
            name,
            stats.n_rows,
            stats.n_missing,
            stats.minimum,
            stats.maximum,
            stats.mean,
            stats.verdict,
        )
        for name, stats in compute_column_statistics(df, columns).items()
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, n_rows bigint, n_null bigint,"
        " minimum double, maximum double, mean double, verdict string",
    )


@dataclass(frozen=True)
class Standardizer:
    """Imputes and standardizes columns using fitted means and scales.

    A column with no values at fit time has a mean of None and is transformed to all zeros.
    """

    means: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit each column's mean, and its population standard deviation after mean imputation."""
        column_stats = compute_column_statistics(df, columns)
        scales = {
            name: (
                stats.deviation * math.sqrt(1 - stats.n_missing / stats.n_rows)
                if stats.deviation
                else 1.0
            )
            for name, stats in column_stats.items()
        }
        return cls({name: stats.mean for name, stats in column_stats.items()}, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores, using 0 for missing values."""
        means = literal_array(self.means.values())
        scales = literal_array(self.scales.values())
        z_score = (
            f"coalesce(({finite_or_null('value')} - {means}[k]) / {scales}[k], 0D)"
        )
        return map_columns(df, list(self.means), z_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the parameters as the current version at ``path``."""
        versions = VersionLog(spark, path)
        versions.commit(asdict(self), versions.current())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the parameters stored by :meth:`save`."""
        record = VersionLog(spark, path).require()
        return cls(record["means"], record["scales"])
