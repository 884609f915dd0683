"""Summary statistics (count, mean, variance, min, max) that merge without rescanning the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.statistics import exact_mean
from panelcast.operators.relational import aggregate, extend, over_clause


def moment_exprs(value_expr: str) -> dict[str, str]:
    """Build aggregate expressions for the moments of the non-null values of ``value_expr``."""
    return {
        "n_values": f"count({value_expr})",
        "mean": exact_mean(value_expr),
        "variance": f"var_pop({value_expr})",
        "lowest": f"min({value_expr})",
        "highest": f"max({value_expr})",
    }


def merge_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments by ``keys``. Each group must have only a few partial aggregates.

    The partial means are centered before squaring to avoid losing precision when the mean is large.
    """
    pooled_mean = f"try_divide(sum(n_values * mean) {over_clause(keys)}, sum(n_values) {over_clause(keys)})"
    return aggregate(
        extend(partials_df, _centre=pooled_mean),
        keys,
        n_values="sum(n_values)",
        mean="if(min(lowest) = max(highest), min(lowest), max(_centre))",
        variance="try_divide(sum(n_values * (variance + pow(mean - _centre, 2))), sum(n_values))",
        lowest="min(lowest)",
        highest="max(highest)",
    )
