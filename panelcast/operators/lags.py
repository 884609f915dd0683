"""Lag features for time series.

Each series is sorted in a single task, so its size must be bounded, e.g. one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.calendar import month_index
from panelcast.functions.sql import array, literal, quote
from panelcast.functions.statistics import standard_normal
from panelcast.operators.relational import extend, map_columns, over_clause, project


def get_lag_specs(columns: Sequence[str], periods: int) -> dict[str, tuple[str, int]]:
    """Return an ordered mapping from each lag column name to its source column and offset."""
    return {
        f"{column}_lag_{offset}": (column, offset)
        for column in columns
        for offset in range(1, periods + 1)
    }


def with_lags(
    df: DataFrame,
    series_keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    periods: int,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the value k rows earlier, ignoring gaps in ``order_col``."""
    window = over_clause(series_keys, quote(order_col))
    lag_exprs = {
        name: f"lag({quote(column)}, {offset}) {window}"
        for name, (column, offset) in get_lag_specs(columns, periods).items()
    }
    return extend(df, **lag_exprs)


def compute_incremental_lags(
    history_df: DataFrame,
    new_df: DataFrame,
    series_keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    periods: int,
) -> DataFrame:
    """Add lag columns to ``new_df``, using ``history_df`` for the preceding rows.

    Only the last ``periods`` rows of each series are needed. Spark applies this limit within each
    partition first, so the rest of the history is not shuffled.
    """
    ranked_df = project(
        history_df,
        [*series_keys, order_col, *columns],
        _age=f"row_number() {over_clause(series_keys, f'{quote(order_col)} DESC')}",
    )
    combined_df = new_df.unionByName(
        ranked_df.filter(f"_age <= {periods}"), allowMissingColumns=True
    )
    return (
        with_lags(combined_df, series_keys, order_col, columns, periods)
        .filter("_age IS NULL")
        .drop("_age")
    )


def refresh_lags(
    df: DataFrame,
    series_keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    periods: int,
) -> DataFrame:
    """Recompute the existing lag columns of ``df`` and add a ``lags_changed`` flag."""
    lag_struct = f"struct({', '.join(map(quote, get_lag_specs(columns, periods)))})"
    refreshed_df = with_lags(
        extend(df, _before=lag_struct), series_keys, order_col, columns, periods
    )
    return extend(refreshed_df, lags_changed=f"NOT (_before <=> {lag_struct})").drop(
        "_before"
    )


def with_calendar_lags(
    df: DataFrame,
    series_keys: Sequence[str],
    month_col: str,
    columns: Sequence[str],
    periods: int,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the value exactly k months earlier, or null if it is missing."""
    lag_exprs = {
        name: f"max({quote(column)}) "
        + over_clause(
            series_keys,
            "_month",
            f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING",
        )
        for name, (column, offset) in get_lag_specs(columns, periods).items()
    }
    return project(
        extend(df, _month=month_index(quote(month_col))), df.columns, **lag_exprs
    )


def with_jitter(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], scale: float, seed: int
) -> DataFrame:
    """Add independent Gaussian noise with standard deviation ``scale`` to each of ``columns``.

    The noise is derived from a hash of the seed, the row's ``keys`` and the column name, so it is
    deterministic across repartitioning and task retries.
    """
    hashed_df = extend(df, _row=f"xxhash64({seed}L, {', '.join(map(quote, keys))})")
    column_hashes = array(f"xxhash64({literal(column)})" for column in columns)
    noise_expr = standard_normal(f"xxhash64(_row, {column_hashes}[k])")
    return map_columns(
        hashed_df, columns, f"value + {literal(float(scale))} * {noise_expr}"
    ).drop("_row")
