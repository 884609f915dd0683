"""Per-key lag features and incremental monthly appends to a stored lag table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.domain import BRAND_MONTH, CONTEXT_SERIES, KEY, SERIES_KEY
from panelcast.functions.calendar import is_valid_month
from panelcast.operators.joins import join_large
from panelcast.operators.lags import (
    compute_incremental_lags,
    get_lag_specs,
    with_calendar_lags,
    with_jitter,
    with_lags,
)
from panelcast.operators.relational import aggregate, project
from panelcast.plans import brands, contacts, market, panel
from panelcast.sources.inputs import Inputs
from panelcast.sources.scratch import new_scratch_path
from panelcast.sources.stored import MonthlyTable

# Columns to lag, the number of lags per column, and settings for the optional jitter.
LAGGED_COLUMNS = (
    "brand_3",
    "brand_12_market",
    "brand_3_market",
    "brand_penetration_sum",
    "activity_channel_sum_f2f",
    "activity_channel_sum_other",
    "activity_channel_sum_phone",
    "activity_channel_sum_video",
    "brand_max_sales_per_month",
)
LAG_PERIODS = 5
JITTER_SCALE = 0.5
JITTER_SEED = 421

_TABLES = ("sales_train", "submission_sample", "activity")


def build_lag_base(
    sales: DataFrame, requests: DataFrame, activity: DataFrame
) -> DataFrame:
    """Build the spine with the columns to lag. Each month depends only on that month's inputs."""
    monthly = aggregate(
        panel.filter_valid_sales(sales), BRAND_MONTH, **brands.MONTHLY_SALES
    )
    df = market.join_brand_month_features(
        market.build_market_features(sales, requests), monthly
    )
    channel_totals = contacts.sum_contacts_by_channel(activity.filter(panel.IS_TARGET))
    return project(join_large(df, channel_totals, KEY, "left"), [*KEY, *LAGGED_COLUMNS])


def with_feature_lags(df: DataFrame) -> DataFrame:
    """Add lags for the ``LAGGED_COLUMNS`` present in the panel ``df``."""
    columns_to_lag = [column for column in LAGGED_COLUMNS if column in df.columns]
    return with_lags(df, SERIES_KEY, "month", columns_to_lag, LAG_PERIODS)


def append_month(table: MonthlyTable, month: str, inputs: Inputs) -> None:
    """Append one month to a stored lag table, using that month's input rows.

    Earlier partitions are read for their latest rows but never rewritten; they are backfilled only
    when the table is new. Reloading the latest month overwrites it. Older months are rejected
    because later months depend on them.
    """
    sources = [inputs[name] for name in _TABLES]
    if not table.exists():
        backfill_inputs = (df.filter(col("month") < month) for df in sources)
        table.replace(with_feature_lags(build_lag_base(*backfill_inputs)))
    partitions = table.folders()
    if any(stored_month > month for stored_month in partitions):
        raise ValueError(
            f"Cannot append {month}: the table already reaches {max(partitions)}"
        )
    month_inputs = (df.filter(col("month") == month) for df in sources)
    history_df = table.read(
        stored_month for stored_month in partitions if stored_month < month
    )
    increment_df = compute_incremental_lags(
        history_df,
        build_lag_base(*month_inputs),
        SERIES_KEY,
        "month",
        LAGGED_COLUMNS,
        LAG_PERIODS,
    )
    table.replace(increment_df, [month])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine market and contact features per key, each with five row-based lags."""
    inputs = Inputs(spark, data_dir)
    return with_feature_lags(build_lag_base(*(inputs[table] for table in _TABLES)))


def jittered_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag features with deterministic jitter, so models can't overfit exact values."""
    lag_columns = list(get_lag_specs(LAGGED_COLUMNS, LAG_PERIODS))
    return with_jitter(
        lag_features(spark, data_dir), KEY, lag_columns, JITTER_SCALE, JITTER_SEED
    )


def calendar_month_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's regional context series lagged by exactly one to five calendar months."""
    inputs = Inputs(spark, data_dir)
    pivoted_df = panel.pivot_sales_by_brand(
        inputs["sales_train"], inputs["submission_sample"]
    )
    lagged_df = with_calendar_lags(
        pivoted_df, ["region"], "month", CONTEXT_SERIES, LAG_PERIODS
    )
    return project(
        panel.unpivot_target_brands(lagged_df),
        [*KEY, *get_lag_specs(CONTEXT_SERIES, LAG_PERIODS)],
    )


def append_feature_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the lag features before the latest sales month, then append that month."""
    inputs = Inputs(spark, data_dir)
    sales = inputs["sales_train"].filter(is_valid_month("month"))
    # If there are no valid months, the empty string matches no rows and yields an empty table.
    latest_month = sales.agg(F.max("month")).first()[0] or ""
    table = MonthlyTable(spark, output_dir or new_scratch_path(spark, "lag-features"))
    append_month(table, latest_month, inputs)
    return table.read()
