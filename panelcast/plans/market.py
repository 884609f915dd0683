"""Per-key market features: context series, brand market shares and their lags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from panelcast.domain import (
    BRAND_MONTH,
    CONTEXT_SERIES,
    KEY,
    REGION_MONTH,
    SERIES_KEY,
    TARGET_MARKET,
)
from panelcast.operators.lags import with_lags
from panelcast.operators.relational import aggregate, extend, project
from panelcast.plans import panel
from panelcast.sources.inputs import Inputs

MARKET_RATIOS = {
    "brand_3_market_penetration": "try_divide(brand_3, brand_3_market)",
    "brand_12vs3_market": "try_divide(brand_12_market, brand_3_market)",
}

# Market-share panel columns, and the subset that also gets a one-row lag.
SHARE_COLUMNS = (TARGET_MARKET, "brand_penetration_sum", "brand_12vs3_market")
LAGGED_SHARE_COLUMNS = (TARGET_MARKET, "brand_penetration_sum")


def compute_penetration(df: DataFrame) -> DataFrame:
    """Compute total sales as a share of the total market per month and brand, ignoring nulls."""
    totals = aggregate(
        df,
        BRAND_MONTH,
        sales_sum="coalesce(sum(sales), 0D)",
        market_sum=f"coalesce(sum({TARGET_MARKET}), 0D)",
    )
    return extend(totals, brand_penetration_sum="try_divide(sales_sum, market_sum)")


def join_brand_month_features(df: DataFrame, per_brand_month: DataFrame) -> DataFrame:
    """Left-join the panel ``df`` to a table with one row per valid month and brand.

    The (month, brand) join key is skewed, so the table is broadcast. Filtered to the target brands,
    it has a fixed number of rows per month regardless of the number of regions.
    """
    target_features = per_brand_month.filter(panel.IS_TARGET)
    return df.join(broadcast(target_features), list(BRAND_MONTH), "left")


def build_market_features(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the spine with the context series, their ratios and brand penetration."""
    spine = panel.unpivot_target_brands(panel.pivot_sales_by_brand(sales, requests))
    shares = project(
        compute_penetration(spine), [*BRAND_MONTH, "brand_penetration_sum"]
    )
    return join_brand_month_features(
        project(spine, [*KEY, *CONTEXT_SERIES], **MARKET_RATIOS), shares
    )


def build_share_base(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the market-share panel without lags. Each month depends only on that month's inputs."""
    return project(build_market_features(sales, requests), [*KEY, *SHARE_COLUMNS])


def share_panel(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the market-share panel: :func:`build_share_base` plus a one-row lag per series."""
    return with_lags(
        build_share_base(sales, requests), SERIES_KEY, "month", LAGGED_SHARE_COLUMNS, 1
    )


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three context series to columns per month and region, and add their two ratios."""
    sales = panel.filter_valid_sales(
        Inputs(spark, data_dir)["sales_train"].filter(panel.IS_CONTEXT)
    )
    mean_exprs = {brand: panel.mean_sales_expr(brand) for brand in CONTEXT_SERIES}
    return extend(aggregate(sales, REGION_MONTH, **mean_exprs), **MARKET_RATIOS)


def brand_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target brand's monthly market share across reporting and requested regions."""
    inputs = Inputs(spark, data_dir)
    by_region_month = panel.pivot_sales_by_brand(
        inputs["sales_train"], inputs["submission_sample"]
    )
    return compute_penetration(panel.unpivot_target_brands(by_region_month))


def market_share_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local market and overall brand share per key, each with a one-row lag."""
    inputs = Inputs(spark, data_dir)
    return share_panel(inputs["sales_train"], inputs["submission_sample"])
