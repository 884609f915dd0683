"""Streaming updates of sales statistics, lag features and revised sales."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.domain import BRAND_MONTH, SERIES_KEY
from panelcast.operators.lags import with_lags
from panelcast.operators.relational import aggregate
from panelcast.plans import brands, panel, revisions
from panelcast.plans.lags import LAG_PERIODS
from panelcast.sources.lagged import LaggedTable
from panelcast.sources.stored import MonthlyTable, StoredTable
from panelcast.streaming.feed import FileFeed


def keep_sales_scalers(feed: FileFeed, table: StoredTable) -> StreamingQuery:
    """Maintain each brand's monthly sales statistics and scaling parameters."""
    stats_df = aggregate(
        panel.filter_valid_sales(feed.read("sales_train")),
        BRAND_MONTH,
        n_rows="count(*)",
        **brands.MONTHLY_SALES | brands.MONTHLY_SCALERS,
    )
    return feed.for_each_batch(stats_df, "complete", table.replace)


def keep_sales_lags(feed: FileFeed, table: MonthlyTable) -> StreamingQuery:
    """Maintain the context series and their lags. Late data updates the lags of later rows."""
    avg_sales_df = panel.average_sales_per_key(
        feed.read("sales_train").filter(panel.IS_CONTEXT)
    )
    table.create(
        with_lags(avg_sales_df, SERIES_KEY, "month", ["sales"], LAG_PERIODS).schema
    )
    lagged_table = LaggedTable(table, SERIES_KEY, ["sales"], LAG_PERIODS)
    return feed.for_each_batch(avg_sales_df, "update", lagged_table.upsert)


def upsert_sales_revisions(
    feed: FileFeed, sales: MonthlyTable, summary: StoredTable
) -> StreamingQuery:
    """Merge incoming revisions into the ``sales`` table and refresh its ``summary``."""

    def apply_revisions(batch_df: DataFrame) -> None:
        revisions.merge_revisions(sales, batch_df)
        revisions.refresh_summary(summary, sales)

    revisions.refresh_summary(summary, sales)
    return feed.for_each_batch(feed.read("sales_revisions"), "append", apply_revisions)
