"""Upsert sales revisions and incrementally refresh the tables derived from sales.

The sales table has one row per key, with the last revision applied to it. A withdrawn key is kept
as a tombstone with null sales, so that an older, late-arriving revision cannot restore it.

Each derived table records the source directory it read for each month partition. Staleness is
determined from that metadata alone, so a refresh is idempotent and safe to retry if interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, to_date, unix_date

from panelcast.domain import BRAND_MONTH, HAS_VALID_KEY, KEY, SERIES_KEY
from panelcast.functions.sql import is_finite
from panelcast.operators.joins import join_large
from panelcast.operators.relational import aggregate, extend, project
from panelcast.plans import market, panel
from panelcast.sources.inputs import Inputs
from panelcast.sources.lagged import LaggedTable
from panelcast.sources.scratch import checkpoint, new_scratch_path
from panelcast.sources.stored import MonthlyTable, StoredTable


def get_or_create_sales_table(inputs: Inputs, base_dir: str) -> MonthlyTable:
    """Return the table ``<base_dir>/sales``, creating it from the mean sales per key if needed."""
    table = MonthlyTable(inputs.spark, f"{base_dir}/sales")
    if not table.exists():
        revision_defaults = {
            "revision_id": "bigint(NULL)",
            "issued_at": "CAST(NULL AS timestamp_ntz)",
        }
        table.replace(
            extend(
                panel.average_sales_per_key(inputs["sales_train"]), **revision_defaults
            )
        )
    return table


def read_current_sales(
    table: MonthlyTable, months: list[str] | None = None
) -> DataFrame:
    """Read the current sales and their ``revision_id``, if any, excluding tombstones."""
    return table.read(months).filter("sales IS NOT NULL").drop("issued_at")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision per key, breaking ties by the highest ``revision_id``."""
    valid_revisions = revisions.filter(
        f"{HAS_VALID_KEY} AND (withdrawn OR {is_finite('sales')})"
    )
    revision_struct = (
        "struct(issued_at, revision_id, if(withdrawn, NULL, sales) AS sales)"
    )
    return project(
        aggregate(valid_revisions, KEY, winner=f"max({revision_struct})"),
        KEY,
        sales="winner.sales",
        revision_id="winner.revision_id",
        issued_at="winner.issued_at",
    )


def merge_revisions(table: MonthlyTable, revisions: DataFrame) -> None:
    """Upsert a batch of revisions, rewriting only the month partitions with a newer revision."""
    latest = checkpoint(get_latest_revisions(revisions))
    applied = table.read(table.months_in(latest)).filter("revision_id IS NOT NULL")
    current_versions = project(applied, KEY, _standing="struct(issued_at, revision_id)")
    updates = join_large(latest, current_versions, KEY, "left").filter(
        "_standing IS NULL OR struct(issued_at, revision_id) > _standing"
    )
    table.upsert(updates.drop("_standing"), KEY)


def refresh_share_panel(
    target: MonthlyTable, sales: MonthlyTable, requests: DataFrame
) -> None:
    """Incrementally refresh the market-share panel from ``sales``, or build it if it is missing.

    Months whose sales changed are recomputed. Any other month is rewritten only if one of its
    lags referenced, or now references, a changed row.
    """
    partition_dirs = sales.folders()
    if not target.exists():
        target.replace(
            market.share_panel(read_current_sales(sales), requests),
            built_from=partition_dirs,
        )
        return
    changed_months = sales.changed_since(target.versions.note("built_from", {}))
    if not changed_months:
        return
    affected_requests = requests.filter(col("month").isin(changed_months))
    share_base = market.build_share_base(
        read_current_sales(sales, changed_months), affected_requests
    )
    lagged_table = LaggedTable(target, SERIES_KEY, market.LAGGED_SHARE_COLUMNS, 1)
    lagged_table.replace_months(share_base, changed_months, built_from=partition_dirs)


def refresh_summary(target: StoredTable, sales: MonthlyTable) -> None:
    """Incrementally refresh the totals, minimums and maximums per month and brand from ``sales``.

    Min and max are not invertible aggregates, so each changed month is fully re-aggregated.
    """
    partition_dirs = sales.folders()
    built_from = target.versions.note("built_from")
    if partition_dirs == built_from:
        return
    changed_months = sales.changed_since(built_from or {})
    summary = aggregate(
        read_current_sales(sales, changed_months),
        BRAND_MONTH,
        n_regions="count(*)",
        n_revised="count(revision_id)",
        total="sum(sales)",
        minimum="min(sales)",
        maximum="max(sales)",
    )
    if built_from:
        summary = summary.unionByName(
            target.read().filter(~col("month").isin(changed_months))
        )
    target.replace(summary, built_from=partition_dirs)


def merge_backlog(table: MonthlyTable, revisions: DataFrame) -> None:
    """Merge a backlog of revisions in two chronological batches, split at the mean issue date."""
    issue_day = unix_date(to_date("issued_at"))
    cutoff_day = revisions.agg(avg(issue_day)).first()[0]
    if cutoff_day is not None:
        merge_revisions(table, revisions.filter(issue_day <= cutoff_day))
        merge_revisions(table, revisions.filter(issue_day > cutoff_day))


def merge_sales_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all revisions into the sales table, creating it if needed, and return current sales."""
    inputs = Inputs(spark, data_dir)
    sales = get_or_create_sales_table(
        inputs, output_dir or new_scratch_path(spark, "revised")
    )
    merge_backlog(sales, inputs["sales_revisions"])
    return read_current_sales(sales)


def refresh_revised_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the market-share panel, merge all sales revisions, and refresh the panel."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "revised")
    sales = get_or_create_sales_table(inputs, output_dir)
    panel_table = MonthlyTable(spark, f"{output_dir}/share_panel")
    refresh_share_panel(panel_table, sales, inputs["submission_sample"])
    merge_revisions(sales, inputs["sales_revisions"])
    refresh_share_panel(panel_table, sales, inputs["submission_sample"])
    return panel_table.read()
