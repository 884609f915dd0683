"""Healthcare professional (HCP) contacts by email and other channels, per month, region and brand."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.domain import (
    CHANNELS,
    EMAIL_TYPES,
    HAS_VALID_KEY,
    KEY,
    REGION_MONTH,
    SPECIALTIES,
)
from panelcast.functions.calendar import is_valid_month, month_of
from panelcast.operators.crosstab import (
    CrossTab,
    DiscoveredCrossTabs,
    Measure,
    cross_tabulate,
)
from panelcast.operators.partitions import repartition_by_keys
from panelcast.operators.relational import extend, project, union_all
from panelcast.operators.sketches import estimate_cumulative_reach
from panelcast.plans import regions
from panelcast.session import map_concurrently
from panelcast.sources.inputs import Inputs
from panelcast.sources.scratch import new_scratch_path
from panelcast.sources.stored import StoredTable

EMAIL_TABS = (
    CrossTab(
        "email_type_count_", "email_type", Measure.COUNT, "content_id", EMAIL_TYPES
    ),
    CrossTab(
        "hcp_speciality_count_", "specialty", Measure.DISTINCT, "hcp", SPECIALTIES
    ),
    CrossTab(
        "email_type_opening_", "email_type", Measure.SUM, "no_openings", EMAIL_TYPES
    ),
)
CHANNEL_TAB = CrossTab(
    "activity_channel_sum_", "channel", Measure.TRUNCATED_SUM, "count", CHANNELS
)
ACTIVITY_TABS = (
    CHANNEL_TAB,
    CrossTab("hcp_activity_", "specialty", Measure.DISTINCT, "hcp", SPECIALTIES),
)

# Metadata key that stores a crosstab column's prefix and original category value.
EXACT_NAME_METADATA_KEY = "exact_name"


def filter_valid_emails(emails: DataFrame) -> DataFrame:
    """Derive ``month`` from the send time and keep emails with a valid key."""
    return extend(emails, month=month_of("time_sent")).filter(HAS_VALID_KEY)


def prepare_emails_for_counts(emails: DataFrame) -> DataFrame:
    """Select the ``EMAIL_TABS`` inputs from valid emails. ``content_id`` is only counted, so a flag suffices."""
    required_cols = [*KEY, "hcp", "specialty", "email_type", "no_openings"]
    return project(
        filter_valid_emails(emails),
        required_cols,
        content_id="if(content_id IS NULL, NULL, true)",
    )


def filter_valid_activity(activity: DataFrame) -> DataFrame:
    """Keep activity records with a valid key."""
    return activity.filter(HAS_VALID_KEY)


def count_emails(emails: DataFrame) -> DataFrame:
    """Count emails and opens by type, and distinct HCPs by specialty, per key. Supports streaming."""
    return cross_tabulate(filter_valid_emails(emails), KEY, EMAIL_TABS)


def count_activity(activity: DataFrame) -> DataFrame:
    """Count contacts by channel and distinct HCPs by specialty, per key. Supports streaming."""
    return cross_tabulate(filter_valid_activity(activity), KEY, ACTIVITY_TABS)


def count_by_region_month(
    emails: DataFrame, activity: DataFrame, n_partitions: int | None
) -> list[DataFrame]:
    """Return the :func:`count_emails` and :func:`count_activity` results, co-partitioned by month and region.

    The input records are shuffled once, so the much wider aggregated rows need no shuffle.
    """
    return [
        cross_tabulate(*source)
        for source in _partition_by_region_month(emails, activity, n_partitions)
    ]


def count_all_categories(inputs: Inputs, n_partitions: int | None) -> list[DataFrame]:
    """Return regional HCP counts, then the :func:`count_by_region_month` tables, for all observed categories."""
    sources = [
        (regions.filter_hcps_with_region(inputs["hcps"]), ["region"], regions.HCP_TABS),
        *_partition_by_region_month(inputs["rtes"], inputs["activity"], n_partitions),
    ]
    hcp_crosstabs, *contact_crosstabs = map_concurrently(
        inputs.spark, lambda source: DiscoveredCrossTabs.of(*source), sources
    )
    repartitioned = [
        replace(
            crosstabs,
            cells=repartition_by_keys(crosstabs.cells, REGION_MONTH, n_partitions),
        )
        for crosstabs in contact_crosstabs
    ]
    return [crosstabs.wide() for crosstabs in (hcp_crosstabs, *repartitioned)]


def _partition_by_region_month(
    emails: DataFrame, activity: DataFrame, n_partitions: int | None
) -> list[tuple]:
    """Repartition both tables by month and region, returning ``(frame, keys, tabs)`` for each."""
    sources = [
        (prepare_emails_for_counts(emails), EMAIL_TABS),
        (filter_valid_activity(activity), ACTIVITY_TABS),
    ]
    return [
        (repartition_by_keys(frame, REGION_MONTH, n_partitions), KEY, tabs)
        for frame, tabs in sources
    ]


def sum_contacts_by_channel(activity: DataFrame) -> DataFrame:
    """Sum contacts by channel per key, skipping the distinct counts and their extra shuffle."""
    return cross_tabulate(filter_valid_activity(activity), KEY, [CHANNEL_TAB])


def discover_crosstabs(inputs: Inputs) -> list[DiscoveredCrossTabs]:
    """Build the HCP, email and activity crosstabs for all observed categories."""
    sources = [
        (regions.filter_hcps_with_region(inputs["hcps"]), ["region"], regions.HCP_TABS),
        (filter_valid_emails(inputs["rtes"]), KEY, EMAIL_TABS),
        (filter_valid_activity(inputs["activity"]), KEY, ACTIVITY_TABS),
    ]
    return map_concurrently(
        inputs.spark, lambda source: DiscoveredCrossTabs.of(*source), sources
    )


def store_crosstab(
    crosstabs: DiscoveredCrossTabs, tab: CrossTab, output_dir: str
) -> None:
    """Write one of the discovered ``crosstabs``, with one column per category.

    Column metadata preserves the prefix and original category value; see :func:`get_exact_names`.
    """
    columns = [
        col(name).alias(
            name, metadata={EXACT_NAME_METADATA_KEY: f"{tab.prefix}{category}"}
        )
        for name, category in zip(tab.columns, tab.categories)
    ]
    table = StoredTable(crosstabs.cells.sparkSession, f"{output_dir}/{tab.name}")
    table.replace(crosstabs.wide(tab).select(*crosstabs.keys, *columns))


def get_exact_names(crosstab: DataFrame) -> dict[str, str]:
    """Map each category column of a stored crosstab to the original name in its metadata."""
    fields = [
        field for field in crosstab.schema if EXACT_NAME_METADATA_KEY in field.metadata
    ]
    return {field.name: field.metadata[EXACT_NAME_METADATA_KEY] for field in fields}


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails sent, opens and distinct HCPs emailed per month, region and brand."""
    return count_emails(Inputs(spark, data_dir)["rtes"])


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts and distinct HCPs contacted per month, region and brand."""
    return count_activity(Inputs(spark, data_dir)["activity"])


def discovered_crosstabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all seven crosstabs with every observed category and return a summary of their columns."""
    output_dir = output_dir or new_scratch_path(spark, "crosstabs")
    source_crosstabs = discover_crosstabs(Inputs(spark, data_dir))
    write_args = [
        (crosstabs, tab) for crosstabs in source_crosstabs for tab in crosstabs.tabs
    ]
    map_concurrently(spark, lambda args: store_crosstab(*args, output_dir), write_args)
    return union_all(crosstabs.report() for crosstabs in source_crosstabs)


def approx_hcp_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct HCPs reached per brand and specialty."""
    inputs = Inputs(spark, data_dir)
    contact_cols = ["brand", "specialty", "hcp"]
    records = project(
        inputs["rtes"], contact_cols, month=month_of("time_sent")
    ).unionByName(project(inputs["activity"], [*contact_cols, "month"]))
    valid_records = records.dropna().filter(is_valid_month("month"))
    return estimate_cumulative_reach(
        valid_records, ["brand", "specialty"], "month", "hcp"
    )
