"""Streaming updates of the monthly e-mail and activity features.

These jobs use the same cross-tabs as the batch job, and each micro-batch upserts new totals for the
affected keys. For activity, the state store holds each key's running sums and distinct
professionals. E-mail volume is far higher, and almost every e-mail would add a state entry, so they
are logged as Parquet next to the checkpoint and a recurring key is recomputed from that log.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.domain import KEY
from panelcast.functions.sql import is_one_of
from panelcast.operators.crosstab import cross_tabulate
from panelcast.operators.joins import prefilter_by_keys
from panelcast.operators.partitions import repartition_by_input_size
from panelcast.plans.contacts import (
    EMAIL_TABS,
    count_activity,
    prepare_emails_for_counts,
    count_emails,
)
from panelcast.sources.scratch import materialize
from panelcast.sources.stored import BatchLog, MonthlyTable
from panelcast.streaming.feed import FileFeed


def keep_email_features(feed: FileFeed, table: MonthlyTable) -> StreamingQuery:
    """Count each incoming e-mail toward the month it was sent, however late it arrives."""
    email_stream = feed.read("rtes")
    batch_log = BatchLog(feed.spark, f"{feed.checkpoint_dir}/emails")
    table.create(count_emails(email_stream).schema)

    def upsert_email_counts(batch_df: DataFrame, batch_id: int) -> None:
        emails_df = materialize(prepare_emails_for_counts(batch_df), "emails")
        batch_log.add(batch_id, emails_df)
        if existing_months := sorted(
            table.folders().keys() & table.months_in(emails_df)
        ):
            late_df = emails_df.filter(is_one_of("month", existing_months))
            emails_df = emails_df.unionByName(
                prefilter_by_keys(
                    batch_log.before(batch_id, existing_months), late_df, KEY
                )
            )
        table.upsert(
            cross_tabulate(repartition_by_input_size(emails_df, KEY), KEY, EMAIL_TABS),
            KEY,
        )

    return feed.for_each_numbered_batch(email_stream, "append", upsert_email_counts)


def keep_activity_features(feed: FileFeed, table: MonthlyTable) -> StreamingQuery:
    """Aggregate incoming contacts and reversals by month. Fractions accumulate across batches."""
    totals_df = count_activity(feed.read("activity"))
    table.create(totals_df.schema)
    return feed.for_each_batch(
        totals_df, "update", lambda updates_df: table.upsert(updates_df, KEY)
    )
