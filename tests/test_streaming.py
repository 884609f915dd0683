"""Check that each streaming job matches the batch result after a restart and a replayed micro-batch."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.plans import contacts_sql, revisions, revisions_sql
from panelcast.sources.inputs import Inputs
from panelcast.sources.stored import BatchLog, MonthlyTable, StoredTable
from panelcast.streaming import contacts, sales, sales_sql
from panelcast.streaming.feed import FileFeed
from tests.support import assert_same_rows, run_sql, write_inputs


def run_stream_with_crash(spark, source_path: str, work_dir: Path, start_query) -> None:
    """Stream a table as three files, simulating a crash after the second is processed but not committed."""
    source_table = pq.read_table(source_path)
    landing_dir = work_dir / "landing"
    splits = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 3
    )
    feed = FileFeed(spark, str(landing_dir), f"{work_dir}/checkpoint", max_files=1)
    landing_dir.mkdir()
    for i in (0, 1):
        pq.write_table(source_table.take(splits[i]), landing_dir / f"{i}.parquet")
    start_query(feed).awaitTermination()
    for file_name in ("1", ".1.crc"):
        Path(feed.checkpoint_dir, "commits", file_name).unlink()
    pq.write_table(source_table.take(splits[2]), landing_dir / "2.parquet")
    restarted_query = start_query(feed)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]


@pytest.mark.parametrize(
    ("job", "source", "kind", "statement"),
    [
        (
            contacts.keep_email_features,
            "rtes",
            MonthlyTable,
            contacts_sql.EMAIL_FEATURES,
        ),
        (
            contacts.keep_activity_features,
            "activity",
            MonthlyTable,
            contacts_sql.ACTIVITY_FEATURES,
        ),
        (sales.keep_sales_scalers, "sales_train", StoredTable, sales_sql.SALES_SCALERS),
        (sales.keep_sales_lags, "sales_train", MonthlyTable, sales_sql.SALES_LAGS),
    ],
    ids=["emails", "activity", "scalers", "lags"],
)
def test_streaming_result_matches_batch_result(
    spark, messy, tmp_path, job, source, kind, statement
):
    table = kind(spark, f"{tmp_path}/table")
    conf_before = spark.conf.getAll
    run_stream_with_crash(
        spark, f"{messy}/{source}.parquet", tmp_path, lambda feed: job(feed, table)
    )
    assert_same_rows(table.read(), run_sql(statement, messy))
    assert spark.conf.getAll == conf_before


def test_summary_after_revisions_matches_full_recompute(spark, messy, tmp_path):
    sales_table = revisions.get_or_create_sales_table(
        Inputs(spark, messy), str(tmp_path)
    )
    summary_table = StoredTable(spark, f"{tmp_path}/summary")
    run_stream_with_crash(
        spark,
        f"{messy}/sales_revisions.parquet",
        tmp_path,
        lambda feed: sales.upsert_sales_revisions(feed, sales_table, summary_table),
    )
    assert_same_rows(
        summary_table.read(), run_sql(revisions_sql.REVISED_SALES_SUMMARY, messy)
    )


def test_late_emails_are_counted_without_stateful_operators(spark, tmp_path):
    def make_email(hcp: str, region: str, month: str) -> tuple:
        return (
            hcp,
            region,
            "brand_1",
            "cardiology",
            "event",
            "c",
            f"{month}-01 10:00:00",
            1,
        )

    first_batch = [
        make_email("a", "north", "2020-01"),
        make_email("b", "south", "2020-01"),
    ]
    batches = [
        first_batch,
        [],
        [make_email("a", "north", "2020-02")],
        [first_batch[0], ("c", *first_batch[0][1:])],
    ]
    input_dir = write_inputs(
        tmp_path / "in", rtes=[row for rows in batches for row in rows]
    )
    pending = pq.read_table(f"{input_dir}/rtes.parquet")
    table = MonthlyTable(spark, f"{tmp_path}/out")
    feed = FileFeed(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint")
    Path(feed.landing_dir).mkdir()
    for i, rows in enumerate(batches):
        pq.write_table(pending[: len(rows)], f"{feed.landing_dir}/{i}.parquet")
        pending = pending[len(rows) :]
        query = contacts.keep_email_features(feed, table)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert_same_rows(table.read(), run_sql(contacts_sql.EMAIL_FEATURES, input_dir))


def test_batch_log_deduplicates_and_compacts_batches(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), folder_rows=3)
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 5, 6):
        batch_log.add(
            batch_id,
            spark.sql(f"SELECT '2020-0{batch_id % 2 + 1}' AS month, {batch_id} AS n"),
        )
    assert [
        entry["n_rows"] for entry in batch_log.versions.note("logged").values()
    ] == [3, 3, 1]
    assert sorted(row.n for row in batch_log.before(6, ["2020-01"]).collect()) == [
        0,
        2,
        4,
    ]
    with pytest.raises(ValueError, match="awaits batch 7"):
        batch_log.add(8, batch_log.before(1, ["2020-01"]))
