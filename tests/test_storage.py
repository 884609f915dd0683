"""Tests for lossless CSV round trips and for stored tables staying consistent after a failed job."""

import gzip
from datetime import date
import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelcast.operators.relational import extend, create_local_dataframe, union_all
from panelcast.session import run_concurrently
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.scratch import (
    checkpoint,
    enable_checkpoints,
    materialize,
    materialize_result,
    measure,
)
from panelcast.sources.stored import (
    FILE_FORMATS,
    MAX_PUSHDOWN_VALUES,
    MonthlyTable,
    StoredTable,
    VersionLog,
)
from tests.support import assert_same_rows, track_scanned_rows

# Synthetic strings that cover CSV edge cases.
TEXTS = [
    "a,b",
    '"',
    'x"y',
    "\\",
    '\\"',
    " pad ",
    "",
    None,
    "1\n2",
    "1\r\n2\r",
    "#",
    "é😀",
    "null",
]
SCHEMA = "text string, `no. openings` bigint, ratio double, flag boolean, day date"


def make_edge_case_df(spark):
    rows = [
        (text, 2**60 + k, k / 3, k % 2 == 0, date(2020, 2, 29))
        for k, text in enumerate(TEXTS)
    ]
    return create_local_dataframe(spark, [*rows, rows[0], (None,) * 5], SCHEMA)


def make_monthly_df(spark, *rows):
    return create_local_dataframe(spark, rows, "month string, name string, value int")


def inject_failure(df):
    return extend(
        df.repartition(2), value="if(name = 'b', int(raise_error('stop')), value)"
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    write_csv(make_edge_case_df(spark), f"{tmp_path}/rows")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/rows", SCHEMA), make_edge_case_df(spark), 0, 0
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_stored_table_round_trip_preserves_schema_and_rows(
    spark, tmp_path, file_format
):
    StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    StoredTable(spark, str(tmp_path)).replace(make_edge_case_df(spark), file_format)
    actual = StoredTable(spark, str(tmp_path)).read()
    assert actual.dtypes == make_edge_case_df(spark).dtypes
    assert_same_rows(actual, make_edge_case_df(spark), 0, 0)


def test_stored_csv_is_gzipped_with_header(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        make_monthly_df(spark, ("2020-01", "a", 1)), "csv"
    )
    (part_file,) = tmp_path.glob("*/part-*.csv.gz")
    assert gzip.decompress(part_file.read_bytes()) == b"month,name,value\n2020-01,a,1\n"


@pytest.mark.parametrize("kind", [StoredTable, MonthlyTable])
def test_failed_write_preserves_last_committed_version(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_monthly_df(spark, ("2020-01", "a", 1)))
    with pytest.raises((Py4JJavaError, PySparkException), match="stop"):
        table.replace(
            inject_failure(
                make_monthly_df(spark, ("2020-01", "a", 2), ("2020-02", "b", 2))
            )
        )
    assert_same_rows(table.read(), make_monthly_df(spark, ("2020-01", "a", 1)))


def test_data_directory_is_unreferenced_after_all_its_partitions_are_replaced(
    spark, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(make_monthly_df(spark, ("2020-01", "a", 1), ("2020-02", "a", 1)))
    (initial_dir,) = tmp_path.glob("data-*")
    table.replace(make_monthly_df(spark, ("2020-01", "a", 2)), ["2020-01"])
    assert table.versions.unused_folders() == []
    table.replace(make_monthly_df(spark, ("2020-02", "a", 2)), ["2020-02"])
    assert table.versions.unused_folders() == [str(initial_dir)]


def test_retention_deletes_only_old_versions_from_current_run(spark, tmp_path):
    MonthlyTable(spark, str(tmp_path)).replace(
        make_monthly_df(spark, ("2020-01", "a", 0))
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    table = MonthlyTable(spark, str(tmp_path), kept_versions=2)
    table.replace(make_monthly_df(spark, ("2020-02", "a", 0)), ["2020-02"])
    for value in range(6):
        table.replace(make_monthly_df(spark, ("2020-01", "a", value)), ["2020-01"])
    assert_same_rows(
        table.read(), make_monthly_df(spark, ("2020-01", "a", 5), ("2020-02", "a", 0))
    )
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert (
        len(list(tmp_path.glob("data-*"))),
        len(list(tmp_path.glob("*/*.json"))),
    ) == (4, 3)


def test_materialize_result_deletes_scratch_tables_and_keeps_result(spark):
    checkpoint_dir = Path(enable_checkpoints(spark).split(":")[-1])
    files_before = set(checkpoint_dir.rglob("part-*"))

    def job():
        dfs = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: checkpoint(spark.range(2)),
        )
        return union_all(dfs).coalesce(1)

    assert materialize_result(spark, job, "result").count() == 5
    assert len(set(checkpoint_dir.rglob("part-*")) - files_before) == 1


def test_measure_estimates_size_from_row_contents(spark):
    df = spark.range(10).selectExpr(
        "struct(repeat('é', 500)) AS a", "array_repeat(id, 100) AS b"
    )
    measured = measure(df)
    assert measured.n_rows == 10 and 18_000 <= measured.n_bytes <= 19_000


def test_conflicting_commit_is_rejected(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    version_log.commit({"by": "first"}, replaces=None)
    with pytest.raises(FileExistsError):
        version_log.commit({"by": "second"}, replaces=None)
    assert version_log.note("by") == "first"


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    unchanged_rows = [("2020-01", "a", 1), ("2020-02", "a", 1)]
    updates = [("2020-02", "b", 2), ("2020-03", "a", 2)]
    table.replace(make_monthly_df(spark, *unchanged_rows, ("2020-02", "b", 1)))
    partitions_before = table.folders()
    table.upsert(make_monthly_df(spark, *updates), ["name", "month"])
    assert_same_rows(table.read(), make_monthly_df(spark, *unchanged_rows, *updates))
    assert table.changed_since(partitions_before) == ["2020-02", "2020-03"]


def test_partition_overwrite_drops_empty_months_and_rejects_unlisted_months(
    spark, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(make_monthly_df(spark, ("2020-01", "a", 1), ("2020-02", "a", 1)))
    with pytest.raises(ValueError, match="2020-03"):
        table.replace(make_monthly_df(spark, ("2020-03", "a", 1)), ["2020-02"])
    table.replace(make_monthly_df(spark), ["2020-02"])
    assert list(table.folders()) == ["2020-01"]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_supplement_upserts_by_key_and_rewrites_only_affected_buckets(
    spark, tmp_path, file_format
):
    table = StoredTable(spark, str(tmp_path), kept_versions=1)
    base_row = ("2020-01", "old", 0)
    added_rows = [("2020-01", f"new {n}", n) for n in range(30)]
    table.replace(make_monthly_df(spark, base_row), file_format, "month")
    table.supplement(make_monthly_df(spark, *added_rows), ["name"], n_buckets=4)
    buckets_before = table.versions.note("buckets")
    table.supplement(make_monthly_df(spark, ("2020-02", "new 0", -1)), ["name"])
    table.supplement(make_monthly_df(spark), ["name"])
    assert (
        len(buckets_before) == 4
        and len(table.versions.note("buckets").items() - buckets_before.items()) == 1
    )
    assert_same_rows(
        table.read(),
        make_monthly_df(spark, base_row, ("2020-02", "new 0", -1), *added_rows[1:]),
    )
    assert table.versions.unused_folders() == []
    with pytest.raises(ValueError, match="added by"):
        table.supplement(make_monthly_df(spark), ["month"])
    assert table.replace(make_monthly_df(spark), file_format, "month").isEmpty()


def test_lookup_prunes_partitions_and_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        make_monthly_df(spark, *[(f"2020-0{n}", "old", n) for n in (1, 2, 3)]),
        month="month",
    )
    table.supplement(
        make_monthly_df(spark, *[("2020-09", f"new {n}", n) for n in range(30)]),
        ["name"],
    )
    keys_df = make_monthly_df(
        spark, ("2020-02", "new 7", 0), ("2020-09", "new 7", 0), (None, "new 7", 0)
    )
    actual = table.read_for(keys_df)
    assert len(actual.inputFiles()) == 2
    assert {("2020-02", "old", 2), ("2020-09", "new 7", 7)} <= set(
        map(tuple, actual.collect())
    )
    assert (
        len(table.read_for(keys_df, original_keys=keys_df.limit(0)).inputFiles()) == 1
    )
    assert table.read_for(keys_df.limit(0)).isEmpty()


def test_rebucketing_bounds_bucket_size_as_table_grows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), kept_versions=1)
    expected = {}
    bucket_counts = []
    table.replace(make_monthly_df(spark), month="month")
    for batch_id, row_ids in enumerate(
        [range(15), range(15), range(10, 40), [3], range(30, 100), [7]]
    ):
        batch = {f"new {n}": ("2020-01", f"new {n}", batch_id) for n in row_ids}
        buckets_before = table.versions.note("buckets", {})
        expected = expected | batch
        table.supplement(
            make_monthly_df(spark, *batch.values()),
            ["name"],
            n_buckets=2,
            bucket_rows=10,
        )
        metadata = table.versions.require()
        bucket_counts.append(metadata["n_buckets"])
        assert metadata["n_added"] == len(expected)
        assert (
            len(row_ids) > 1
            or len(metadata["buckets"].items() - buckets_before.items()) == 1
        )
    assert (
        bucket_counts == [2, 2, 8, 8, 20, 20] and table.versions.unused_folders() == []
    )
    assert_same_rows(table.read(), make_monthly_df(spark, *expected.values()))
    actual = list(
        map(tuple, table.read_for(make_monthly_df(spark, expected["new 3"])).collect())
    )
    assert expected["new 3"] in actual and len(actual) <= 20


def test_lookup_uses_data_skipping_within_sorted_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    n_rows = 300_000
    df = spark.range(n_rows).selectExpr(
        "'2020-01' AS month", "hex(xxhash64(id)) AS name", "id"
    )
    table.replace(
        extend(df, name="if(id = 0, NULL, name)"), month="month", sorted_by="name"
    )
    actual = table.read_for(df.filter("id = 77"))
    with track_scanned_rows(spark) as scanned_row_counts:
        assert [row.id for row in actual.collect()] == [77]
    assert 0 < sum(scanned_row_counts) < n_rows / 10
    assert table.read_for(df.filter(f"id <= {MAX_PUSHDOWN_VALUES}")).count() == n_rows
    assert (
        table.read_for(make_monthly_df(spark, ("2020-01", None, 0)))
        .filter("id = 0")
        .count()
        == 1
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        enable_checkpoints(spark).split(":")[-1] in path for path in written_files
    )


def test_csv_compression_is_comparable_to_default_gzip_level(spark, tmp_path):
    repeated_value_exprs = [f"xxhash64(id div 50, {k}) AS x{k}" for k in range(30)]
    df = spark.range(0, 2_000, 1, 1).selectExpr("id", *repeated_value_exprs)
    StoredTable(spark, str(tmp_path)).replace(df, "csv")
    (compressed,) = (path.read_bytes() for path in tmp_path.glob("*/part-*.gz"))
    assert len(compressed) < 1.05 * len(gzip.compress(gzip.decompress(compressed), 6))
