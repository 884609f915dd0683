"""Test helpers for writing small input tables, querying them in DuckDB and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from panelcast.sources.inputs import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = DataFrame | pa.Table | list[dict]


def parametrize_datasets(*datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test over the named datasets through the ``data_dir`` fixture."""
    return pytest.mark.parametrize("data_dir", datasets, indirect=True)


def _build_input_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the input table's declared schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            _build_input_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per stage. The list is filled when the ``with`` block exits."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage. See :func:`track_shuffled_rows`."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_scan_tasks(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track task counts of stages that read rows from files. See :func:`track_shuffled_rows`."""
    return _track_stage_metric(
        spark, lambda stage: stage.numTasks() if stage.inputRecords() else 0
    )


def track_rows_per_task(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track each stage's mean shuffle records read per task. See :func:`track_shuffled_rows`."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleReadRecords() // max(1, stage.numTasks())
    )


@contextmanager
def _track_stage_metric(
    spark: SparkSession, count: Callable[..., int]
) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # A full status store evicts skipped stages first. They did no work, so ignoring them is safe.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    counts += [count(status_store.lastStageAttempt(stage_id)) for stage_id in stage_ids]


def records(rows: Rows) -> list[dict]:
    """Convert any supported result type to a list of dictionaries."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pylist() if isinstance(table, pa.Table) else table


def assert_same_rows(
    actual: Rows, expected: Rows, relative: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Key columns must come first.

    An expected value of ``...`` matches anything.
    """
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"Columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(
                actual_row[name], expected_row[name], relative, absolute
            )
        }
        assert (
            not mismatches
        ), f"(found, expected) at {list(expected_row.values())[:4]}: {mismatches}"


def _values_match(actual, expected, relative: float, absolute: float) -> bool:
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and len(actual) == len(expected)
    ):
        return all(
            _values_match(*pair, relative, absolute) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None and expected is not ...:
        return actual == expected or math.isclose(
            actual, expected, rel_tol=relative, abs_tol=absolute
        )
    return expected is ... or actual == expected


def _sort_key(row: dict) -> list[str]:
    return [str(value) for value in row.values()]
