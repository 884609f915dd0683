"""Ingest delivered CSV files into typed tables and profile the loaded data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import literal_array, quote, to_schema_ddl
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    explode_rows,
    union_all,
)
from panelcast.session import map_concurrently
from panelcast.sources import files
from panelcast.sources.csv_files import read_csv, read_header, cast_numeric_columns
from panelcast.sources.csv_records import (
    OFFSET,
    MalformedCsvError,
    pin_file_splits,
    read_csv_in_splits,
)
from panelcast.sources.inputs import TABLE_SCHEMAS, DELIVERED_TABLES, InputError, Inputs
from panelcast.sources.scratch import materialize, scratch_scope
from panelcast.sources.stored import StoredTable

log = logging.getLogger(__name__)

INDEX_BLOCK_BYTES = 65_536

# Columns whose CSV header differs from the column name.
_HEADER_OVERRIDES = {"no_openings": "no. openings"}
_DELIVERED_COLUMNS = [
    (table, name) for table in DELIVERED_TABLES for name in TABLE_SCHEMAS[table]
]


def get_expected_headers(table: str) -> list[str]:
    """Return the expected CSV headers for a table, in order."""
    return _to_csv_headers(TABLE_SCHEMAS[table])


def read_delivered_csv(spark: SparkSession, delivery_dir: str, table: str) -> DataFrame:
    """Read ``<table>.csv`` (a file or directory), converting empty strings and NaN to null.

    Large files are read in splits. If quoting is malformed, fall back to one task per file.
    """
    path = f"{delivery_dir}/{table}.csv"
    headers = get_expected_headers(table)
    try:
        raw_df = read_csv_in_splits(spark, path, headers).drop(OFFSET)
    except MalformedCsvError as error:
        log.warning("%s, so its files are not read in parts", error)
        schema = to_schema_ddl(dict.fromkeys(headers, "string"))
        raw_df = read_csv(spark, path, schema, empty_is_null=True)
    return cast_numeric_columns(
        raw_df.toDF(*TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def load_delivery(spark: SparkSession, delivery_dir: str, data_dir: str) -> Inputs:
    """Overwrite the tables in ``data_dir`` with the delivered data, keeping every row as is.

    Nothing is written unless every table is present and has the expected headers.
    """

    def validate_table(table: str) -> str | None:
        return _check_file(spark, f"{delivery_dir}/{table}.csv", TABLE_SCHEMAS[table])

    results = map_concurrently(spark, validate_table, DELIVERED_TABLES)
    if errors := [error for error in results if error]:
        raise InputError(f"Unusable delivery in {delivery_dir}: " + "; ".join(errors))

    def load_table(table: str) -> None:
        df = read_delivered_csv(spark, delivery_dir, table)
        StoredTable(spark, f"{data_dir}/{table}").replace(df)

    with pin_file_splits(spark), scratch_scope(spark):
        map_concurrently(spark, load_table, DELIVERED_TABLES)
    return Inputs(spark, data_dir)


def load_file(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    table_path: str,
    /,
    **totals: str,
) -> DataFrame:
    """Load a large CSV file in parallel into a table with the schema given by ``columns``.

    Returns the file's block index, which is stored at ``<table_path>_index``. It has one row per
    ``block`` of ``INDEX_BLOCK_BYTES`` in which a record starts, with ``first_offset`` (byte offset
    of the first record), ``n_records``, ``n_multiline`` (records with an embedded line feed) and
    the sum of each SQL expression in ``totals``. Readers can seek to any of these offsets, and the
    sender's control totals can be reconciled block by block.
    """
    if error := _check_file(spark, path, columns):
        raise InputError(f"Unusable delivery: {error}")
    string_columns = [
        quote(name) for name, dtype in columns.items() if dtype == "string"
    ]
    is_multiline = " OR ".join(
        ["false", *(f"contains({col}, chr(10))" for col in string_columns)]
    )
    with pin_file_splits(spark), scratch_scope(spark):
        raw_df = read_csv_in_splits(spark, path, _to_csv_headers(columns)).toDF(
            *columns, OFFSET
        )
        typed_df = materialize(cast_numeric_columns(raw_df, columns), "records")
        StoredTable(spark, table_path).replace(typed_df.drop(OFFSET))
        index_df = aggregate(
            extend(typed_df, _block=f"{OFFSET} div {INDEX_BLOCK_BYTES}"),
            ["_block"],
            first_offset=f"min({OFFSET})",
            n_records="count(*)",
            n_multiline=f"count_if({is_multiline})",
            **{name: f"coalesce(sum({expr}), 0)" for name, expr in totals.items()},
        )
        index_table = StoredTable(spark, f"{table_path.rstrip('/')}_index")
        return index_table.replace(
            index_df.withColumnRenamed("_block", "block"), file=path
        )


def load_email_file(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Load the email file (the largest input) into ``data_dir`` and return its block index."""
    totals = {"content_chars": "length(content_id)", "openings": "no_openings"}
    return load_file(spark, path, TABLE_SCHEMAS["rtes"], f"{data_dir}/rtes", **totals)


def build_load_report(inputs: Inputs) -> DataFrame:
    """Profile each table's columns: row, null and exact distinct counts, and total text length."""
    cells = union_all(
        _unpivot_cells(inputs[table], table) for table in DELIVERED_TABLES
    )
    value_counts = aggregate(
        cells, ["number", "text", "whole", "real"], times="sum(times)"
    )
    report = aggregate(
        extend(value_counts, is_null="text IS NULL AND whole IS NULL AND real IS NULL"),
        ["number"],
        n_rows="sum(times)",
        n_null="sum(if(is_null, times, 0))",
        n_distinct="count_if(NOT is_null)",
        n_chars="coalesce(sum(times * length(text)), 0)",
    )
    table_names, column_names = zip(*_DELIVERED_COLUMNS)
    is_string = literal_array(
        TABLE_SCHEMAS[table][name] == "string" for table, name in _DELIVERED_COLUMNS
    )
    return project(
        report,
        [],
        table_name=f"{literal_array(table_names)}[number]",
        column_name=f"{literal_array(column_names)}[number]",
        **{metric: metric for metric in ("n_rows", "n_null", "n_distinct")},
        n_chars=f"if({is_string}[number], n_chars, NULL)",
    )


def _to_csv_headers(columns: Mapping[str, str]) -> list[str]:
    return [_HEADER_OVERRIDES.get(name, name) for name in columns]


def _check_file(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> str | None:
    filename = path.rpartition("/")[2]
    if not files.exists(spark, path):
        return f"{filename} is missing"
    actual = read_header(spark, path)
    expected = _to_csv_headers(columns)
    return (
        None
        if actual == expected
        else f"{filename} is headed {actual} instead of {expected}"
    )


def _unpivot_cells(df: DataFrame, table: str) -> DataFrame:
    """Unpivot to one row per cell: its column index (``number``) and its value in a typed column.

    An all-null placeholder row with ``times`` = 0 keeps an empty table's columns in the report.
    """
    placeholder = project(df.sparkSession.range(1, numPartitions=1), [], times="0")
    weighted_df = extend(df, times="1").unionByName(
        placeholder, allowMissingColumns=True
    )
    null_exprs = {
        "text": "string(NULL)",
        "whole": "bigint(NULL)",
        "real": "double(NULL)",
    }
    column_by_dtype = {
        "string": "text",
        "int": "whole",
        "bigint": "whole",
        "double": "real",
    }
    cell_exprs = [
        {"number": str(_DELIVERED_COLUMNS.index((table, name)))}
        | null_exprs
        | {column_by_dtype[dtype]: quote(name)}
        for name, dtype in TABLE_SCHEMAS[table].items()
    ]
    return explode_rows(weighted_df, ["times"], cell_exprs)
