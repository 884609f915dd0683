"""Read and write UTF-8 CSV files with headers (RFC 4180), preserving text exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import literal, quote, to_schema_ddl
from panelcast.operators.relational import aggregate, extend

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = _DIALECT | {
    # Values may contain newlines, so each file is read by one task. `csv_records` reads in splits.
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Empty fields are always null. An unused sentinel stops a quoted "" from becoming null too.
    "nullValue": "\0null\0",
}
WRITE_OPTIONS = _DIALECT | {"lineSep": "\n"}

# Candidate types for undeclared columns, narrowest first, and the regex for numeric values.
_INFERRED_TYPES = ("bigint", "double", "string")
_NUMBER_PATTERN = literal(
    r"(?i)\A[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\z|\Anan\z"
)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str, empty_is_null: bool = False
) -> DataFrame:
    """Read CSV files or directories. The job fails if a header or value violates ``schema``."""
    options = READ_OPTIONS | ({"nullValue": ""} if empty_is_null else {})
    return spark.read.schema(schema).options(**options).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of one file in a directory."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def read_csv_with_extra_columns(
    spark: SparkSession, path: str, declared_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file, inferring the type of any column not in ``declared_types``.

    An undeclared column is numeric if all its values in the file are numbers, otherwise string.
    Empty strings and NaN become null.
    """
    header = read_header(spark, path)
    raw_df = read_csv(
        spark, path, to_schema_ddl(dict.fromkeys(header, "string")), empty_is_null=True
    )
    type_index_exprs = {
        name: f"""max(CASE WHEN {quote(name)} IS NULL THEN 0
            WHEN {quote(name)} NOT RLIKE {_NUMBER_PATTERN} THEN 2
            ELSE int(try_cast({quote(name)} AS bigint) IS NULL) END)"""
        for name in header
        if name not in declared_types
    }
    type_indices = (
        aggregate(raw_df, [], **type_index_exprs).first().asDict()
        if type_index_exprs
        else {}
    )
    column_types = {
        name: declared_types.get(name) or _INFERRED_TYPES[type_indices[name] or 0]
        for name in header
    }
    return cast_numeric_columns(raw_df, column_types)


def cast_numeric_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their numeric ``column_types``. An invalid value fails the job."""
    cast_exprs = {
        name: _parse_number_expr(name, dtype)
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    return extend(df, **cast_exprs)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as one CSV file per partition, each with a header."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def _parse_number_expr(column: str, dtype: str) -> str:
    """Build SQL to parse a string column, accepting variant NaN, infinity and integer formats."""
    quoted_col = quote(column)
    normalized_expr = (
        quoted_col
        if dtype == "double"
        else f"regexp_replace({quoted_col}, '[.]0+$', '')"
    )
    error_expr = (
        f"raise_error(concat({literal(f'{column} is no {dtype}: ')}, {quoted_col}))"
    )
    cast_expr = f"if({quoted_col} IS NULL, NULL, coalesce(try_cast({normalized_expr} AS {dtype}), {error_expr}))"
    return f"nanvl({cast_expr}, NULL)" if dtype == "double" else cast_expr
