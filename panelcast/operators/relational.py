"""Shared helpers for projection and aggregation with named SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.sql import array, double_array, quote


def project(frame: DataFrame, keep_cols: Iterable[str], /, **exprs: str) -> DataFrame:
    """Select ``keep_cols``, followed by one column per expression."""
    return frame.selectExpr(*map(quote, keep_cols), *_alias_exprs(exprs))


def extend(frame: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column per expression. Each may reference new columns defined before it."""
    columns = {name: quote(name) for name in frame.columns}
    return frame.selectExpr(*(columns | dict(zip(exprs, _alias_exprs(exprs)))).values())


def map_columns(frame: DataFrame, columns: Sequence[str], expr: str) -> DataFrame:
    """Replace each numeric column with ``expr``, which can reference its ``value`` and index ``k``.

    Repeating the expression for dozens of columns would make Spark generate a method that is too
    large for the JVM to compile.
    """
    mapped = extend(
        frame, _mapped=f"transform({double_array(columns)}, (value, k) -> {expr})"
    )
    unpack_exprs = {name: f"get(_mapped, {k})" for k, name in enumerate(columns)}
    return extend(mapped, **unpack_exprs).drop("_mapped")


def aggregate(frame: DataFrame, keys: Iterable[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute one column per aggregate expression."""
    return frame.groupBy(*map(quote, keys)).agg(*map(F.expr, _alias_exprs(exprs)))


def explode_rows(
    frame: DataFrame, keep_cols: Iterable[str], row_exprs: Iterable[dict[str, str]]
) -> DataFrame:
    """Explode each row into one row per ``row_exprs`` entry. All entries must define the same columns."""
    structs = array(f"struct({', '.join(_alias_exprs(exprs))})" for exprs in row_exprs)
    return frame.selectExpr(*map(quote, keep_cols), f"inline({structs})")


def over_clause(
    keys: Iterable[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build an ``OVER`` clause partitioned by ``keys`` and ordered by the expression ``order_by``."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(map(quote, keys))} {order_clause} {frame})"


def over_preceding_clause(keys: Iterable[str], order_by: str) -> str:
    """Build an ``OVER`` clause covering all rows in the partition before the current row."""
    return over_clause(
        keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of fitted parameters, that needs no Spark task to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _alias_exprs(exprs: dict[str, str]) -> list[str]:
    return [f"{expr} AS {quote(name)}" for name, expr in exprs.items()]
