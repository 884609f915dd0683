"""Helpers for building Spark SQL expression strings.

Expression strings let a table with hundreds of columns be declared in a single JVM call, whereas
the Column API needs several calls per operator. Identifiers and values that come from a caller or
from data must be escaped with :func:`quote` and :func:`literal`.
"""

import math
import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:=-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in columns.items()
    )


def literal(value: str | float | int | bool | None) -> str:
    """Render a Python value as a SQL expression that evaluates to exactly that value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        # Hex literals bypass the parser's escape rules and ${variable} substitution.
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array(exprs: Iterable[str]) -> str:
    """Build an array expression from SQL expressions."""
    return f"array({', '.join(exprs)})"


def literal_array(values: Iterable[str | float | int]) -> str:
    """Build an array expression from Python values."""
    return array(map(literal, values))


def double_array(columns: Iterable[str]) -> str:
    """Combine the named numeric or boolean columns into an ``array<double>``; true becomes 1."""
    return (
        f"CAST({array(f'double({quote(name)})' for name in columns)} AS array<double>)"
    )


def is_one_of(value: str, options: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither infinite nor NaN, which Spark sorts above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def truncate_sum(total: str) -> str:
    """Truncate a floating-point sum toward zero, tolerating rounding error.

    Ten tenths add up to just under 1 in floating point, and such errors depend on summation order.
    Adding an epsilon away from zero prevents the truncated result from being off by one.
    """
    return f"try_cast({total} + signum({total}) * 1e-9 AS bigint)"
