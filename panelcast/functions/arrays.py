"""The bridge to NumPy, for the few steps that Spark SQL has no function for (FFTs, solves)."""

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType

# How many values a kernel gets at once. It keeps the kernel's temporaries in the CPU cache.
_VALUES_PER_CALL = 16_384


def array_function(kernel: Callable[..., np.ndarray]) -> Callable[..., Column]:
    """Turn a NumPy kernel into a Spark function of formulas that returns ``array<double>``.

    The kernel is called on many rows at once, all with first arguments of the same length.
    Array arguments reach it as matrices and scalars as vectors, with one entry per row, and it
    returns a matrix likewise. Null goes in as NaN, and NaN or infinity comes out as null.
    """

    def on_batch(*columns: pa.Array) -> pa.Array:
        lengths = columns[0].value_lengths().to_numpy()
        by_length = np.argsort(lengths, kind="stable")
        results = []
        for alike in np.split(
            by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1
        ):
            step = max(1, _VALUES_PER_CALL // max(1, lengths[alike[0]]))
            for first in range(0, len(alike), step):
                rows = alike[first : first + step]
                with np.errstate(all="ignore"):
                    result = kernel(
                        *(to_numpy(column.take(rows)) for column in columns)
                    )
                results.append(to_list_array(result))
        return pa.concat_arrays(results).take(np.argsort(by_length))

    on_batch.__name__ = kernel.__name__.lstrip("_")

    @wraps(kernel)
    def call(*formulas: str) -> Column:
        # The flag only stops the optimizer from copying the call into filters and projections.
        function = arrow_udf(on_batch, ArrayType(DoubleType())).asNondeterministic()
        return function(*map(expr, formulas))

    return call


def to_numpy(column: pa.Array) -> np.ndarray:
    """Equally long Arrow lists as a matrix, or Arrow scalars as a vector."""
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(column), len(values) // len(column))
    return column.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists of doubles, with null for what is not finite."""
    values = np.ascontiguousarray(matrix, dtype=np.float64).ravel()
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(values, mask=~np.isfinite(values))
    )


def broadcast_keys_to_columns(
    keys: pa.Table | pa.RecordBatch, columns: dict
) -> pa.Table | pa.RecordBatch:
    """The first row of ``keys``, repeated beside equally long ``columns``."""
    rows = keys.take(np.zeros(len(next(iter(columns.values()))), np.int64))
    for name, values in columns.items():
        rows = rows.append_column(name, pa.array(values))
    return rows
