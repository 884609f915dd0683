"""Helpers for running NumPy kernels over a partition's texts in slices of bounded size.

Kernels process many texts as one flat array of bytes, characters or words. An offsets array
(``bounds``) holds the start of each text, plus a final entry for the end of the last one.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.session import session_defaults

# Target bytes of text per kernel call. A slice can be larger because texts are never split.
SLICE_BYTES = 2**20
_MAX_AGGREGATION_BYTES = 48 * 2**20

Tool = TypeVar("Tool")


class WorkerSingleton(Generic[Tool]):
    """An object that each Python worker lazily builds from broadcast arguments and caches."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Tool], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Tool:
        """Return this worker's instance, creating it on first use."""
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(*cache["arguments"])
        return cache["tool"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no job will need the instance again."""
        self._shared.destroy()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``SLICE_BYTES`` for jobs run inside the ``with`` block.

    The default batch is 10,000 rows, which both the JVM and Python hold in off-heap memory.
    """
    return session_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each hold about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(
            [*find_run_starts(offsets // SLICE_BYTES), len(batch)]
        ):
            yield batch[start:end]


def summed(
    batches: Iterable[pa.RecordBatch],
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of ``value_cols`` by ``key_cols``, one bounded buffer at a time."""
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        n_bytes = first_batch.nbytes
        while (
            n_bytes < _MAX_AGGREGATION_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_bytes += batch.nbytes
        groups = pa.Table.from_batches(buffered).group_by(key_cols, use_threads=False)
        sums = groups.aggregate([(column, "sum") for column in value_cols])
        yield from sums.rename_columns([*key_cols, *value_cols]).to_batches()


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
) -> DataFrame:
    """Map each slice of ``df`` to the columns returned by ``kernel``. Needs a ``text`` column."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_slices(batches):
            yield pa.record_batch(list(kernel(batch_slice)), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_column(
    df: DataFrame, kernel: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns returned by ``kernel``, one value per row."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    return map_slices(
        df,
        lambda batch: [*batch.drop_columns("text").columns, *kernel(batch["text"])],
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


class CharacterBatch:
    """A batch of texts as a concatenated string (``joined``) and a code point array (``codes``)."""

    def __init__(self, texts: pa.Array):
        self._data, byte_offsets = to_utf8_buffer(texts)
        self.joined = str(self._data, "utf-8")
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        is_char_start = np.append(self._data & 0xC0 != 0x80, True)
        self._first_bytes = np.flatnonzero(is_char_start)
        self.bounds = np.searchsorted(self._first_bytes, byte_offsets)

    def cut(self, char_offsets: np.ndarray) -> pa.Array:
        """Return zero-copy substrings between consecutive ``char_offsets``."""
        byte_offsets = self._first_bytes[char_offsets].astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.string(), len(char_offsets) - 1, buffers)


class CharacterClassifier:
    """Applies a per-character function to code point arrays, caching the result per code point."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._known = np.full(sys.maxunicode + 1, -1, np.int8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        classes = self._known.take(codes)
        uncached = distinct(codes[classes < 0])
        self._known[uncached] = [self._classify(chr(code)) for code in uncached]
        return self._known.take(codes) if len(uncached) else classes


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[k], starts[k] + sizes[k])`` for all k."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is faster than np.unique's hashing."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``strings``, returning the indices and the distinct values."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def count_by_segment(
    segment_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment id, value and count of each distinct pair, sorted by segment id."""
    pairs, counts = np.unique(
        segment_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def collect_by_segment(
    segment_ids: np.ndarray, values: pa.Array, n_segments: int
) -> pa.Array:
    """Collect ``values`` into one list per segment. Input must be sorted by ``segment_ids``."""
    offsets = np.searchsorted(segment_ids, np.arange(n_segments + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
