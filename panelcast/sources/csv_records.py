"""Parallel reader for large CSV files whose values may contain newlines.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot tell whether
it is inside a quoted value. However, a position is inside a quoted value exactly when an odd number
of quotes precedes it. A first pass therefore counts the quotes in each split, a running sum gives
each split's initial quote state, and a second pass extracts the records within each split. Only the
few records that cross a split boundary are shuffled. Field parsing is left to Spark's CSV parser.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    expr,
    from_csv,
    inline,
    lit,
    raise_error,
    when,
)

from panelcast.functions.sql import literal, quote, to_schema_ddl
from panelcast.operators.relational import (
    aggregate,
    extend,
    over_clause,
    over_preceding_clause,
    project,
)
from panelcast.session import session_defaults
from panelcast.sources.csv_files import READ_OPTIONS
from panelcast.sources.scratch import materialize_with_totals

OFFSET = "_offset"

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'
# Spark's single-record parser treats this character as a line separator.
_RESERVED_BYTES = "\uffff".encode()
_SPLIT_COLUMNS = ("file", "start", "length")
_COUNTS_SCHEMA = """file bigint, start bigint, length bigint, file_size bigint,
    n_bytes bigint, n_quotes bigint, is_irregular array<boolean>"""
_FRAGMENTS_SCHEMA = """file bigint, origin bigint, offset bigint,
    text binary, begins boolean, ends boolean"""

# The bytes of a batch of complete lines, and the end offset of each line.
LineBatch = tuple[np.ndarray, np.ndarray]


class MalformedCsvError(ValueError):
    """Raised when a file violates RFC 4180, so quote counting cannot find record boundaries."""


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits stable within a ``with`` block, even if executors are added or removed."""
    parallelism = spark.sparkContext.defaultParallelism
    return session_defaults(spark, {"spark.sql.files.minPartitionNum": parallelism})


def read_csv_in_splits(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read a file or directory as string columns, plus each row's byte ``OFFSET`` in its file.

    Empty strings become null and blank lines are skipped. The job fails if a header differs from
    ``columns`` or a record has the wrong number of fields. Consume the result within
    :func:`pin_file_splits`.
    """
    schema = to_schema_ddl(dict.fromkeys(columns, "string"))
    fields = from_csv("text", schema, READ_OPTIONS | {"nullValue": ""})
    expected_header = expr(
        f"struct({', '.join(f'{literal(name)} AS {quote(name)}' for name in columns)})"
    )
    error_message = concat(
        lit(f"A file of {path} is not headed {list(columns)} but: "), "text"
    )
    is_data_row = (
        when(~col("is_header"), col("text") != "")
        .when(fields.eqNullSafe(expected_header), False)
        .otherwise(raise_error(error_message))
    )
    records_df = read_records(spark, path).filter(is_data_row)
    return records_df.select(inline(array(fields)), col("offset").alias(OFFSET))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``offset``, ``is_header`` flag and ``text`` without the line ending.

    Quotes are counted eagerly. Raises :class:`MalformedCsvError` on a quote inside an unquoted
    value, an unclosed quote, or a line that ends in a bare carriage return.
    """
    lines_df = project(
        spark.read.text(path, lineSep="\n"),
        [],
        file="xxhash64(_metadata.file_path)",
        start="_metadata.file_block_start",
        length="_metadata.file_block_length",
        file_size="_metadata.file_size",
        line="concat(binary(value), X'0A')",
    )
    splits_df, totals = materialize_with_totals(
        _compute_split_offsets(
            lines_df.mapInArrow(_compute_split_stats, _COUNTS_SCHEMA)
        ),
        "csv-parts",
        irregular_from="min(if(is_irregular, offset, NULL))",
        n_crossed="count_if(is_crossed)",
    )
    if (offset := totals["irregular_from"]) is not None:
        raise MalformedCsvError(
            f"{path} has a stray quote or line end after byte {offset}"
        )
    # Broadcast the splits (one row per planned split). Any other join would reorder the lines.
    joined_df = lines_df.drop("file_size").join(
        broadcast(splits_df), list(_SPLIT_COLUMNS), "left"
    )
    records_df = joined_df.mapInArrow(
        _extract_record_fragments, _FRAGMENTS_SCHEMA
    ).filter("begins AND ends")
    if totals["n_crossed"]:
        fragments_df = joined_df.filter("is_crossed").mapInArrow(
            _extract_record_fragments, _FRAGMENTS_SCHEMA
        )
        reassembled_df = _reassemble_records(
            fragments_df.filter("NOT (begins AND ends)")
        )
        records_df = records_df.unionByName(reassembled_df, allowMissingColumns=True)
    line_ending_length = "if(substr(text, -2) = X'0D0A', 2, 1)"
    return project(
        records_df,
        ["offset"],
        is_header="offset = origin",
        text=f"string(substr(text, 1, length(text) - {line_ending_length}))",
    )


def _compute_split_offsets(stats_df: DataFrame) -> DataFrame:
    """Compute each split's starting ``offset`` and whether it starts ``inside`` a quoted value."""
    preceding_window = over_preceding_clause(["file"], "start")
    file_window = over_clause(["file"])
    # Lines exclude the 3-byte byte-order mark, and the last line may have an extra line feed.
    return project(
        stats_df,
        _SPLIT_COLUMNS,
        origin=f"if(file_size - sum(n_bytes) {file_window} IN (2, 3), 3L, 0L)",
        offset=f"origin + coalesce(sum(n_bytes) {preceding_window}, 0)",
        inside=f"int(coalesce(sum(n_quotes) {preceding_window}, 0) % 2)",
        is_crossed="inside = 1 OR n_quotes % 2 = 1",
        is_irregular=f"is_irregular[inside]"
        f" OR (start = max(start) {file_window} AND (inside + n_quotes) % 2 = 1)",
    )


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate fragments into complete records. Each split has at most two such fragments."""
    keyed_df = extend(
        fragments_df,
        record=f"max(if(begins, offset, NULL)) {over_clause(['file'], 'offset')}",
    )
    sorted_fragments = "sort_array(collect_list(struct(offset, text)))"
    concat_expr = f"aggregate({sorted_fragments}, X'', (so_far, piece) -> concat(so_far, piece.text))"
    records_df = aggregate(keyed_df, ["file", "origin", "record"], text=concat_expr)
    return records_df.withColumnRenamed("record", "offset")


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[LineBatch]]]:
    """Yield the metadata and an iterator of line batches for each split that a task reads."""

    def iter_line_batches() -> Iterator[tuple[dict, LineBatch]]:
        for batch in filter(len, batches):
            keys = np.array([batch["file"], batch["start"]])
            split_boundaries = (
                np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            )
            lines = batch["line"].cast(pa.large_binary())
            line_offsets = np.frombuffer(
                lines.buffers()[1], np.int64, len(lines) + 1, 8 * lines.offset
            )
            data = np.frombuffer(lines.buffers()[2], np.uint8)
            for start, end in pairwise([0, *split_boundaries, len(batch)]):
                (split,) = batch.drop_columns("line")[start : start + 1].to_pylist()
                offsets = line_offsets[start : end + 1]
                yield split, (data[offsets[0] : offsets[-1]], offsets[1:] - offsets[0])

    for split, group in groupby(iter_line_batches(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _compute_split_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bytes and quotes in each split and check it for malformed CSV.

    ``is_irregular`` has one flag per initial quote state: outside a quoted value, then inside.
    """
    for split, line_batches in _group_by_split(batches):
        n_bytes = 0
        n_quotes = 0
        is_malformed = [False, False]
        for data, _ in line_batches:
            quote_offsets = np.flatnonzero(data == _QUOTE)
            for quote_state in np.unique(
                (n_quotes + _count_quotes_before_violations(data, quote_offsets)) % 2
            ):
                is_malformed[quote_state] = True
            n_bytes = n_bytes + len(data)
            n_quotes = n_quotes + len(quote_offsets)
        stats = {"n_bytes": n_bytes, "n_quotes": n_quotes, "is_irregular": is_malformed}
        yield pa.RecordBatch.from_pylist([split | stats])


def _count_quotes_before_violations(
    data: np.ndarray, quote_offsets: np.ndarray
) -> np.ndarray:
    """Count the quotes preceding each byte that is only valid inside a quoted value.

    These bytes are plain text adjacent to a quote, and line terminators other than LF or CRLF.
    """
    cr_offsets, lead_offsets = (
        np.flatnonzero(data[:-2] == byte) for byte in (_RETURN, _RESERVED_BYTES[0])
    )
    reserved_offsets = lead_offsets[
        (data[lead_offsets + 1] == _RESERVED_BYTES[1])
        & (data[lead_offsets + 2] == _RESERVED_BYTES[2])
    ]
    return np.concatenate(
        [
            np.flatnonzero(
                ~np.isin(data[quote_offsets - 1], [_QUOTE, _COMMA, _LINE_FEED])
            ),
            np.flatnonzero(
                ~np.isin(data[quote_offsets + 1], [_QUOTE, _COMMA, _LINE_FEED, _RETURN])
            )
            + 1,
            np.searchsorted(
                quote_offsets, cr_offsets[data[cr_offsets + 1] != _LINE_FEED]
            ),
            np.searchsorted(quote_offsets, reserved_offsets),
        ]
    )


def _extract_record_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice each split at record boundaries. Its first and last fragments may be partial records."""
    for split, line_batches in _group_by_split(batches):
        if split["offset"] is None:
            raise RuntimeError(
                "The files, or their parts, changed after the quotes were counted"
            )
        offset = split["offset"]
        in_quotes = split["inside"]
        remainder = b""
        for data, line_ends in line_batches:
            ends_in_quotes = (
                in_quotes + np.searchsorted(np.flatnonzero(data == _QUOTE), line_ends)
            ) % 2
            text = remainder + data.tobytes()
            boundaries = np.append(0, len(remainder) + line_ends[ends_in_quotes == 0])
            yield _pieces(split, offset, text, boundaries, ends=True)
            offset = offset + boundaries[-1]
            in_quotes = ends_in_quotes[-1]
            remainder = text[boundaries[-1] :]
        if remainder:
            yield _pieces(
                split, offset, remainder, np.array([0, len(remainder)]), ends=False
            )


def _pieces(
    split: dict, base_offset: int, text: bytes, boundaries: np.ndarray, ends: bool
) -> pa.RecordBatch:
    offsets = base_offset + boundaries[:-1]
    buffers = map(pa.py_buffer, [boundaries.astype(np.int32), text])
    return pa.record_batch(
        {
            "file": np.full(len(offsets), split["file"]),
            "origin": np.full(len(offsets), split["origin"]),
            "offset": offsets,
            "text": pa.Array.from_buffers(pa.binary(), len(offsets), [None, *buffers]),
            "begins": (offsets > split["offset"]) | (not split["inside"]),
            "ends": np.full(len(offsets), ends),
        }
    )
