"""Tests for reading a CSV file in multiple splits, using Python's csv module as the reference."""

import csv
import gzip
import io
import random
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelcast.cli import main
from panelcast.plans.ingest import (
    INDEX_BLOCK_BYTES,
    load_email_file,
    read_delivered_csv,
)
from panelcast.session import session_defaults
from panelcast.sources.csv_records import OFFSET, MalformedCsvError, read_csv_in_splits
from panelcast.sources.inputs import InputError, Inputs
from panelcast.sources.stored import StoredTable
from tests.support import track_shuffled_rows

HEADER = ["a", "no. b", "c"]
# Synthetic edge cases for CSV parsing. Some values look like complete records.
FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "#",
    "é😀",
    '\n"p","q","r"\n',
    "\n\n",
]


@contextmanager
def parts_of(spark, n_bytes: int, n_lines: int = 7) -> Iterator[None]:
    """Read files in splits of ``n_bytes`` and Arrow batches of at most ``n_lines`` lines."""
    settings = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": n_lines,
    }
    with session_defaults(spark, settings):
        yield


def make_edge_case_rows(seed: int, n_rows: int) -> list[list[str]]:
    rng = random.Random(seed)
    return [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) for _ in HEADER]
        for _ in range(n_rows)
    ]


def encode_csv_records(
    rows: list[list], line_end: str = "\n", **dialect
) -> list[bytes]:
    def encode_record(row: list) -> bytes:
        csv.writer(buffer := io.StringIO(), **dialect).writerow(row)
        return (buffer.getvalue().removesuffix("\r\n") + line_end).encode()

    return list(map(encode_record, rows))


def read_rows_in_file_order(spark, path) -> list[tuple]:
    rows = read_csv_in_splits(spark, str(path), HEADER).collect()
    return sorted(map(tuple, rows), key=lambda row: row[-1])


@pytest.mark.parametrize(
    ("mark", "line_end", "quoting", "last_end"),
    [
        (b"", "\n", csv.QUOTE_ALL, b"\n"),
        (b"", "\n", csv.QUOTE_MINIMAL, b""),
        (b"\xef\xbb\xbf", "\r\n", csv.QUOTE_MINIMAL, b"\r\n"),
        (b"\xef\xbb\xbf", "\r\n", csv.QUOTE_ALL, b""),
    ],
)
def test_rows_and_offsets_are_correct_across_split_boundaries(
    spark, tmp_path, mark, line_end, quoting, last_end
):
    rows = make_edge_case_rows(quoting, 150)
    rows.insert(70, ["longer than several parts", "line\n" * 300, "\uffff,"])
    records = encode_csv_records([HEADER, *rows], line_end, quoting=quoting)
    content = mark + b"".join(records).removesuffix(line_end.encode()) + last_end
    (tmp_path / "rows.csv").write_bytes(content)
    offsets = list(accumulate(map(len, records), initial=len(mark)))[1:]
    with parts_of(spark, 311):
        actual = read_rows_in_file_order(spark, tmp_path / "rows.csv")
    assert actual == [
        (*(value or None for value in row), offset)
        for row, offset in zip(rows, offsets)
    ]


def test_single_file_is_read_in_parallel_with_minimal_shuffle(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b"".join(encode_csv_records([HEADER, *make_edge_case_rows(5, 8_000)]))
    )
    with parts_of(spark, 16_384, 1_000), track_shuffled_rows(spark) as shuffle_counts:
        df = read_csv_in_splits(spark, f"{tmp_path}/rows.csv", HEADER)
        partition_ids = [
            row[0] for row in df.selectExpr("spark_partition_id()").collect()
        ]
    assert (
        len(partition_ids) == 8_000
        and len(set(partition_ids)) >= 10
        and sum(shuffle_counts) < 60
    )


def test_header_is_validated_and_skipped_per_file(spark, tmp_path):
    rows = make_edge_case_rows(7, 60)
    for i, codec in enumerate([bytes, bytes, gzip.compress]):
        records = encode_csv_records([HEADER, *rows[i::3]])
        filename = f"{i}.csv.gz" if codec is gzip.compress else f"{i}.csv"
        (tmp_path / filename).write_bytes(codec(b"\n".join(records)))
    (tmp_path / "no rows.csv").write_bytes(encode_csv_records([HEADER])[0])
    with session_defaults(spark, {"spark.sql.files.minPartitionNum": 1}):
        actual = [
            [value or "" for value in row[:-1]]
            for row in read_rows_in_file_order(spark, tmp_path)
        ]
    assert sorted(actual) == sorted(rows)
    (tmp_path / "other.csv").write_text("a,c,no. b\n")
    with pytest.raises(PySparkException, match="but: a,c,no. b"):
        read_rows_in_file_order(spark, tmp_path)


@pytest.mark.parametrize("record", ["x,y\n", "w,x,y,z\n"])
def test_wrong_field_count_fails_job(spark, tmp_path, record):
    (tmp_path / "rows.csv").write_text(f"a,no. b,c\n{record}")
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED"):
        read_rows_in_file_order(spark, tmp_path)


@pytest.mark.parametrize(
    "records",
    ['x,5" disk,y\nx,3" disk,y\n', 'x,y,"open\n', 'x,"y"z,\n', "x,y,z\rx,y,z\n"],
)
def test_malformed_csv_is_detected(spark, tmp_path, records):
    (tmp_path / "rows.csv").write_bytes(
        ("a,no. b,c\n" + '"1\n",2,3\n' * 9 + records).encode()
    )
    with parts_of(spark, 30), pytest.raises(MalformedCsvError):
        read_rows_in_file_order(spark, tmp_path)


def test_delivery_with_unescaped_quotes_still_loads(spark, tmp_path):
    (tmp_path / "hcps.csv").write_text(
        'hcp,region,specialty,tier\nh,5" disk,b,1\ni,3",b,2\n'
    )
    assert [
        row.region for row in read_delivered_csv(spark, str(tmp_path), "hcps").collect()
    ] == [
        '5" disk',
        '3"',
    ]


def test_changing_splits_between_passes_fails_job(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b"".join(encode_csv_records([HEADER, *make_edge_case_rows(1, 200)]))
    )
    with parts_of(spark, 200):
        df = read_csv_in_splits(spark, str(tmp_path), HEADER)
    with parts_of(spark, 150), pytest.raises(PySparkException, match="changed after"):
        df.select(OFFSET).collect()


def test_load_file_writes_typed_table_and_block_index(spark, tmp_path):
    rows = [
        [f"hcp_{n}", "two\nlines" * (n % 5 == 0), "é" * (n % 40), n % 3]
        for n in range(5_000)
    ]
    content = b"".join(
        encode_csv_records([["hcp", "region", "specialty", "tier"], *rows])
    )
    (tmp_path / "hcps.csv").write_bytes(content)
    with parts_of(spark, 50_000, 1_000):
        main(["load-file", f"{tmp_path}/hcps.csv", "hcps", f"{tmp_path}/tables"])
    loaded_df = Inputs(spark, f"{tmp_path}/tables")["hcps"].fillna("")
    assert sorted(map(list, loaded_df.collect())) == sorted(rows)
    index = sorted(StoredTable(spark, f"{tmp_path}/tables/hcps_index").read().collect())
    assert [row.first_offset // INDEX_BLOCK_BYTES for row in index] == list(
        range(len(index))
    )
    for row, end_offset in zip(index, [*(row.first_offset for row in index[1:]), None]):
        records = list(
            csv.reader(io.StringIO(content[row.first_offset : end_offset].decode()))
        )
        assert (row.n_records, row.n_multiline) == (
            len(records),
            sum("\n" in record[1] for record in records),
        )


def test_file_with_wrong_header_loads_nothing(spark, tmp_path):
    (tmp_path / "rtes.csv").write_text("hcp,region\n")
    with pytest.raises(InputError, match="rtes.csv is headed"):
        load_email_file(spark, f"{tmp_path}/rtes.csv", f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()
