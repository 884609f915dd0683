"""Versioned outputs with atomic commits: write the data to a new folder, then commit a manifest.

Overwriting a folder in place destroys the old data before the new data is complete. Instead,
every write goes to a new folder, and a small numbered JSON manifest, written last, lists the
folders in the current version::

    <path>/_versions/0000000002.json
    <path>/data-<id>/...

A job that fails mid-write therefore leaves the last committed version readable. Each path supports
only one writer at a time. A job that commits many versions, such as a streaming query, expires its
own older versions; data written by an earlier run is never deleted.
"""

import json
import logging
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from panelcast.functions.sql import is_one_of, quote
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.relational import project
from panelcast.sources import csv_files, files
from panelcast.sources.scratch import checkpoint

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "csv")
# Number of its own versions a job retains, so in-flight reads of an older version can finish.
RETAINED_VERSIONS = 4
# Initial bucket count for supplemental rows, and the mean bucket size that triggers rebucketing.
N_BUCKETS = 64
BUCKET_ROWS = 100_000
# Maximum number of values a lookup pushes down to the scan as a filter.
MAX_PUSHDOWN_VALUES = 1_000
# Row count at which a batch log folder is no longer compacted.
LOG_FOLDER_ROWS = 100_000
_DATA_PREFIX = "data-"
# Spark's placeholder for an empty string in a partition folder name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}
# Faster compression levels miss the long sequences repeated across wide rows.
_GZIP = {"compression": "gzip", "zlib.compress.level": "SIX"}
_WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS | _GZIP}


class VersionLog:
    """The numbered manifests of a stored output. The latest one defines the current version."""

    def __init__(self, spark: SparkSession, path: str, kept: int = RETAINED_VERSIONS):
        if kept < 1:
            raise ValueError("The current version must be kept")
        self.spark = spark
        self.path = path.rstrip("/")
        self._kept = kept
        self._own_folders: set[str] = set()
        self._own_records: list[dict[str, Any]] = []

    def current(self) -> dict[str, Any] | None:
        """Return the latest manifest, including ``version``, or None before the first commit."""
        latest_path = files.find_last_glob_match(
            self.spark, self.locate("_versions/*.json")
        )
        return (
            json.loads(files.read_text(self.spark, latest_path))
            if latest_path
            else None
        )

    def require(self) -> dict[str, Any]:
        """Return the latest manifest, raising ``FileNotFoundError`` if there is none."""
        record = self.current()
        if record is None:
            raise FileNotFoundError(f"Nothing complete is stored at {self.path}")
        return record

    def note(self, name: str, default: Any = None) -> Any:
        """Return a field of the latest manifest, or ``default`` if either is missing."""
        return (self.current() or {}).get(name, default)

    def commit(self, record: dict[str, Any], replaces: dict[str, Any] | None) -> None:
        """Commit ``record`` as the version after ``replaces``. Fails on a conflicting commit."""
        version = replaces["version"] + 1 if replaces else 1
        record = record | {"version": version}
        files.write_text_atomically(
            self.spark, self._file_of(record), json.dumps(record, indent=1)
        )
        log.info("Stored version %d of %s", version, self.path)
        self._own_records.append(record)
        if len(self._own_records) > self._kept:
            self._expire(self._own_records.pop(0))

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted data folders that the current version does not use.

        They are safe to delete once no job is reading an older version or writing a new one.
        """
        names = set(files.list_names(self.spark, self.path)) - _get_referenced_folders(
            self.require()
        )
        return [
            self.locate(name) for name in sorted(names) if name.startswith(_DATA_PREFIX)
        ]

    def locate(self, name: str) -> str:
        """Return the full path of a folder or file referenced by a manifest."""
        return f"{self.path}/{name}"

    def new_folder(self) -> str:
        """Generate a unique data folder name."""
        name = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        self._own_folders.add(name)
        return name

    def discard(self, names: Iterable[str]) -> None:
        """Delete the named folders, but only those from this instance's :meth:`new_folder`."""
        for name in self._own_folders.intersection(names):
            files.delete_owned_path(self.spark, self.locate(name))
            self._own_folders.remove(name)

    def _file_of(self, record: dict[str, Any]) -> str:
        return self.locate(f"_versions/{record['version']:010d}.json")

    def _expire(self, record: dict[str, Any]) -> None:
        """Delete a manifest this instance wrote, and its owned folders no later version uses."""
        files.delete_owned_path(self.spark, self._file_of(record))
        self.discard(
            _get_referenced_folders(record).difference(
                *map(_get_referenced_folders, self._own_records)
            )
        )


class StoredTable:
    """A table that is overwritten in full, stored as Parquet or as gzip CSV with its schema.

    The base rows can be partitioned by month. Supplemental rows, added later, are hash-bucketed by
    key. The manifest lists both, so reads and later upserts open only the folders they need.
    Rows can also be sorted within each partition to enable Parquet data skipping.
    """

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int = RETAINED_VERSIONS
    ):
        self.spark = spark
        self.versions = VersionLog(spark, path, kept_versions)

    def read(self) -> DataFrame:
        """Read the current version, including its supplemental rows."""
        record = self.versions.require()
        return _read_version(self.versions, record, _get_partition_folders(record))

    def read_for(
        self, keys_df: DataFrame, original_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read only the month partitions and buckets that can contain the keys in ``keys_df``.

        ``original_keys``, if known, is the subset of keys that :meth:`replace` may have written.
        If the keys have few distinct values in the sort column, these are pushed down to the scan
        as a filter. The result includes every matching row, but may include other rows too.
        """
        record = self.versions.require()
        if (months := record.get("months")) is None:
            folders = [record["folder"]]
        else:
            base_keys_df = keys_df if original_keys is None else original_keys
            folders = list(
                _prune_partitions(base_keys_df, quote(record["month"]), months).values()
            )
        if buckets := record.get("buckets"):
            folders += _prune_partitions(
                keys_df, _bucket_expr(record), buckets
            ).values()
        df = _read_version(self.versions, record, folders)
        sort_column = record.get("sorted_by")
        return (
            _push_down_key_filter(df, keys_df, sort_column)
            if sort_column in keys_df.columns
            else df
        )

    def replace(
        self,
        frame: DataFrame,
        file_format: str = "parquet",
        month: str | None = None,
        sorted_by: str | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table with ``frame`` and read it back. ``metadata`` goes in the manifest.

        If given, ``month`` names the partition column, which must not contain nulls.
        ``sorted_by`` optionally names a column to sort by within those partitions.
        """
        previous = self.versions.current()
        record = {"format": file_format, "schema": frame.schema.jsonValue()}
        if month is None:
            record["folder"] = self.versions.new_folder()
            _build_writer(frame, file_format).save(
                self.versions.locate(record["folder"])
            )
        else:
            record |= {"month": month, "sorted_by": sorted_by}
            record["months"] = _write_partitioned(
                self.versions, record, frame, "for_month", quote(month)
            )
        self.versions.commit(metadata | record, previous)
        return self.read()

    def supplement(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        n_buckets: int = N_BUCKETS,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        """Upsert ``frame`` into the supplemental rows, matching on ``keys``.

        Only the affected buckets are rewritten, never the base rows. Once the mean bucket size
        exceeds ``bucket_rows``, all supplemental rows are rehashed into half-full buckets. The row
        count must double before the next rehash, so the amortized cost of an upsert does not grow
        with the number of earlier upserts. ``frame`` is evaluated several times.
        """
        previous = self.versions.require()
        record = {
            "bucket_keys": list(keys),
            "n_buckets": n_buckets,
            "buckets": {},
        } | previous
        if record["bucket_keys"] != list(keys):
            raise ValueError(
                f"Rows were added by {record['bucket_keys']}, not by {list(keys)}"
            )
        if frame.isEmpty():
            return
        df = frame.to(_get_schema(record).toNullable())
        n_added = record.get("n_added", 0)
        if affected := _prune_partitions(df, _bucket_expr(record), record["buckets"]):
            upsert_keys_df = broadcast_if_small(project(df, keys).distinct())
            existing_df = _read_version(self.versions, record, affected.values())
            df = df.unionByName(
                existing_df.join(upsert_keys_df, list(keys), "left_anti")
            )
            n_added -= existing_df.count()
        n_added += df.count()
        unchanged = {
            name: folder
            for name, folder in record["buckets"].items()
            if name not in affected
        }
        if n_added > record["n_buckets"] * bucket_rows:
            df = df.unionByName(
                _read_version(self.versions, record, unchanged.values())
            )
            unchanged = {}
            record["n_buckets"] = math.ceil(2 * n_added / bucket_rows)
        written = _write_partitioned(
            self.versions, record, df, "in_bucket", _bucket_expr(record)
        )
        self.versions.commit(
            record | {"buckets": unchanged | written, "n_added": n_added}, previous
        )


class MonthlyTable:
    """A Parquet table partitioned by month. Updates rewrite only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: str = "month",
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.month = month
        self.versions = VersionLog(spark, path, kept_versions)

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.versions.current() is not None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.versions.commit(
                {"months": {}, "schema": schema.jsonValue()}, replaces=None
            )

    def folders(self) -> dict[str, str]:
        """Map each stored month to its current folder, which changes on every rewrite."""
        return self.versions.note("months", {})

    def changed_since(self, snapshot: Mapping[str, str]) -> list[str]:
        """List the months added, rewritten or removed since a ``snapshot`` of :meth:`folders`."""
        return sorted({month for month, _ in self.folders().items() ^ snapshot.items()})

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given months, or all months by default. Other partitions are not scanned."""
        record = self.versions.require()
        selected = record["months"].keys() & (
            record["months"] if months is None else months
        )
        return _read_version(
            self.versions,
            record,
            [record["months"][month] for month in sorted(selected)],
        )

    def replace(
        self, frame: DataFrame, months: Iterable[str] | None = None, **metadata: Any
    ) -> None:
        """Atomically overwrite the given months, or the whole table, with ``frame``.

        Any of the given months with no rows in ``frame`` is dropped from the table.
        """
        previous = self.versions.current()
        record = {"schema": frame.schema.jsonValue()}
        written = _write_partitioned(
            self.versions, record, frame, "for_month", quote(self.month)
        )
        unchanged = {}
        if months is not None:
            months = set(months)
            if not written.keys() <= months:
                raise ValueError(
                    f"Rows of other months: {sorted(written.keys() - months)}"
                )
            existing = previous["months"] if previous else {}
            unchanged = {
                month: folder
                for month, folder in existing.items()
                if month not in months
            }
        self.versions.commit(
            metadata | record | {"months": unchanged | written}, previous
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing existing rows with the same ``keys``. Idempotent."""
        updates_df = checkpoint(updates_df)
        if months := self.months_in(updates_df):
            existing_df = self.read(months)
            upsert_keys_df = broadcast_if_small(project(updates_df, keys))
            merged_df = existing_df.join(
                upsert_keys_df, list(keys), "left_anti"
            ).unionByName(updates_df)
            self.replace(project(merged_df, existing_df.columns), months)

    def months_in(self, frame: DataFrame) -> list[str]:
        """Collect the distinct months in ``frame``. They must be valid, so the list is small."""
        return sorted(
            row[0] for row in frame.select(quote(self.month)).distinct().collect()
        )


class BatchLog:
    """An append-only Parquet log of the rows a stream has processed.

    The manifest lists the months in each folder. Folders with fewer than ``folder_rows`` rows are
    compacted with the next batch, so small batches do not accumulate as many small folders.
    """

    def __init__(
        self, spark: SparkSession, path: str, folder_rows: int = LOG_FOLDER_ROWS
    ):
        self.versions = VersionLog(spark, path)
        self._folder_rows = folder_rows

    def add(self, batch_id: int, frame: DataFrame) -> None:
        """Append a batch to the log. Replaying the latest ``batch_id`` is a no-op."""
        previous = self.versions.current()
        last_batch_id, folders = (
            (previous["batch"], previous["logged"]) if previous else (-1, {})
        )
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self.versions.path} awaits batch {last_batch_id + 1}, not {batch_id}"
            )
        df = frame.withColumn("_batch", lit(batch_id).cast("bigint"))
        record = {"batch": batch_id, "schema": df.schema.jsonValue()}
        retained = {
            name: stats
            for name, stats in folders.items()
            if stats["n_rows"] >= self._folder_rows
        }
        if small_folders := folders.keys() - retained.keys():
            df = df.unionByName(
                _read_version(self.versions, record, small_folders).coalesce(1)
            )
        folder = self.versions.new_folder()
        df.write.parquet(self.versions.locate(folder))
        row_counts = dict(
            _read_version(self.versions, record, [folder])
            .groupBy("month")
            .count()
            .collect()
        )
        retained[folder] = {
            "months": sorted(row_counts),
            "n_rows": sum(row_counts.values()),
        }
        self.versions.commit(record | {"logged": retained}, previous)

    def before(self, batch_id: int, months: Sequence[str]) -> DataFrame:
        """Read ``months`` from batches before ``batch_id``, skipping folders without them."""
        record = self.versions.require()
        selected = set(months)
        folders = [
            name
            for name, stats in record["logged"].items()
            if selected & set(stats["months"])
        ]
        df = _read_version(self.versions, record, folders)
        return df.filter(f"_batch < {batch_id} AND {is_one_of('month', months)}").drop(
            "_batch"
        )


def _read_version(
    versions: VersionLog, record: dict[str, Any], folders: Iterable[str]
) -> DataFrame:
    paths = list(map(versions.locate, folders))
    file_format = record.get("format", "parquet")
    if not paths:
        return versions.spark.createDataFrame([], _get_schema(record)).limit(0)
    reader = versions.spark.read.format(file_format).schema(_get_schema(record))
    return reader.options(**_READ_OPTIONS[file_format]).load(paths)


def _build_writer(frame: DataFrame, file_format: str) -> DataFrameWriter:
    return frame.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def _write_partitioned(
    versions: VersionLog,
    record: dict[str, Any],
    frame: DataFrame,
    partition_column: str,
    partition_expr: str,
) -> dict[str, str]:
    """Write ``frame`` partitioned by a string-valued expression, and return each value's folder."""
    folder = versions.new_folder()
    prefix = f"{partition_column}="
    # Partition by a derived column so that the data files keep all the original columns.
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    df = frame.withColumn(partition_column, expr(partition_expr)).hint(
        "rebalance", partition_column
    )
    if sort_column := record.get("sorted_by"):
        df = df.sortWithinPartitions(partition_column, quote(sort_column))
    _build_writer(df, record.get("format", "parquet")).partitionBy(
        partition_column
    ).save(versions.locate(folder))
    written = {
        unquote(
            name.removeprefix(prefix).removesuffix(_HIVE_DEFAULT_PARTITION)
        ): f"{folder}/{name}"
        for name in files.list_names(versions.spark, versions.locate(folder))
        if name.startswith(prefix)
    }
    if not written:
        # No manifest will reference an empty folder, so it would never expire.
        versions.discard([folder])
    return written


def _prune_partitions(
    df: DataFrame, partition_expr: str, folders: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``folders`` whose key matches ``partition_expr`` for any row of ``df``."""
    matched_df = project(df, [], name=partition_expr).filter(is_one_of("name", folders))
    return {name: folders[name] for (name,) in sorted(matched_df.distinct().collect())}


def _push_down_key_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the ``column`` values in ``keys_df``, if they are few and none is null."""
    key_values = [
        row[0]
        for row in project(keys_df, [column]).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(key_values) > MAX_PUSHDOWN_VALUES or None in key_values:
        return df
    return df.filter(col(quote(column)).isin(key_values))


def _bucket_expr(record: dict[str, Any]) -> str:
    """Build the SQL expression for a row's bucket ID. Keys are cast as hashes depend on type."""
    column_types = {
        field.name: field.dataType.simpleString() for field in _get_schema(record)
    }
    cast_keys = ", ".join(
        f"CAST({quote(key)} AS {column_types[key]})" for key in record["bucket_keys"]
    )
    return f"string(pmod(xxhash64({cast_keys}), {record['n_buckets']}))"


def _get_schema(record: dict[str, Any]) -> StructType:
    return StructType.fromJson(record["schema"])


def _get_partition_folders(record: dict[str, Any]) -> list[str]:
    """Return the folders that contain a version's data files."""
    unpartitioned = (
        [record["folder"]] if "folder" in record else record.get("logged", [])
    )
    return [
        *unpartitioned,
        *record.get("months", {}).values(),
        *record.get("buckets", {}).values(),
    ]


def _get_referenced_folders(record: dict[str, Any]) -> set[str]:
    """Return the top-level data folders that a version references."""
    return {folder.partition("/")[0] for folder in _get_partition_folders(record)}
