"""Cache intermediate results briefly, or materialize them in the shared checkpoint directory.

Materialized results survive executor loss. Those created in a :func:`scratch_scope` are deleted
when it exits. The rest remain in a per-application directory, which can be cleaned up after the
application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from panelcast.functions.sql import quote
from panelcast.session import is_local
from panelcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()
_SCOPED_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "folders_of_scope", default=None
)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count, estimated size in bytes and other ``totals``."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any]


def enable_checkpoints(spark: SparkSession) -> str:
    """Make sure that Spark checkpoints below ``spark.checkpoint.dir``, and return that folder.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="panelcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path below ``spark.checkpoint.dir`` that nothing has used yet."""
    app_id = spark.sparkContext.applicationId
    path = f"{enable_checkpoints(spark)}/panelcast-{app_id}/{label}-{uuid.uuid4().hex}"
    if (scratch_dirs := _SCOPED_FOLDERS.get()) is not None:
        scratch_dirs.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch directories on exit. They can't be read afterwards."""
    scratch_dirs: list[str] = []
    token = _SCOPED_FOLDERS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scratch_dirs:
            files.delete_owned_path(spark, scratch_dir)


def materialize(frame: DataFrame, label: str = "table") -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, truncating its lineage."""
    return _write(frame, new_scratch_path(frame.sparkSession, label))


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write(job(), path)


def materialize_with_totals(
    frame: DataFrame, label: str, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute ``aggregates`` over all rows during the write."""
    observation = Observation()
    metrics = [F.expr(expr).alias(name) for name, expr in aggregates.items()]
    return materialize(frame.observe(observation, *metrics), label), observation.get


def measure(
    frame: DataFrame, label: str = "table", /, **aggregates: str
) -> MaterializedTable:
    """Like :func:`materialize_with_totals`, but also record the row count and estimated size."""
    row_bytes_expr = " + ".join(
        _estimate_bytes_expr(quote(field.name), field.dataType)
        for field in frame.schema
    )
    materialized_df, totals = materialize_with_totals(
        frame,
        label,
        n_rows="count(*)",
        n_bytes=f"coalesce(sum({row_bytes_expr}), 0)",
        **aggregates,
    )
    return MaterializedTable(
        materialized_df, totals.pop("n_rows"), totals.pop("n_bytes"), totals
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order within each partition."""
    enable_checkpoints(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (scratch_dirs := _SCOPED_FOLDERS.get()) is not None:
        scratch_dirs.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly persist ``frame`` for the duration of a ``with`` block."""
    try:
        frame.persist(level).count()
        yield frame
    finally:
        frame.unpersist()


def _write(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _estimate_bytes_expr(value: str, kind: DataType) -> str:
    """Build SQL to estimate the size of ``value``: an 8-byte slot plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        payload_size = f"octet_length({value})"
    elif isinstance(kind, ArrayType):
        element_size = _estimate_bytes_expr("item", kind.elementType)
        payload_size = (
            f"aggregate({value}, 0L, (so_far, item) -> so_far + {element_size})"
        )
    elif isinstance(kind, StructType):
        payload_size = " + ".join(
            _estimate_bytes_expr(f"{value}.{quote(field.name)}", field.dataType)
            for field in kind
        )
    else:
        return "8L"
    return f"(8L + coalesce({payload_size}, 0))"
