"""Repartitioning by key, with partition counts chosen to keep each task small.

Spark runs a partial aggregation over each input split before a shuffle. When groups have about one
row each, this reduces nothing and holds the whole split in memory. Repartitioning first shuffles
the rows while they are still narrow, and bounds the number of groups per task.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from panelcast.functions.sql import quote
from panelcast.session import session_defaults

# Compressed input bytes per task. The rows take about 50x as much space in a hash table.
BYTES_PER_TASK = 2 * 2**20
_MIN_BYTES_PER_TASK = 2**17
# A task writing to hundreds of shuffle partitions buffers its whole split, at 20x its file size.
BYTES_PER_SPLIT = 16 * 2**20


def estimate_task_count(
    *dfs: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> int | None:
    """Estimate a task count from input file sizes. Return None if any source is not file-based."""
    n_bytes = 0
    for df in dfs:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() != "LogicalRelation" or not _is_file_relation(
                leaf.relation()
            ):
                return None
            n_bytes += leaf.relation().sizeInBytes()
    n_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    min_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return max(2, min_tasks, math.ceil(n_bytes / bytes_per_task))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``n_partitions``, defaulting to the session setting."""
    columns = map(quote, keys)
    return (
        df.repartition(n_partitions, *columns)
        if n_partitions
        else df.repartition(*columns)
    )


def repartition_by_input_size(
    df: DataFrame, keys: Sequence[str], bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition ``df`` by ``keys`` based on its input size. Streams are returned unchanged."""
    if df.isStreaming:
        return df
    return repartition_by_keys(
        df, keys, estimate_task_count(df, bytes_per_task=bytes_per_task)
    )


def has_large_splits(df: DataFrame) -> bool:
    """Return whether the input file bytes per core for ``df`` exceed ``BYTES_PER_SPLIT``."""
    return _estimate_split_count(df) > max(
        2, df.sparkSession.sparkContext.defaultParallelism
    )


def limit_split_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps the input splits of ``df`` at ``BYTES_PER_SPLIT``."""
    split_conf = {"spark.sql.files.minPartitionNum": _estimate_split_count(df)}
    return session_defaults(df.sparkSession, split_conf if has_large_splits(df) else {})


def _estimate_split_count(df: DataFrame) -> int:
    return estimate_task_count(df, bytes_per_task=BYTES_PER_SPLIT) or 1


def _is_file_relation(relation) -> bool:
    return relation.getClass().getSimpleName() == "HadoopFsRelation"
