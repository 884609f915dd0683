"""Document sharding that balances bytes, tokens and rows using vector bin packing."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.batches import map_text_column, limit_arrow_batch_size
from panelcast.llm.byte_bpe import load_tokenizer
from panelcast.llm.corpus import select_texts
from panelcast.operators.joins import attach
from panelcast.operators.ordering import with_positions
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize, materialize_with_totals

# Priority of each load when they conflict, e.g. when a third of all rows share one short text.
DEFAULT_LOAD_WEIGHTS = {"bytes": 64.0, "tokens": 8.0, "rows": 1.0}
# Extra output columns included for each document by default.
DEFAULT_PAYLOAD = {"content": "text"}
GROUPS_PER_TASK = 32_768

# A group is heavy if it exceeds this fraction of a shard's capacity in any load dimension.
_HEAVY_SHARE = 1 / 16
_PLACEMENT_SCHEMA = "text_group binary, shard int"


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tokenizer_file: str | None = None,
    weights: Mapping[str, float] = DEFAULT_LOAD_WEIGHTS,
    payload: Mapping[str, str] = DEFAULT_PAYLOAD,
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, ordered by ``doc_id``.

    Identical texts go to the same shard; see :func:`assign_groups_to_shards`. The result also has
    ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator), ``n_tokens`` and the ``payload``
    columns, which are SQL expressions over ``text``.

    Null text is treated as empty. Duplicate rows each get a slot, and null ids sort first. Texts
    are never split or truncated, other columns are ignored, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)
    sizes_df = extend(
        select_texts(docs),
        size="octet_length(text) + 1L",
        text_group="unhex(md5(text))",
        **payload,
    )
    counts_df = map_text_column(
        sizes_df, lambda batch: [tokenizer.get().count(batch)], "n_tokens bigint"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        stats_df = materialize(
            extend(counts_df, _tie="monotonically_increasing_id()"), "sizes"
        )
    groups = aggregate(
        stats_df,
        ["text_group"],
        bytes="sum(size)",
        tokens="sum(n_tokens)",
        rows="count(*)",
    )
    assignments_df = assign_groups_to_shards(groups, n_shards, weights, groups_per_task)
    sharded_df = attach(stats_df, assignments_df, ["text_group"], "inner").drop(
        "text_group"
    )
    numbered_df = with_positions(sharded_df, ["shard"], ["doc_id", "_tie"], "slot")
    return project(
        numbered_df, ["doc_id", "size", "n_tokens", *payload, "shard", "slot"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_groups_to_shards(
    groups: DataFrame,
    n_shards: int,
    weights: Mapping[str, float] = DEFAULT_LOAD_WEIGHTS,
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Assign a ``shard`` to each ``text_group``, balancing the load columns named in ``weights``.

    The few heavy groups are assigned first. The rest are hash-partitioned, and each partition fills
    a proportional share of every shard's remaining capacity. Partitions can therefore be packed in
    parallel and still produce balanced shards.
    """
    load_cols = list(weights)
    sum_exprs = {name: f"greatest(sum(`{name}`), 1)" for name in load_cols}
    groups, totals = materialize_with_totals(
        groups, "groups", _n_groups="count(*)", **sum_exprs
    )
    target_loads = np.array([totals[name] / n_shards for name in load_cols])
    load_weights = np.array(list(weights.values()))

    def compute_demands(partition: pa.Table) -> np.ndarray:
        return (
            np.column_stack([partition[name].to_numpy() for name in load_cols])
            / target_loads
        )

    def assign_shards(partition: pa.Table, capacity: np.ndarray) -> pa.Table:
        partition = partition.sort_by("text_group")
        shards = dot_product_fit(compute_demands(partition), capacity, load_weights)
        return pa.table({"text_group": partition["text_group"], "shard": shards})

    # Each load has fewer than n_shards / _HEAVY_SHARE heavy groups, which bounds the collected table.
    is_heavy = " OR ".join(
        f"`{name}` > {target * _HEAVY_SHARE}"
        for name, target in zip(load_cols, target_loads)
    )
    heavy_groups = groups.filter(is_heavy).toArrow().sort_by("text_group")
    capacity = np.ones((n_shards, len(load_cols)))
    heavy_assignments = assign_shards(heavy_groups, capacity)
    np.subtract.at(
        capacity, heavy_assignments["shard"].to_numpy(), compute_demands(heavy_groups)
    )
    capacity = np.maximum(capacity, 1e-12)
    capacity_shares = capacity / capacity.sum(axis=0)

    def pack_partition(partition: pa.Table) -> pa.Table:
        return assign_shards(
            partition, capacity_shares * compute_demands(partition).sum(axis=0)
        )

    n_partitions = max(1, math.ceil(totals["_n_groups"] / groups_per_task))
    light_groups = extend(
        groups.filter(f"NOT ({is_heavy})"),
        _part=f"pmod(hash(text_group), {n_partitions})",
    )
    light_assignments = light_groups.groupBy("_part").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )
    return light_assignments.unionByName(
        groups.sparkSession.createDataFrame(heavy_assignments, light_assignments.schema)
    )


def dot_product_fit(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Assign each item to a bin (Panigrahy et al., Heuristics for Vector Bin Packing, 2011).

    In decreasing size order, each item goes to the bin whose remaining ``capacity`` has the highest
    weighted dot product with its demand. Ties go to the earlier item and the lower bin index.
    """
    weighted_demands = demands * weights
    capacity = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable").tolist():
        bins[item] = best_bin = (capacity @ weighted_demands[item]).argmax()
        capacity[best_bin] -= demands[item]
    return bins
