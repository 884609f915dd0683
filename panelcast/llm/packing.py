"""Pack tokenized documents into training sequences using sum-of-squares bin packing."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    sizes_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    limit_arrow_batch_size,
)
from panelcast.llm.byte_bpe import load_tokenizer
from panelcast.llm.corpus import select_texts
from panelcast.operators.joins import attach, join_large
from panelcast.operators.ordering import with_positions
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize_with_totals, measure

SEQUENCE_LENGTH = 2_048
PIECES_PER_POOL = 16_384
# By default, a piece's payload is its token ids, encoded as little-endian uint32.
DEFAULT_PAYLOAD = {"ids": "ids"}

_PIECE_KEY = "xxhash64(doc_id, start, ids)"
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    payload: Mapping[str, str] = DEFAULT_PAYLOAD,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece from :func:`split_documents` a ``sequence_id`` and contiguous ``offset``.

    Pieces are materialized once, with the ``payload`` expressions replacing their ``ids``, so a job
    that only plans sequences can omit the token ids. Full-length pieces are not shuffled. The
    lengths of the rest are partitioned into pools of bounded size, each pool is packed by
    :func:`pack_pool`, and the assignments are joined back, so no task holds a pool's token ids.

    Null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows without
    an id are packed independently, other columns are ignored, and empty input returns no rows.
    Pieces of equal length are placed in ``doc_id`` order. Which pieces share a sequence depends
    only on the input rows, not on their partitioning.
    """
    raw_pieces = split_documents(docs, tokenizer_file, sequence_length, end_id)
    payload_pieces = project(
        raw_pieces, ["doc_id", "piece", "start", "length"], **payload, _key=_PIECE_KEY
    )
    is_short = f"length < {sequence_length}"
    indexed_pieces = extend(payload_pieces, _place="monotonically_increasing_id()")
    with limit_arrow_batch_size(docs.sparkSession):
        pieces, totals = materialize_with_totals(
            indexed_pieces, "pieces", n=f"count_if({is_short})"
        )
    n_pools = max(1, math.ceil(totals["n"] / pieces_per_pool))

    def assign_sequences(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        sorted_pool = pool.sort_by("_key").sort_by(
            [("length", "descending"), ("doc_id", "ascending")]
        )
        bins, offsets = pack_pool(sorted_pool["length"].to_numpy(), sequence_length)
        sequence_ids = 2 * (bins * n_pools + key[0].as_py())
        return pa.table(
            {
                "_place": sorted_pool["_place"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    short_pieces = pieces.filter(is_short)
    salted = _salt_duplicate_keys(
        project(short_pieces, ["_place", "_key", "doc_id", "length"])
    )
    pools = extend(salted, pool=f"pmod(_key, {n_pools})")
    assignments = pools.groupBy("pool").applyInArrow(
        assign_sequences, "_place long, sequence_id long, offset long"
    )
    # Packed sequences get even ids; sequences made of one full-length piece get odd ids.
    full_pieces = extend(
        pieces.filter(f"NOT {is_short}"), sequence_id="2 * _place + 1", offset="0L"
    )
    return full_pieces.unionByName(
        join_large(short_pieces, assignments, ["_place"])
    ).drop("_place", "_key")


def _salt_duplicate_keys(pieces: DataFrame) -> DataFrame:
    """Salt each duplicate piece's ``_key`` with its position to spread duplicates across pools."""
    key_counts = aggregate(pieces, ["_key"], n_copies="count(*)")
    duplicate_keys = measure(key_counts.filter("n_copies > 1"), "repeated")
    if not duplicate_keys.n_rows:
        return pieces
    flagged_pieces = attach(pieces, duplicate_keys, ["_key"])
    duplicates = with_positions(
        flagged_pieces.filter("n_copies > 1"), ["_key"], ["_place"]
    )
    salted = extend(duplicates, _key="xxhash64(_key, position)").drop("position")
    return (
        flagged_pieces.filter("n_copies IS NULL").unionByName(salted).drop("n_copies")
    )


def split_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``sequence_length``.

    Returns ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its
    ``length`` and its ``ids``. Every piece after a document's first fills a whole sequence.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)

    def split_batch(batch: pa.RecordBatch) -> list:
        ids, doc_offsets = tokenizer.get().encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(doc_offsets) + 1
        piece_offsets = sizes_to_offsets(-(-doc_lengths // sequence_length))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = (
            (doc_lengths[doc_indices] - 1) % sequence_length
            + 1
            + piece_indices * sequence_length
        )
        lengths = np.minimum(ends, sequence_length)
        byte_offsets = (ids.itemsize * sizes_to_offsets(lengths)).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        serialized_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            serialized_ids,
        ]

    return map_slices(select_texts(docs), split_batch, _PIECE_SCHEMA)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into ``doc_ids``, ``offsets`` and concatenated ``ids`` per ``sequence_id``."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        aggregate(packed_pieces, ["sequence_id"], pieces=sorted_pieces_expr),
        ["sequence_id"],
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
        ids="aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))",
    )


def pack_pool(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items offline by running :func:`pack_sum_of_squares` and repacking underfilled bins.

    The online algorithm leaves gaps for future items that never arrive. The least-filled half of
    the bins is therefore repacked, then the least-filled quarter and so on, discarding any
    repacking that needs more bins.
    """
    bins, offsets = pack_sum_of_squares(sizes, capacity)
    n_to_repack = len(np.unique(bins)) // 2
    while n_to_repack > 1:
        bin_loads = np.bincount(bins, sizes)
        underfilled_bins = np.argsort(
            np.where(bin_loads > 0, bin_loads, np.inf), kind="stable"
        )[:n_to_repack]
        items = np.flatnonzero(np.isin(bins, underfilled_bins))
        new_bins, new_offsets = pack_sum_of_squares(sizes[items], capacity)
        if new_bins.max() < n_to_repack:
            bins[items], offsets[items] = underfilled_bins[new_bins], new_offsets
        n_to_repack //= 2
    return bins, offsets


def pack_sum_of_squares(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a bin and an offset within it (Csirik et al., Journal of the ACM, 2006).

    Given N(g) open bins with a gap of g, each item is placed to minimize the sum of N(g)².
    This keeps many different gap sizes available for later items to fill exactly. Ties go to the
    smallest gap, and a new bin, whose gap is the full capacity, is chosen last.
    """
    # Change in the sum when N(g) is decremented or incremented. New and full bins are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    n_bins = 0
    for item, size in enumerate(sizes.tolist()):
        new_gap = int((remove_cost[size:] + add_cost[: capacity + 1 - size]).argmin())
        gap = new_gap + size
        if gap == capacity:
            bins_by_gap[gap].append(n_bins)
            n_bins += 1
        bins_by_gap[new_gap].append(bins_by_gap[gap].pop())
        bins[item], offsets[item] = bins_by_gap[new_gap][-1], capacity - gap
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap] = 1 - 2 * count if count else np.inf
                add_cost[changed_gap] = 2 * count + 1
    return bins, offsets
