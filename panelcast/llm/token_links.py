"""Alignment links between the token ids of two tokenizers, and their document frequencies.

Within an alignment group, every token from the first tokenizer is linked to every token from the
second. A *pair* packs the two ids of a link into one integer, with the first in the upper 32 bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from panelcast.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    map_text_column,
    collect_by_segment,
    dictionary_encode,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    iter_slices,
    limit_arrow_batch_size,
    summed,
)
from panelcast.llm.fragments import Groups
from panelcast.operators.joins import join_large
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize, materialize_result

MAX_BROADCAST_PAIRS = 1_000_000
# Groups with more links than this have their token ids deduplicated before pairing.
_MAX_ENUMERATED_LINKS = 256


def count_links(groups: Groups) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of one text and the link count for each."""
    shifted_a_ids = groups.a.astype(np.int64) << 32
    a_sizes = groups.a_sizes
    b_sizes = groups.b_sizes
    is_large = a_sizes.astype(np.int64) * b_sizes > _MAX_ENUMERATED_LINKS
    b_offsets = sizes_to_offsets(b_sizes)
    links_per_token = np.repeat(np.where(is_large, 0, b_sizes), a_sizes)
    linked_b_ids = groups.b[ranges(np.repeat(b_offsets[:-1], a_sizes), links_per_token)]
    links = np.sort(np.repeat(shifted_a_ids, links_per_token) | linked_b_ids)
    run_starts = find_run_starts(links)
    pairs = [links[run_starts]]
    counts = [np.append(run_starts[1:], len(links)) - run_starts]
    if not is_large.any():
        return pairs[0], counts[0]
    a_offsets = sizes_to_offsets(a_sizes)
    for i in np.flatnonzero(is_large):
        unique_a = np.unique_counts(shifted_a_ids[a_offsets[i] : a_offsets[i + 1]])
        unique_b = np.unique_counts(groups.b[b_offsets[i] : b_offsets[i + 1]])
        pairs.append((unique_a.values[:, None] | unique_b.values).ravel())
        counts.append(np.outer(unique_a.counts, unique_b.counts).ravel())
    unique_pairs = np.unique_inverse(np.concatenate(pairs))
    totals = np.zeros(len(unique_pairs.values), np.int64)
    np.add.at(totals, unique_pairs.inverse_indices, np.concatenate(counts))
    return unique_pairs.values, totals


def pack_links(
    pairs: np.ndarray, counts: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Byte-shuffle and compress delta-encoded ``pairs`` with ``counts``: about 3 bytes per pair."""
    values = np.concatenate([pairs[:1], pairs[1:] - pairs[:-1], counts], dtype="<i8")
    return compressor.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_links(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a batch of packed links into concatenated pairs, counts and per-text offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(8, -1)
        for blob in packed.to_pylist()
    ]
    decoded = [
        np.ascontiguousarray(planes.T).view("<i8").reshape(2, -1)
        for planes in byte_planes
    ]
    pairs = np.concatenate([np.cumsum(deltas) for deltas, _ in decoded])
    counts = [doc_counts for _, doc_counts in decoded]
    return pairs, np.concatenate(counts), sizes_to_offsets(list(map(len, counts)))


def link_table(aligned_df: DataFrame) -> DataFrame:
    """Return each ``pair`` in ``links`` with its ids ``a`` and ``b`` and its frequency ``n_docs``.

    ``is_best`` flags the pairs with the highest document frequency for their ``a``. These pairs
    map one vocabulary to the other, e.g. for transferring embeddings to a new tokenizer.
    """

    def count_slice_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        pair_indices, distinct_pairs = dictionary_encode(
            pa.array(unpack_links(batch["links"])[0])
        )
        return pa.record_batch(
            {"pair": distinct_pairs, "n_docs": np.bincount(pair_indices)}
        )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return summed(
            map(count_slice_pairs, iter_slices(batches, "links")), ["pair"], ["n_docs"]
        )

    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_partition_pairs, "pair bigint, n_docs bigint"
    )
    counts_df = materialize(
        aggregate(partial_counts_df, ["pair"], n_docs="sum(n_docs)"), "pairs"
    )
    pairs_df = extend(
        counts_df, a="int(shiftright(pair, 32))", b=f"int(pair % {2**32})"
    )
    # Safe to broadcast: at most one row per token in the first vocabulary.
    max_counts_df = broadcast(aggregate(pairs_df, ["a"], most="max(n_docs)"))
    return project(
        pairs_df.join(max_counts_df, "a"), pairs_df.columns, is_best="n_docs = most"
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the ``links`` of aligned documents with scores based on corpus-wide frequency.

    ``n_best`` counts the links whose pair is flagged ``is_best`` in :func:`link_table`, and
    ``count_sum`` sums the document frequency of each link's pair. Both are 0 for a document with
    no links. Duplicate rows are counted separately.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. The remaining pairs
    contain no hot keys and use a shuffle join. The limit does not affect the result.
    """
    spark = aligned_df.sparkSession
    passthrough_columns = aligned_df.drop("links").columns

    def compute_scores() -> DataFrame:
        links_df = materialize(
            aligned_df.select(struct(*passthrough_columns).alias("kept"), "links"),
            "aligned",
        )
        pairs_df = materialize(link_table(links_df), "link-table")
        common_lookup = WorkerSingleton(
            spark,
            _build_sorted_lookup,
            _collect_common_pairs(pairs_df, max_broadcast_pairs),
        )
        joined_df = map_text_column(
            links_df.withColumnRenamed("links", "text"),
            lambda packed: _join_common_pairs(packed, *common_lookup.get()),
            "n_best bigint, count_sum bigint, rare array<struct<pair bigint, n_links bigint>>",
        )
        partial_scores_df = materialize(
            extend(joined_df, row="monotonically_increasing_id()"), "scored"
        )
        common_lookup.release()
        rare_scores_df = aggregate(
            join_large(
                partial_scores_df.selectExpr("row", "inline(rare)"), pairs_df, ["pair"]
            ),
            ["row"],
            more_best="sum(n_links * int(is_best))",
            more_sum="sum(n_links * n_docs)",
        )
        return join_large(
            partial_scores_df, rare_scores_df, ["row"], "left"
        ).selectExpr(
            "kept.*",
            "n_best + coalesce(more_best, 0) AS n_best",
            "count_sum + coalesce(more_sum, 0) AS count_sum",
        )

    with limit_arrow_batch_size(spark):
        return materialize_result(spark, compute_scores, "link-scores")


def _collect_common_pairs(pairs_df: DataFrame, max_pairs: int) -> pa.Table:
    """Collect the pairs in the highest frequency buckets that together fit ``max_pairs``."""
    bucketed_df = extend(pairs_df, level="int(4 * log2(n_docs))")
    bucket_sizes = aggregate(bucketed_df, ["level"], n="count(*)").collect()
    excluded_levels = (
        cutoff
        for cutoff, _ in bucket_sizes
        if sum(n for level, n in bucket_sizes if level >= cutoff) > max_pairs
    )
    common_df = bucketed_df.filter(f"level > {max(excluded_levels, default=-1)}")
    return project(common_df, ["pair", "n_docs"], is_best="tinyint(is_best)").toArrow()


def _build_sorted_lookup(common: pa.Table) -> list[np.ndarray]:
    """Return the columns of ``common`` sorted by pair, with a leading zero-score sentinel row."""
    columns = common.sort_by("pair").columns
    return [
        np.append(sentinel, column.to_numpy())
        for sentinel, column in zip((-1, 0, 0), columns)
    ]


def _join_common_pairs(
    packed: pa.Array, common: np.ndarray, n_docs: np.ndarray, is_best: np.ndarray
) -> list:
    """Return each text's two scores from ``common`` pairs, and its rare pairs with link counts."""
    pairs, counts, offsets = unpack_links(packed)
    pair_indices, distinct_pairs = dictionary_encode(pa.array(pairs))
    lookup_indices = np.searchsorted(common, distinct_pairs, "right") - 1
    lookup_indices = np.where(
        common[lookup_indices] == distinct_pairs.to_numpy(), lookup_indices, 0
    )[pair_indices]
    scores = [
        np.diff(sizes_to_offsets(counts * values[lookup_indices])[offsets])
        for values in (is_best, n_docs)
    ]
    is_rare = lookup_indices == 0
    rare_pairs = pa.StructArray.from_arrays(
        [pairs[is_rare], counts[is_rare]], ["pair", "n_links"]
    )
    return [
        *scores,
        collect_by_segment(
            offsets_to_segment_ids(offsets)[is_rare], rare_pairs, len(packed)
        ),
    ]
