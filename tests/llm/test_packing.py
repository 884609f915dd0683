"""Tests for sum-of-squares sequence packing."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pool,
    pack_sum_of_squares,
)
from tests.llm.support import (
    documents,
    library_ids,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    gaps = [12] * len(sizes)
    for size, bin_index, offset in zip(
        sizes, *pack_sum_of_squares(np.array(sizes), 12)
    ):
        feasible_bins = [k for k, gap in enumerate(gaps) if gap >= size]
        candidate_gaps = [
            [*gaps[:k], gaps[k] - size, *gaps[k + 1 :]] for k in feasible_bins
        ]
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= size
        assert gaps[bin_index] >= 0 and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidate_gaps)
        )


def test_pool_sequence_count_is_near_lower_bound():
    sizes = np.random.default_rng(0).lognormal(6.3, 1, 8_000).astype(int) % 2_048 + 1
    bins, _ = pack_pool(np.sort(sizes)[::-1], 2_048)
    assert len(set(bins)) <= 1.001 * math.ceil(sizes.sum() / 2_048)


def test_each_document_is_packed_once_without_truncation(spark):
    rows = [(n, generate_text(n, n)) for n in range(80)] + make_edge_case_rows()
    rows += [(100 + n, " a" * n) for n in (126, 127, 128, 255, 256)]
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 7]
        boundaries = sorted({0, *range(len(ids), 0, -128)})
        expected += [
            (doc_id, k, start, end - start, ids[start:end])
            for k, (start, end) in enumerate(pairwise(boundaries))
        ]

    docs = documents(spark, rows)
    packed = pack_documents(
        docs, sequence_length=128, end_id=7, pieces_per_pool=1_000
    ).cache()
    actual_pieces = listed(packed, "doc_id", "piece", "start", "length")
    assert actual_pieces == sort_rows(piece[:4] for piece in expected)
    unpacked = []
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 128 and sequence.offsets[0] == 0
        pieces = np.split(ids, sequence.offsets[1:])
        unpacked += [
            (doc_id, piece.tolist()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        ]
    packed.unpersist()
    assert sort_rows(unpacked) == sort_rows((row[0], row[4]) for row in expected)


def test_breaks_ties_by_best_fit_and_smallest_id(spark):
    assert pack_sum_of_squares(np.array([7, 9, 1]), 12)[0].tolist() == [0, 1, 1]
    packed = pack_documents(documents(spark, [(n, " a" * 3) for n in (5, None, 2, 9)]))
    assert listed(packed, "offset", "doc_id") == sort_rows(
        [(0, 2), (4, 5), (8, 9), (12, None)]
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, n % 25)) for n in range(300)] + [(None, "again")] * 150

    def collect_sequences(docs) -> list[tuple]:
        packed = pack_documents(docs, sequence_length=64, pieces_per_pool=100)
        sequence_rows = listed(
            assemble_sequences(packed), "sequence_id", "doc_ids", "offsets", "ids"
        )
        assert (
            len(
                {
                    sequence_id // 2 % 5
                    for sequence_id, doc_ids, *_ in sequence_rows
                    if None in doc_ids
                }
            )
            == 5
        )
        return sort_rows(row[1:] for row in sequence_rows)

    repartitioned_docs = documents(spark, rows[::-1]).repartition(5)
    assert collect_sequences(documents(spark, rows)) == collect_sequences(
        repartitioned_docs
    )
