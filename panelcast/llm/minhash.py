"""Executor-side routines for near-duplicate detection: shingling, MinHash and exact similarity."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm.batches import (
    sizes_to_offsets,
    distinct,
    dictionary_encode,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)

SHINGLE_WORDS = 5
ROWS_PER_BAND = 6
# Acceptable probability that two sets exactly at the similarity threshold share no LSH band.
FALSE_NEGATIVE_RATE = 1e-6

_POSITIONS = 2**22
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1_024
_RARE_SHINGLE_THRESHOLD = 32


def build_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle
    becomes a single shingle, and a text without words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    token_ids, vocabulary = dictionary_encode(tokens.flatten())
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = vocab_hashes[token_ids[is_word]]
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return [_hash_shingles(word_hashes[start:end]) for start, end in pairwise(offsets)]


def count_required_bands(similarity: float) -> int:
    """Return the number of LSH bands needed to meet ``FALSE_NEGATIVE_RATE`` at this similarity."""
    band_match_prob = similarity**ROWS_PER_BAND
    return (
        1
        if band_match_prob == 1
        else math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob))
    )


class CirculantMinHash:
    """MinHash from two permutations instead of one per coordinate (Li and Li, C-MinHash, 2022).

    The first permutation maps a set's elements to positions. Coordinate k is the minimum of the
    second permutation, circularly shifted by k, over those positions. An element's values for all
    coordinates are therefore contiguous in memory and require no arithmetic.
    """

    def __init__(self, n_bands: int, seed: int):
        rng = np.random.default_rng(seed)
        self._scatter, permutation = (
            rng.permutation(np.arange(_POSITIONS, dtype=np.int32)) for _ in range(2)
        )
        n_hashes = n_bands * ROWS_PER_BAND
        self._shifts = sliding_window_view(
            np.concatenate([permutation, permutation[: n_hashes - 1]]), n_hashes
        )
        self._mixers = rng.integers(2**63, size=(n_bands, ROWS_PER_BAND)) | 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        positions = self._scatter[shingles & (_POSITIONS - 1)]
        min_hashes = self._shifts[positions[:_SHINGLES_PER_BATCH]].min(axis=0)
        for start in range(_SHINGLES_PER_BATCH, len(positions), _SHINGLES_PER_BATCH):
            batch_hashes = self._shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            min_hashes = np.minimum(min_hashes, batch_hashes.min(axis=0))
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            self.signature(shingles).reshape(self._mixers.shape) * self._mixers
        ).sum(axis=1)


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of non-empty sets with exact Jaccard similarity >= ``threshold_pct``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _compute_intersection_sizes(shingle_sets, sizes)
    # A union is at least as large as its left set, which prunes most pairs before enumeration.
    left, right = np.nonzero(
        intersections >= np.maximum(1, sizes * threshold_pct // 100)[:, None]
    )
    overlaps = intersections[left, right].astype(np.int64)
    is_similar = 100 * overlaps >= threshold_pct * (
        sizes[left] + sizes[right] - overlaps
    )
    return left[is_similar], right[is_similar]


def _hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
    length = min(SHINGLE_WORDS, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - length + 1]
    for step in range(1, length):
        shingles = shingles * _ODD_MULTIPLIER + word_hashes[step : step + len(shingles)]
    return distinct(shingles)


def _compute_intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = offsets_to_segment_ids(sizes_to_offsets(sizes))[order]
    run_starts = find_run_starts(shingles[order])
    counts = np.diff(run_starts, append=len(shingles))
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)

    # Rare shingles: increment the count for every pair of sets that shares one.
    is_rare = (counts > 1) & (counts <= _RARE_SHINGLE_THRESHOLD)
    indices = ranges(run_starts[is_rare], counts[is_rare])
    n_remaining = (
        np.repeat((run_starts + counts)[is_rare], counts[is_rare]) - indices - 1
    )
    for step in range(1, n_remaining.max(initial=0) + 1):
        indices = indices[n_remaining >= step]
        n_remaining = n_remaining[n_remaining >= step]
        np.add.at(
            intersections.ravel(),
            set_ids[indices] * len(shingle_sets) + set_ids[indices + step],
            np.int32(1),
        )

    # Frequent shingles: build a set-by-shingle incidence matrix and multiply it by its transpose.
    frequent_runs = np.flatnonzero(counts > _RARE_SHINGLE_THRESHOLD)
    for start in range(0, len(frequent_runs), _SHINGLES_PER_BATCH):
        columns = frequent_runs[start : start + _SHINGLES_PER_BATCH]
        incidence = np.zeros((len(shingle_sets), len(columns)), np.float32)
        rows = set_ids[ranges(run_starts[columns], counts[columns])]
        incidence[rows, offsets_to_segment_ids(sizes_to_offsets(counts[columns]))] = 1
        intersections += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return intersections
