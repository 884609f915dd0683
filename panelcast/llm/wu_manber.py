"""Wu-Manber multi-pattern search over byte strings (Wu and Manber, 1994).

A window as long as the shortest pattern slides over the text. A shift table maps the window's last
block of bytes to the distance it can advance without missing a match. Patterns are only checked
where the shift is 0, and only those in that block's bucket whose prefix matches the window's.
Regardless of bucket size, one hash lookup per distinct pattern length finds the candidates to
verify. The text is split into lanes that advance in lockstep, so each step is one vectorized
operation.
"""

from collections.abc import Iterator

import numpy as np
import xxhash

from panelcast.llm.batches import ranges

# Patterns are grouped into length classes so that one short pattern can't slow down all the others.
_LENGTH_CLASS_BOUNDS = (4, 8, 16, 32)
_MAX_WINDOW_BYTES = 64
_LANE_BYTES = 512
_CANDIDATES_PER_BATCH = 8_192
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Multi-pattern matcher whose patterns are slices of ``source`` from ``starts`` to ``ends``."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = memoryview(source)
        self._starts = starts
        self._ends = ends
        blocks = _sliding_uint64(source)
        length_classes = np.digitize(ends - starts, _LENGTH_CLASS_BOUNDS)
        class_masks = (
            length_classes == class_id for class_id in np.unique(length_classes)
        )
        self._tables = [
            _PatternTables(blocks, starts[mask], (ends - starts)[mask])
            for mask in class_masks
        ]
        digests = _digests(self._source, starts, ends)
        self._by_digest = np.argsort(digests)
        self._digests = digests[self._by_digest]

    def search(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and pattern indices of all matches, including overlapping ones."""
        matches = (
            (position, pattern_id)
            for position, pattern_id in self.suspects(text)
            if text.startswith(
                self._source[self._starts[pattern_id] : self._ends[pattern_id]],
                position,
            )
        )
        positions, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        return positions, pattern_ids

    def suspects(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield (position, pattern index) for hash matches that still need a byte comparison."""
        blocks = _sliding_uint64(text)
        for tables in self._tables:
            for positions, lengths in tables.candidates(blocks):
                digests = _digests(memoryview(text), positions, positions + lengths)
                query_idx, match_idx = _find_matching_indices(self._digests, digests)
                yield from zip(
                    positions[query_idx].tolist(), self._by_digest[match_idx].tolist()
                )


class _PatternTables:
    """The shift table for one length class, and the distinct pattern lengths in each bucket."""

    def __init__(self, blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        window_size = min(int(lengths.min()), _MAX_WINDOW_BYTES)
        block_size = min(8, (window_size + 1) // 2)
        self._mask = np.uint64(2 ** (8 * block_size) - 1)
        self._last_block = window_size - block_size
        self._bits = min(26, max(16, (64 * len(starts)).bit_length()))
        self._shifts = np.full(2**self._bits, self._last_block + 1, np.uint8)
        # Later blocks overwrite earlier ones, which leaves the smallest shift.
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(blocks[starts + offset])] = (
                self._last_block - offset
            )
        keys = self._key(blocks, starts)
        entries = np.stack([keys, lengths])[:, np.lexsort((lengths, keys))]
        self._keys, self._lengths = entries[
            :, np.diff(entries, prepend=-1).any(axis=0)
        ].copy()

    def candidates(self, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of zero-shift positions, each paired with every length in its bucket."""
        end = len(blocks) - self._last_block
        positions = np.arange(0, end, _LANE_BYTES)
        lane_ends = np.minimum(positions + _LANE_BYTES, end)
        hits = [positions[:0]]
        while len(positions):
            shifts = self._shifts[self._hash(blocks[positions + self._last_block])]
            hits.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        hits = np.concatenate(hits)
        for positions in np.split(
            hits, range(_CANDIDATES_PER_BATCH, len(hits), _CANDIDATES_PER_BATCH)
        ):
            query_idx, match_idx = _find_matching_indices(
                self._keys, self._key(blocks, positions)
            )
            in_bounds = positions[query_idx] + self._lengths[match_idx] <= len(blocks)
            yield positions[query_idx[in_bounds]], self._lengths[match_idx[in_bounds]]

    def _key(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (its bucket) and prefix hash into one lookup key."""
        suffixes = blocks[starts + self._last_block]
        prefixes = blocks[starts]
        return self._hash(suffixes) << self._bits | self._hash(prefixes)

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self._mask) * _ODD_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )


def _find_matching_indices(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_keys`` of every pair of equal values."""
    starts, ends = (
        np.searchsorted(sorted_keys, queries, side) for side in ("left", "right")
    )
    return np.repeat(np.arange(len(queries)), ends - starts), ranges(
        starts, ends - starts
    )


def _digests(data: memoryview, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (data[start:end] for start, end in zip(starts.data, ends.data))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts))


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
