"""Run-length encoding of term table columns, and chi-square sums over the encoded columns.

Most terms are rare, so a column mostly repeats a few small counts. Clustering terms with equal
values lets two columns be compared once per run instead of once per term.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from panelcast.llm.batches import distinct, find_run_starts


class RunLengthColumn(NamedTuple):
    """A run-length encoded column. Run i has value ``values[i]`` and exclusive end ``ends[i]``."""

    ends: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, length: int, positions: np.ndarray, values: np.ndarray, fill_value: int
    ) -> Self:
        """Encode a sparse column with ``values`` at ``positions`` and ``fill_value`` elsewhere."""
        column = np.full(length, fill_value, np.int64)
        column[positions] = values
        starts = find_run_starts(column)
        return cls(np.append(starts, length)[1:], column[starts])


def compute_clustered_positions(
    n_terms: int, columns: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each term's position after sorting terms by their values in all sparse ``columns``.

    Each column is a (term indices, values) pair. This radix sort visits only stored entries: each
    column, from sparsest to densest, moves its terms to the end in order of value.
    """
    keys, next_key = np.zeros(n_terms, np.int64), 1
    for terms, values in sorted(columns, key=lambda column: len(column[0])):
        keys[terms[np.lexsort((keys[terms], values))]] = next_key + np.arange(
            len(terms)
        )
        next_key += len(terms)
    return np.argsort(np.argsort(keys))


def chi_square_sums(
    column: RunLengthColumn, others: Sequence[RunLengthColumn]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``(p - q)**2 // q`` against each of ``others``, with ``column`` as p and then as q.

    The other columns are concatenated and ``column`` is tiled to match. Both sides are constant
    between consecutive run boundaries, so each segment is evaluated once and weighted by length.
    """
    if not len(column.ends):
        return np.zeros(len(others), np.int64), np.zeros(len(others), np.int64)
    n_terms = int(column.ends[-1])
    offsets = n_terms * np.arange(len(others))
    other_ends = np.concatenate(
        [other.ends + offset for other, offset in zip(others, offsets)]
    )
    ends = distinct(
        np.concatenate([other_ends, (offsets[:, None] + column.ends).ravel()])
    )
    p = column.values[np.searchsorted(column.ends, (ends - 1) % n_terms + 1)]
    q = np.concatenate([other.values for other in others])[
        np.searchsorted(other_ends, ends)
    ]
    squared_diffs = (p - q) ** 2
    lengths = np.diff(ends, prepend=0)
    column_starts = np.searchsorted(ends, offsets, "right")
    return tuple(
        np.add.reduceat(squared_diffs // divisor * lengths, column_starts)
        for divisor in (q, p)
    )
