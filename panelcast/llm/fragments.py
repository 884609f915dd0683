"""Partial alignment of two tokenizations over a byte range of a text, modeled as a monoid.

A *cut* is a token boundary shared by both tokenizers, and a *group* is the tokens between two cuts.
A range contains the tokens that end in it. Tokens before its first cut may belong to a group that
started earlier, and tokens after its last cut to one that ends later; all other groups are closed.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_EMPTY_INT_ARRAY = np.empty(0, np.int32)


class Tokens(NamedTuple):
    """Consecutive token ids from both tokenizers."""

    a: np.ndarray = _EMPTY_INT_ARRAY
    b: np.ndarray = _EMPTY_INT_ARRAY


class Groups(NamedTuple):
    """Consecutive groups, stored as each tokenizer's token ids and per-group token counts."""

    a: np.ndarray = _EMPTY_INT_ARRAY
    b: np.ndarray = _EMPTY_INT_ARRAY
    a_sizes: np.ndarray = _EMPTY_INT_ARRAY
    b_sizes: np.ndarray = _EMPTY_INT_ARRAY

    @classmethod
    def single(cls, tokens: Tokens) -> Self:
        """Build a single group containing all ``tokens``."""
        return cls(*tokens, *(np.array([len(ids)], np.int32) for ids in tokens))


@dataclass(frozen=True)
class Fragment:
    """A partial alignment: an open ``prefix``, ``closed`` groups and an open ``suffix``.

    The empty fragment is the identity. A range without a cut stores all its tokens in the prefix.
    ``is_exact`` is true if both tokenizations decode to the range's text.
    """

    prefix: Tokens = Tokens()
    closed: Groups = Groups()
    suffix: Tokens = Tokens()
    has_cut: bool = False
    is_exact: bool = True

    @classmethod
    def of(cls, tokens: Tokens, a_ends: np.ndarray, b_ends: np.ndarray) -> Self:
        """Build a fragment from ``tokens`` and their end offsets, given in ascending order."""
        if not len(a_ends) or not len(b_ends):
            return cls(tokens)
        b_count_by_offset = np.zeros(max(a_ends[-1], b_ends[-1]) + 1, np.int32)
        b_count_by_offset[b_ends] = np.arange(1, len(b_ends) + 1)
        matched_b_counts = b_count_by_offset[a_ends]
        a_cuts = np.flatnonzero(matched_b_counts) + 1
        if not len(a_cuts):
            return cls(tokens)
        b_cuts, (a, b) = matched_b_counts[a_cuts - 1], tokens
        closed_ids = (a[a_cuts[0] : a_cuts[-1]], b[b_cuts[0] : b_cuts[-1]])
        return cls(
            Tokens(a[: a_cuts[0]], b[: b_cuts[0]]),
            Groups(*closed_ids, a_cuts[1:] - a_cuts[:-1], b_cuts[1:] - b_cuts[:-1]),
            Tokens(a[a_cuts[-1] :], b[b_cuts[-1] :]),
            has_cut=True,
        )

    def __add__(self, later: Self) -> Self:
        """Merge this fragment with the adjacent ``later`` one. The operation is associative."""
        if not (self.is_exact and later.is_exact):
            return Fragment(is_exact=False)
        if not self.has_cut:
            prefix = _concat_parts(self.prefix, later.prefix)
            return Fragment(prefix, later.closed, later.suffix, later.has_cut)
        boundary_tokens = _concat_parts(self.suffix, later.prefix)
        if not later.has_cut:
            return Fragment(self.prefix, self.closed, boundary_tokens, has_cut=True)
        closed = _concat_parts(
            self.closed, Groups.single(boundary_tokens), later.closed
        )
        return Fragment(self.prefix, closed, later.suffix, has_cut=True)

    def groups(self) -> Groups:
        """Return a complete text's groups, treating the prefix as closed; empty if not exact."""
        return (
            _concat_parts(Groups.single(self.prefix), self.closed)
            if self.has_cut
            else Groups()
        )


def _concat_parts(*parts: Tokens | Groups) -> Tokens | Groups:
    return parts[0]._make(map(np.concatenate, zip(*parts)))
