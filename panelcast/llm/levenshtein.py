"""Fuzzy term matching by running each word's Levenshtein automaton over a trie of terms.

A word's automaton has one state per (characters consumed, edits used) pair; states with the same
edit count are packed into one integer bitmask. Traversing the trie feeds it the terms' characters,
and a branch is pruned once no state is active. The traversal is vectorized over many words,
advancing one trie level per array operation.
"""

from collections import Counter
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import (
    CharacterBatch,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

MAX_EDITS = 2
# The longest term whose states fit into 32 bits. `LongTermMatcher` handles longer terms.
MAX_TERM_LENGTH = 28
_WORDS_PER_BATCH = 8_192
_BRANCHES_PER_BATCH = 2**21


class LexiconTrie:
    """A trie for fuzzy matching of terms given as (text, allowed edits, is_stem) tuples.

    An edit is an insertion, deletion, substitution or adjacent transposition. The first character
    must match exactly, so 'closer' does not match 'loser'. A stem is compared with the closest
    proper prefix of a word.
    """

    def __init__(self, terms: Sequence[tuple[str, int, bool]]):
        if any(
            not 0 < len(text) <= MAX_TERM_LENGTH or edits > MAX_EDITS
            for text, edits, _ in terms
        ):
            raise ValueError(
                f"Terms have 1 to {MAX_TERM_LENGTH} letters and up to {MAX_EDITS} edits"
            )
        prefixes = {
            text[:length] for text, _, _ in terms for length in range(len(text) + 1)
        } | {""}
        # Breadth-first order keeps each node's children contiguous.
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes[1:]], np.int64)
        self._n_children = np.bincount(parents, minlength=len(nodes))
        self._first_child = sizes_to_offsets(self._n_children)[:-1] + 1
        code_points = [ord(prefix[-1]) if prefix else 0 for prefix in nodes]
        self._alphabet, self._letters = np.unique(code_points, return_inverse=True)
        self._allowed = np.array([edits for _, edits, _ in terms], np.int64)
        # Per node: the whole-word and stem terms that end there, and its subtree's max edit budget.
        self._words, self._stems = np.full((2, len(nodes)), -1)
        self._budgets = np.zeros(len(nodes), np.int64)
        for term_id, (text, edits, is_stem) in enumerate(terms):
            (self._stems if is_stem else self._words)[node_ids[text]] = term_id
            path = [node_ids[text[:length]] for length in range(len(text) + 1)]
            self._budgets[path] = np.maximum(self._budgets[path], edits)
        # A word follows at most one branch per term that shares its first character.
        max_branches = max(Counter(text[0] for text, _, _ in terms).values(), default=1)
        self._at_once = min(_WORDS_PER_BATCH, _BRANCHES_PER_BATCH // max_branches + 1)

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a (3, n_matches) array of word indices, term indices and edit distances."""
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(words), self._at_once):
            for word_ids, term_ids, edits in self._walk(
                words[start : start + self._at_once]
            ):
                results.append(np.stack([start + word_ids, term_ids, edits]))
        return np.concatenate(results, axis=1)

    def _walk(self, words: pa.Array):
        position_masks, lengths = self._places(words)
        first_level = 1 + np.arange(self._n_children[0])
        word_ids, child_indices = np.nonzero(
            position_masks[:, self._letters[first_level]] & 2
        )
        node_ids = first_level[child_indices]
        # Bit i of states[e]: the node's prefix is within e edits of the word's first i characters.
        initial_states = [2 ** (edits + 2) - 2 for edits in range(MAX_EDITS + 1)]
        states = np.repeat(
            np.array(initial_states, np.uint32)[:, None], len(word_ids), axis=1
        )
        pending_swaps = np.zeros_like(states[1:])
        while len(word_ids):
            for term_by_node, is_stem in ((self._stems, True), (self._words, False)):
                terminals = np.flatnonzero(term_by_node[node_ids] >= 0)
                term_ids = term_by_node[node_ids[terminals]]
                end_bits = 1 << lengths[word_ids[terminals]]
                accept_masks = end_bits - 1 if is_stem else end_bits
                edits = (states[:, terminals] & accept_masks == 0).sum(axis=0)
                is_match = edits <= self._allowed[term_ids]
                yield word_ids[terminals[is_match]], term_ids[is_match], edits[is_match]

            fanout = self._n_children[node_ids]
            word_ids = np.repeat(word_ids, fanout)
            node_ids = ranges(self._first_child[node_ids], fanout)
            prev_states = np.repeat(states, fanout, axis=1)
            prev_swaps = np.repeat(pending_swaps, fanout, axis=1)
            char_masks = position_masks[word_ids, self._letters[node_ids]]
            states = prev_states << 1 & char_masks
            states[1:] |= (
                prev_states[:-1] | prev_states[:-1] << 1 | prev_swaps & char_masks << 1
            )
            for edits in range(MAX_EDITS):
                states[edits + 1] |= states[edits] << 1
            pending_swaps = prev_states[:-1] << 2 & char_masks
            active = np.flatnonzero(
                states[self._budgets[node_ids], np.arange(len(node_ids))]
            )
            word_ids = word_ids[active]
            node_ids = node_ids[active]
            states = states.take(active, axis=1)
            pending_swaps = pending_swaps.take(active, axis=1)

    def _places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return 1-based position bitmasks per word and alphabet character, and the word lengths.

        Words are truncated, since traversal never goes past the longest term plus its edits.
        """
        characters = CharacterBatch(
            pc.utf8_slice_codeunits(words, 0, MAX_TERM_LENGTH + MAX_EDITS + 1)
        )
        word_ids = offsets_to_segment_ids(characters.bounds)
        char_ids = np.searchsorted(self._alphabet, characters.codes, "right") - 1
        bits = 2 << np.arange(len(word_ids)) - characters.bounds[word_ids]
        bits[self._alphabet[char_ids] != characters.codes] = 0
        position_masks = np.zeros((len(words), len(self._alphabet)), np.uint32)
        np.add.at(
            position_masks.ravel(),
            word_ids * len(self._alphabet) + char_ids,
            bits.astype(np.uint32),
        )
        return position_masks, np.diff(characters.bounds)


class LongTermMatcher:
    """Matches whole-word terms longer than ``MAX_TERM_LENGTH``, allowing ``MAX_EDITS`` edits each.

    A word that matches a term must also match the term's prefix. Candidates are therefore found
    with a trie of the prefixes, treated as stems, and only those are compared in full.
    """

    def __init__(self, terms: Sequence[str]):
        term_ids_by_prefix: dict[str, list[int]] = {}
        for term_id, text in enumerate(terms):
            term_ids_by_prefix.setdefault(
                text[: MAX_TERM_LENGTH - 2 * MAX_EDITS], []
            ).append(term_id)
        self._heads = LexiconTrie(
            [(prefix, MAX_EDITS, True) for prefix in term_ids_by_prefix]
        )
        self._spellings = terms
        self._terms = list(term_ids_by_prefix.values())

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return matches in the same format as :meth:`LexiconTrie.matches`."""
        long_word_ids = np.flatnonzero(
            pc.binary_length(words).to_numpy() > MAX_TERM_LENGTH - MAX_EDITS
        )
        candidates = [
            (
                long_word_ids[i],
                term_id,
                _bounded_edit_distance(
                    words[long_word_ids[i]].as_py(), self._spellings[term_id], MAX_EDITS
                ),
            )
            for i, prefix_id, _ in self._heads.matches(words.take(long_word_ids)).T
            for term_id in self._terms[prefix_id]
        ]
        return (
            np.array([row for row in candidates if row[2] <= MAX_EDITS], np.int64)
            .reshape(-1, 3)
            .T
        )


def _bounded_edit_distance(left: str, right: str, max_edits: int) -> int:
    """Return the edit distance, or some value above ``max_edits`` if it exceeds that limit."""
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and max_edits):
        return len(left) + len(right)
    edit_steps = [(1, 1), (1, 0), (0, 1)] + [(2, 2)] * (left[:2] == right[1::-1])
    return 1 + min(
        _bounded_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in edit_steps
    )
