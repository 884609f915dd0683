"""Executor-side toxicity matching: find lexicon hits in texts and weight them by context."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import (
    CharacterClassifier,
    CharacterBatch,
    collect_by_segment,
    dictionary_encode,
    offsets_to_segment_ids,
)
from panelcast.llm.levenshtein import MAX_TERM_LENGTH, LexiconTrie, LongTermMatcher

# A hit's weight is its term's weight multiplied by this factor once per edit.
EDIT_DECAY = 0.7
# Number of words on each side of a hit to search for cues and for quotation marks.
CUE_WINDOW, QUOTE_WINDOW = 4, 25
# Weight multipliers for hits that are quoted, near a reporting cue, or directed at someone.
QUOTED, REPORTED, AIMED = 0.25, 0.4, 1.5

# Cue words indicating that an insult is being reported, or is directed at the reader.
REPORTING_CUES = (
    """called calling calls insult means quote quoted said says slur term word words
    wrote""".split()
)
ADDRESSING_CUES = "u you your yourself yourselves".split()

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
_INTRAWORD_SYMBOLS = "@$!*"
_QUOTATION_MARKS = '"“”„«»'
_OTHER, _LETTER, _SIGN, _QUOTE = range(4)

# Each matched word has the weight of its best match, and the sum (total) and maximum (peak) of its
# context multipliers.
HITS_SCHEMA = """n_words bigint, hits array<struct<word string, weight double, is_exact boolean,
    n_uses bigint, n_mentioned bigint, total double, peak double>>"""


class Term(NamedTuple):
    """A lexicon entry whose ``weight`` is the confidence, from 0 to 1, that it is abusive."""

    spelling: str
    weight: float
    is_stem: bool = False

    @property
    def allowed_edits(self) -> int:
        """Maximum edit distance. Longer terms tolerate more edits before matching other words."""
        return (len(self.spelling) >= 5) + (len(self.spelling) >= 9)


class EncodedWords:
    """The lowercased words of a batch of texts, as flat indices (``numbers``) into ``vocabulary``."""

    def __init__(self, texts: pa.Array, classifier: CharacterClassifier):
        characters = CharacterBatch(pc.utf8_lower(texts))
        char_classes = classifier(characters.codes)
        is_doc_boundary = np.zeros(len(char_classes) + 1, bool)
        is_doc_boundary[characters.bounds] = True
        in_word = np.pad(char_classes == _LETTER, 1)
        between_letters = (
            in_word[:-2] & in_word[2:] & ~is_doc_boundary[:-1] & ~is_doc_boundary[1:]
        )
        in_word[1:-1] |= (char_classes == _SIGN) & between_letters
        starts = np.flatnonzero(in_word[1:] & (is_doc_boundary | ~in_word[:-1]))
        ends = np.flatnonzero(in_word[:-1] & (is_doc_boundary | ~in_word[1:]))
        split_offsets = np.append(np.column_stack([starts, ends]), len(char_classes))
        raw_word_ids, distinct_words = dictionary_encode(
            characters.cut(split_offsets).take(2 * np.arange(len(starts)))
        )
        for symbol, letter in _LEETSPEAK_MAP.items():
            distinct_words = pc.replace_substring(distinct_words, symbol, letter)
        normalized_ids, self.vocabulary = dictionary_encode(distinct_words)
        self.numbers = normalized_ids[raw_word_ids]
        self.bounds = np.searchsorted(starts, characters.bounds)
        self.owners = offsets_to_segment_ids(self.bounds)

        # A quoted span runs from a quote directly before a word to the next quote in the same text.
        quote_positions = np.flatnonzero(char_classes == _QUOTE)
        quote_docs = np.searchsorted(characters.bounds, quote_positions, "right")
        is_opening = (
            in_word[quote_positions + 2]
            & (is_doc_boundary[quote_positions] | ~in_word[quote_positions])
            & ~is_doc_boundary[quote_positions + 1]
        )
        opening_indices = np.flatnonzero(
            is_opening[:-1] & ~is_opening[1:] & (quote_docs[:-1] == quote_docs[1:])
        )
        self._quotations = [
            np.searchsorted(starts, quote_positions[opening_indices + offset])
            for offset in (0, 1)
        ]

    def is_quoted(self, positions: np.ndarray) -> np.ndarray:
        """Check whether each word at ``positions`` is enclosed by quotes within ``QUOTE_WINDOW``."""
        starts, ends = (np.append(0, offsets) for offsets in self._quotations)
        span_indices = np.searchsorted(starts, positions, "right") - 1
        max_distance = np.maximum(
            positions - starts[span_indices], ends[span_indices] - positions - 1
        )
        return (positions < ends[span_indices]) & (max_distance <= QUOTE_WINDOW)

    def is_near(self, positions: np.ndarray, cues: Sequence[str]) -> np.ndarray:
        """Check whether each word at ``positions`` has one of ``cues`` within ``CUE_WINDOW``."""
        is_cue = pc.is_in(self.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[self.numbers])
        doc_indices = self.owners[positions]
        starts = np.maximum(positions - CUE_WINDOW, self.bounds[doc_indices])
        ends = np.minimum(positions + CUE_WINDOW + 1, self.bounds[doc_indices + 1])
        return np.searchsorted(cue_positions, starts) < np.searchsorted(
            cue_positions, ends
        )


class Lexicon:
    """Fuzzy matcher for abusive ``terms``, with an ``allowlist`` of similar but harmless words."""

    def __init__(self, terms: Sequence[Term] = (), allowlist: Sequence[str] = ()):
        terms = [Term(*term) for term in terms]
        long_terms = [
            term
            for term in terms
            if len(term.spelling) > MAX_TERM_LENGTH and not term.is_stem
        ]
        short_terms = [
            term
            for term in terms
            if len(term.spelling) <= MAX_TERM_LENGTH or term.is_stem
        ]
        self._trie = LexiconTrie(
            [(term.spelling, term.allowed_edits, term.is_stem) for term in short_terms]
        )
        self._long = LongTermMatcher([term.spelling for term in long_terms])
        self._n_short = len(short_terms)
        self._weights = np.array([term.weight for term in short_terms + long_terms])
        self._harmless = frozenset(allowlist)
        self._classes = CharacterClassifier(_classify_character)

    def words(self, texts: pa.Array) -> EncodedWords:
        """Tokenize ``texts`` into the normalized words used for matching."""
        return EncodedWords(texts, self._classes)

    def weigh(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best match weight (0 if unmatched) and whether it matches exactly."""
        long_matches = self._long.matches(vocabulary) + [[0], [self._n_short], [0]]
        word_ids, term_ids, edit_distances = np.hstack(
            [self._trie.matches(vocabulary), long_matches]
        )
        weights = np.zeros(len(vocabulary))
        is_exact = np.zeros(len(vocabulary), bool)
        np.maximum.at(
            weights, word_ids, self._weights[term_ids] * EDIT_DECAY**edit_distances
        )
        matched_ids = np.flatnonzero(weights)
        weights[matched_ids] *= [
            word not in self._harmless
            for word in vocabulary.take(matched_ids).to_pylist()
        ]
        is_exact[word_ids[edit_distances == 0]] = True
        return weights, is_exact

    def hits(self, texts: pa.Array) -> list:
        """Match ``texts`` against the lexicon and return the ``HITS_SCHEMA`` columns."""
        words = self.words(texts)
        weights, is_exact = self.weigh(words.vocabulary)
        positions = np.flatnonzero((weights > 0)[words.numbers])
        doc_indices = words.owners[positions]
        word_ids = words.numbers[positions]
        is_quoted = words.is_quoted(positions)
        is_reported = words.is_near(positions, REPORTING_CUES)
        is_directed = words.is_near(positions, ADDRESSING_CUES) & ~is_quoted
        is_reported &= ~is_directed
        multipliers = QUOTED**is_quoted * REPORTED**is_reported * AIMED**is_directed

        doc_word_keys, key_indices, counts = np.unique(
            doc_indices << 32 | word_ids, return_inverse=True, return_counts=True
        )
        matched_ids = doc_word_keys & 0xFFFFFFFF
        multiplier_sums = np.zeros(len(doc_word_keys))
        max_multipliers = np.zeros(len(doc_word_keys))
        np.add.at(multiplier_sums, key_indices, multipliers)
        np.maximum.at(max_multipliers, key_indices, multipliers)
        fields = {
            "word": words.vocabulary.take(matched_ids),
            "weight": weights[matched_ids],
            "is_exact": is_exact[matched_ids],
            "n_uses": counts,
            "n_mentioned": np.bincount(
                key_indices[is_quoted | is_reported], minlength=len(doc_word_keys)
            ),
            "total": multiplier_sums,
            "peak": max_multipliers,
        }
        hits = pa.record_batch(fields).to_struct_array()
        return [
            np.diff(words.bounds),
            collect_by_segment(doc_word_keys >> 32, hits, len(texts)),
        ]


def _classify_character(character: str) -> int:
    if character.isalnum():
        return _LETTER
    if character in _INTRAWORD_SYMBOLS:
        return _SIGN
    return _QUOTE if character in _QUOTATION_MARKS else _OTHER
