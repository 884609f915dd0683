"""A two-stage byte-level BPE tokenizer: pre-tokenization, then BPE merges within each pre-token.

Merges never cross pre-token boundaries, and most pre-tokens in a corpus are repeats. Texts are
therefore split with vectorized operations, and the ``tokenizers`` library encodes each distinct
pre-token once. The token ids exactly match the library's output without adding special tokens.
"""

import json
import os
import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from panelcast.llm.batches import (
    CharacterClassifier,
    CharacterBatch,
    WorkerSingleton,
    sizes_to_offsets,
    dictionary_encode,
    ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Contraction suffixes that form a single pre-token with their leading apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_CHARACTERS = 8 * 2**20


class ByteLevelBpe:
    """A byte-level BPE tokenizer built from a ``tokenizers`` JSON definition."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._merge = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or r"\A(?!)"
        )
        self._classes = CharacterClassifier(
            partial(_classify_character, tokenizer.pre_tokenizer)
        )
        # The vocabulary maps unprintable bytes to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._spelling = list(range(256))
        for rank, byte in enumerate(unprintable):
            self._spelling[byte] = 256 + rank
        self._cache: dict[str, bytes] = {}
        self._cached_characters = 0

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of ``texts`` and each text's offsets into them.

        A pre-token is an added token, a contraction, a run of whitespace, or a run of letters,
        numbers or other characters with an optional leading space.
        """
        characters = CharacterBatch(texts)
        codes = characters.codes
        classes = self._classes(characters.codes)
        added_spans = [
            match.span()
            for start, end in zip(characters.bounds, characters.bounds[1:])
            for match in self._added_pattern.finditer(characters.joined, start, end)
        ]
        hard_boundaries = np.union1d(characters.bounds, np.array(added_spans, np.int64))
        is_start = np.zeros(len(codes) + 1, bool)
        is_start[hard_boundaries] = True

        # Split off the last character of a whitespace run. If it is a space, it joins what follows.
        is_whitespace = classes == _WHITE
        is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_start[1:-1]
        is_prefix_space = is_last_whitespace & (codes[:-1] == ord(" "))
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~is_prefix_space
        is_start[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
        for pos, limit in zip(
            apostrophes,
            hard_boundaries[np.searchsorted(hard_boundaries, apostrophes, "right")],
        ):
            if contraction := _CONTRACTION.match(characters.joined, pos, limit):
                is_start[pos + 1], is_start[contraction.end()] = False, True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        split_offsets = np.flatnonzero(is_start)
        return characters.cut(split_offsets), np.searchsorted(
            split_offsets, characters.bounds
        )

    def spellings(self, vocabulary: dict[str, int]) -> list[bytes]:
        """Return the raw bytes of each token in ``vocabulary``, indexed by token id."""
        char_to_byte = {
            character: byte for byte, character in enumerate(self._spelling)
        }
        decoded = {
            token_id: token.translate(char_to_byte)
            for token, token_id in vocabulary.items()
        }
        return [
            decoded.get(token_id, "").encode("latin-1")
            for token_id in range(max(decoded) + 1)
        ]

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens in a single pre-token."""
        return 1 if pre_token in self._added else len(self._pieces(pre_token))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens, offsets = self.pre_tokens(texts)
        indices, distinct_pre_tokens = dictionary_encode(pre_tokens)
        _, sizes = self._ids_of(distinct_pre_tokens)
        return np.diff(sizes_to_offsets(sizes[indices])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and each text's offsets into them."""
        pre_tokens, offsets = self.pre_tokens(texts)
        indices, distinct_pre_tokens = dictionary_encode(pre_tokens)
        ids, sizes = self._ids_of(distinct_pre_tokens)
        positions = ranges(sizes_to_offsets(sizes)[indices], sizes[indices])
        return ids[positions], sizes_to_offsets(sizes[indices])[offsets]

    def _ids_of(self, distinct_pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each distinct pre-token."""
        if (
            len(self._cache) > _MAX_CACHED_PRE_TOKENS
            or self._cached_characters > _MAX_CACHED_CHARACTERS
        ):
            self._cache, self._cached_characters = {}, 0
        get_cached = self._cache.get
        pre_tokens = distinct_pre_tokens.to_numpy(zero_copy_only=False)
        packed = [
            get_cached(pre_token) or self._remember(pre_token)
            for pre_token in pre_tokens
        ]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return np.frombuffer(b"".join(packed), np.uint32), sizes

    def _remember(self, pre_token: str) -> bytes:
        added_id = self._added.get(pre_token)
        ids = (
            [token.id for token in self._pieces(pre_token)]
            if added_id is None
            else [added_id]
        )
        self._cache[pre_token] = packed = array("I", ids).tobytes()
        self._cached_characters += len(pre_token)
        return packed

    def _pieces(self, pre_token: str) -> list:
        return self._merge(
            pre_token.encode().decode("latin-1").translate(self._spelling)
        )


def load_tokenizer(
    spark: SparkSession, path: str | None = None
) -> WorkerSingleton[ByteLevelBpe]:
    """Broadcast the tokenizer at ``path``, so workers do not need access to the file.

    Defaults to ``DEFAULT_VOCABULARY`` in the TOKENIZER_DIR directory.
    """
    return WorkerSingleton(spark, ByteLevelBpe, read_tokenizer_definition(path))


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path``, falling back to ``default_name`` in the TOKENIZER_DIR directory."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition and validate that :class:`ByteLevelBpe` supports it."""
    tokenizer_path = resolve_tokenizer_path(path, DEFAULT_VOCABULARY)
    definition = tokenizer_path.read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return definition


def _classify_character(cutter: PreTokenizer, character: str) -> int:
    """Classify a character with the pre-tokenizer, whose Unicode tables may differ from Python's."""
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(cutter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE
