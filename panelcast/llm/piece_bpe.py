"""A SentencePiece BPE tokenizer that encodes each distinct word only once.

No token spans a word and the spaces that follow it. A text can therefore be split before every run
of spaces and the parts encoded independently, producing exactly the ids that SentencePiece returns
for the whole text.
"""

import re
from array import array

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from panelcast.llm.batches import (
    sizes_to_offsets,
    distinct,
    dictionary_encode,
    ranges,
    to_utf8_buffer,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# Protobuf bytes for normalizer_spec.add_dummy_prefix = false. Appending them overrides the model.
_DISABLE_DUMMY_PREFIX = bytes([0x1A, 2, 0x18, 0])
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_BYTES = 8 * 2**20


class PieceBpe:
    """A tokenizer loaded from a serialized SentencePiece model.

    SentencePiece normally prepends a space to each text. Here the caller must include that space.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        round_trip = "".join(processor.encode(" a  b ", out_type=str)).replace(
            _SPACE_MARK, " "
        )
        crosses_word_boundary = re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search
        if round_trip != "  a  b " or any(map(crosses_word_boundary, pieces)):
            raise ValueError(
                "The model must add one space, keep all others and split at them"
            )
        self._library = SentencePieceProcessor(
            model_proto=model + _DISABLE_DUMMY_PREFIX
        )
        self.spellings = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets into them."""
        data, text_offsets = to_utf8_buffer(texts)
        is_space = data == ord(" ")
        word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        word_offsets = distinct(np.concatenate([text_offsets, word_ends])).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, [word_offsets, data])
        )
        word_ids, vocabulary = dictionary_encode(words)
        ids, token_counts = self._ids_of(vocabulary.to_numpy(zero_copy_only=False))
        indices = ranges(
            sizes_to_offsets(token_counts)[word_ids], token_counts[word_ids]
        )
        return (
            ids[indices],
            sizes_to_offsets(token_counts[word_ids])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _ids_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of distinct ``words`` and each word's token count."""
        if (
            len(self._cache) > _MAX_CACHED_WORDS
            or self._cached_bytes > _MAX_CACHED_BYTES
        ):
            self._cache, self._cached_bytes = {}, 0
        serialized_ids = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(serialized_ids) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._library.encode(words[cache_misses].tolist(), num_threads=1),
        ):
            self._cache[words[i]] = serialized_ids[i] = array("I", ids).tobytes()
            self._cached_bytes += len(serialized_ids[i])
        token_counts = (
            np.fromiter(map(len, serialized_ids), np.int64, len(serialized_ids)) // 4
        )
        return np.frombuffer(b"".join(serialized_ids), np.uint32), token_counts
