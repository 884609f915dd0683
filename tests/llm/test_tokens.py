"""Tests for pre-tokenization, BPE encoding and token counts."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.byte_bpe import ByteLevelBpe, load_tokenizer
from panelcast.llm.token_counts import MAX_BROADCAST_BYTES, count_tokens
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    documents,
    library_ids,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    get_vocabulary_path,
)

EDGE_CASE_FRAGMENTS = [
    *" '\n\ta1!é½\u00a0\u2003\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "'S",
    "re",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|end"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@cache
def tokenizer() -> ByteLevelBpe:
    return ByteLevelBpe(Path(get_vocabulary_path()).read_text("utf-8"))


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(texts):
    token_ids, offsets = tokenizer().encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == list(map(library_ids, texts))


@pytest.mark.parametrize("common_bytes", [0, 400, MAX_BROADCAST_BYTES])
def test_counts_do_not_depend_on_which_pre_tokens_are_broadcast(spark, common_bytes):
    rows = [
        (n, f"It's the {generate_text(n % 7, n)}  of the\n\n<|endoftext|> 2024")
        for n in range(30)
    ]
    rows += [*make_edge_case_rows(), *((None, text) for text in HASH_COLLISION_TEXTS)]
    counts_df = count_tokens(documents(spark, rows), common_bytes=common_bytes)
    expected = sort_rows(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    )
    assert listed(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_load_tokenizer_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(spark, get_vocabulary_path("word_bpe_49k.json"))
