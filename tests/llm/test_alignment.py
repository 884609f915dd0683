"""Test alignment groups and links against unchunked output from both reference tokenizers."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm.alignment import Aligner, align_tokens
from panelcast.llm.byte_bpe import read_tokenizer_definition
from panelcast.llm.fragments import Fragment, Groups
from panelcast.llm.piece_bpe import DEFAULT_MODEL
from panelcast.llm.queries import token_alignment
from panelcast.llm.token_links import (
    count_links,
    link_table,
    pack_links,
    score_links,
    unpack_links,
)
from tests.llm.support import (
    documents,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    get_vocabulary_path,
)

TEXT_FRAGMENTS = [
    *(
        "the",
        "Tion",
        "'s",
        "'ll",
        "2024",
        "é",
        "漢字",
        "😀",
        ".",
        "...",
        "-" * 9,
        "\0",
        "\ufeff",
    ),
    *(
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\t",
        "\r\n",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u180e",
    ),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "�", "e\u0301", "ﬁ"),
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(get_vocabulary_path())
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=get_vocabulary_path(DEFAULT_MODEL)
    )


@cache
def aligner() -> Aligner:
    return Aligner(
        read_tokenizer_definition(),
        Path(get_vocabulary_path(DEFAULT_MODEL)).read_bytes(),
    )


def get_aligned_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    byte_tokenizer, piece_tokenizer = libraries()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = piece_tokenizer.encode(text or "")
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in zip(
            map(piece_tokenizer.id_to_piece, b_ids), map(piece_tokenizer.is_byte, b_ids)
        )
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, piece_bytes)
    )
    a_ids = a_encoding.ids
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[i] : a_ends[j]], b_ids[b_ends[i] : b_ends[j]])
        for i, j in pairwise(boundaries)
    ]


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def compute_expected_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return per-row counts, groups and scores, and ``(a, b, n_docs, is_best)`` per token pair."""
    doc_groups = [get_aligned_groups(text) for _, text in rows]
    doc_links = []
    max_doc_freq = Counter()
    for groups in doc_groups:
        doc_links.append(Counter())
        for a, b in groups:
            a_counts, b_counts = Counter(a), Counter(b)
            doc_links[-1].update(
                {(i, j): a_counts[i] * b_counts[j] for i in a_counts for j in b_counts}
            )
    n_docs = Counter(pair for links in doc_links for pair in links)
    for (a, _), count in n_docs.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    scored_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in range(2)),
            len(groups),
            links.total(),
            written(groups),
            sum(
                n for pair, n in links.items() if n_docs[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * n_docs[pair] for pair, n in links.items()),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]
    return scored_rows, [
        (*pair, count, count == max_doc_freq[pair[0]]) for pair, count in n_docs.items()
    ]


@cache
def awkward_rows() -> list[tuple]:
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n * 3))) for n in range(60)]
    rows += [
        (70, generate_text(1, 90) + "▁" + generate_text(2, 90)),
        (71, " " * 300),
        (72, "漢" * 700),
    ]
    return rows + [
        (80 + n, f"x {'ab'[:n]}{char * 3_000} y") for n in range(3) for char in "=a."
    ]


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in", "common_pairs"),
    [(2**15, 16, 10**6), (37, 3, 40), (200, 2, 0)],
)
def test_scores_match_brute_force_for_any_chunk_size(
    spark, chunk_bytes, fan_in, common_pairs
):
    aligned = align_tokens(
        documents(spark, awkward_rows()), None, None, chunk_bytes, fan_in
    )
    actual = score_links(aligned, common_pairs)
    assert listed(actual, *actual.columns) == sort_rows(
        compute_expected_alignment(awkward_rows())[0]
    )


def test_link_table_counts_documents_and_keeps_ties(spark):
    actual = link_table(align_tokens(documents(spark, awkward_rows())))
    assert listed(actual, "a", "b", "n_docs", "is_best") == sort_rows(
        compute_expected_alignment(awkward_rows())[1]
    )


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 5), min_size=1, max_size=40)] * 2),
        max_size=5,
    )
)
def test_link_counts_round_trip_for_any_group_size(groups):
    groups.append(([70_000, 1] * 50_000, [2] * 100_000))
    sides = list(zip(*groups))
    sizes = [np.array(list(map(len, side)), np.int32) for side in sides]
    link_counts = count_links(Groups(*map(np.concatenate, sides), *sizes))
    pairs, counts, _ = unpack_links(
        pa.array([pack_links(*link_counts, zstandard.ZstdCompressor())])
    )
    expected = Counter(i << 32 | j for a, b in groups[:-1] for i in a for j in b)
    expected.update({i << 32 | 2: 50_000 * 100_000 for i in (70_000, 1)})
    assert list(zip(pairs, counts)) == sorted(expected.items())


def test_report_matches_brute_force_on_edge_cases(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = token_alignment(spark, str(tmp_path))
    expected = [
        (
            *counts,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *counts, groups, n_best, count_sum in compute_expected_alignment(
            make_edge_case_rows()
        )[0]
    ]
    assert listed(actual, *actual.columns) == sort_rows(expected)


@settings(deadline=None, max_examples=300)
@given(TEXTS.filter(len), st.lists(st.integers(0, 60), min_size=2, max_size=2))
def test_fragment_merge_is_associative_and_matches_full_alignment(text, split_points):
    spans = list(pairwise([0, *sorted(split_points), 10**6]))
    x, y, z = aligner().fragments(pa.array([f" {text}"] * 3), spans)
    merged = [(x + y) + z, x + (y + z), Fragment() + x + (y + Fragment() + z)]
    assert aligner().describe(merged)[4] == [written(get_aligned_groups(text))] * 3
