"""Tests for Wu-Manber search and benchmark decontamination."""

import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelcast.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from panelcast.llm.wu_manber import WuManber
from panelcast.operators.relational import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (1, generate_text(1, 40)),
    (2, generate_text(2, 13)),
    (10, f"{generate_text(1, 15)} and a tail of its own"),
    (11, "Why, THOUGH?"),
    (12, "x"),
    (13, "la " * 20),
    (14, None),
    (15, "?!"),
    (None, generate_text(3, 14)),
]
COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@example(1, [(0, 1), (0, 2)])
@given(
    st.integers(),
    st.lists(st.tuples(st.integers(0, 1_400), st.integers(1, 90)), max_size=12),
)
def test_search_finds_all_pattern_occurrences(seed, spans):
    text = bytes(random.Random(seed).choices(b"aaab", k=500)) * 3
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        (offset, pattern_id)
        for offset in range(len(text))
        for pattern_id, (start, length) in enumerate(spans)
        if text.startswith(text[start : start + length], offset)
    ]
    assert (
        sorted(zip(*WuManber(text, starts, starts + lengths).search(text))) == expected
    )


def test_shared_prefix_yields_no_false_positive_candidates():
    prefix = generate_text(1, 12)
    patterns = [f"{prefix} {generate_text(n, 4)}.".encode() for n in range(10_000)]
    ends = np.cumsum(list(map(len, patterns)))
    matcher = WuManber(b"".join(patterns), np.append(0, ends[:-1]), ends)
    text = " ".join(
        f"{prefix} {generate_text(n, 4)}." for n in range(9_990, 10_300)
    ).encode()
    expected = [(text.index(patterns[n]), n) for n in range(9_990, 10_000)]
    assert (
        sorted(matcher.suspects(text)) == sorted(zip(*matcher.search(text))) == expected
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_contamination_matches_brute_force(spark, block_bytes):
    words = generate_text(2, 13).split()
    texts = [
        *(f"{generate_text(50 + n, n)} {generate_text(1, n)}" for n in range(41)),
        *(f"{'--'.join(words).title()}!{generate_text(5, n)}" for n in (247, 248)),
        *(
            " ".join(words[:6]),
            " ".join(words[6:]),
            f"re{generate_text(2, 13)}",
            f"{generate_text(2, 13)}s",
        ),
        *(
            "why_though why  though",
            "x",
            "xx",
            "la " * 12,
            "La. " * 30,
            generate_text(3, 14),
        ),
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, generate_text(1, 20)),
        (30, texts[30]),
    ]
    docs = documents(spark, rows)
    actual = find_contamination(
        docs, benchmark(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert listed(actual, *COLUMNS) == sort_rows(
        brute_force.contamination(rows, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_only_contaminated_rows_are_dropped(spark, items):
    rows = [
        (1, generate_text(1, 20)),
        (1, generate_text(9, 20)),
        (None, generate_text(2, 20)),
        *make_edge_case_rows(),
    ]
    clean_rows = [
        row
        for row, result in zip(rows, brute_force.contamination(rows, items))
        if not result[-1]
    ]
    docs = documents(spark, rows)
    actual = drop_contaminated(docs, benchmark(spark, items))
    assert actual.columns == docs.columns
    assert listed(actual, "doc_id", "text") == sort_rows(clean_rows)
