"""Tests for trigram queries and secret scanning. All credentials are dummy values."""

import hashlib
import random
import re
from itertools import groupby, takewhile
from string import ascii_letters, ascii_uppercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.corpus import select_texts
from panelcast.llm.queries import secret_report
from panelcast.llm.secret_scan import (
    REDACTION_MARKER,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from panelcast.llm.trigrams import (
    BooleanQuery,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    listed,
    make_edge_case_rows,
    sort_rows,
    has_python_operator,
)

TEXT_FRAGMENTS = [
    *(
        "PassWord",
        "api_key",
        "token",
        '"',
        " = ",
        ":",
        "=",
        " ",
        "\n",
        "é😀",
        "\ufeff",
        "ſecret",
    ),
    *("short", "0123456789abcdef", "AKIA", "EXAMPLE0EXAMPLE0"),
    *("ghp_" + "x" * 36, "xoxb-000-000-test"),
    *(
        "Bearer " + "t" * 20,
        "https://me:made-up@host",
        "sk_live_" + "0" * 16,
        "AIza" + "z" * 35,
    ),
    "eyJmadeupone.eyJmadeuptwo.madeupthree",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
]
PATTERNS = [
    "ab?cd(e|fg)+hi",
    "(abc|x)def",
    "a[bc]{2}de[^f]ghi",
    r"(?:abc)*xyz\b",
    "(abc|)é1234",
]


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (3 * n - 200, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 14)))
        for n in range(400)
    ]
    repeated_secrets = "é token=0123456789abcdef\n" * 3_000
    overlapping_matches = "token=token: abcdefghijklmnop"
    rows += [
        (None, "x SECRET: abcdefghijkl"),
        (7_000, repeated_secrets),
        (7_001, overlapping_matches),
    ]
    return rows + make_edge_case_rows(5_000)


def matches_query(query, text: str) -> bool:
    if isinstance(query, BooleanQuery):
        return {"&": all, "|": any}[query.operator](
            matches_query(part, text) for part in query.parts
        )
    return query is None or query in text.lower()


def expected_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Scan character by character for the three base secret kinds, without the library's regexes."""
    lower_text = brute_force.ascii_lower(text)

    def skip_chars(pos: int, allowed: str, max_chars: int | None = None) -> int:
        positions = range(pos, len(text))[:max_chars]
        return pos + sum(1 for _ in takewhile(lambda k: text[k] in allowed, positions))

    def match_assignment(pos: int) -> tuple[int, int]:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if lower_text.startswith(name, pos):
                separator_pos = skip_chars(skip_chars(pos + len(name), "\"'", 1), " ")
                start = skip_chars(skip_chars(separator_pos + 1, " "), "\"'", 1)
                if skip_chars(separator_pos, ":=", 1) > separator_pos:
                    return start, skip_chars(start, ascii_letters + digits + "+/_.=-")
        return pos, pos

    def match_access_key(pos: int) -> tuple[int, int]:
        return pos, (
            skip_chars(pos, ascii_uppercase + digits)
            if text.startswith("AKIA", pos)
            else pos
        )

    def match_hex(pos: int) -> tuple[int, int]:
        return pos, skip_chars(pos, digits + "abcdef")

    spans = []
    matchers = {
        "assign": (match_assignment, 12),
        "access": (match_access_key, 18),
        "hex": (match_hex, 16),
    }
    for kind, (matcher, min_length) in matchers.items():
        pos = 0
        while pos < len(text):
            start, end = matcher(pos)
            spans += [(kind, start, end)] * (end - start >= min_length)
            pos = end if end > start else pos + 1
    return spans


def test_base_spans_match_reference_scanner(spark):
    rows = make_mixed_rows()[:403]
    spans_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    base_spans_df = spans_df.filter("kind IN ('assign', 'access', 'hex')")
    expected = [
        (doc_id, *span) for doc_id, text in rows for span in expected_base_spans(text)
    ]
    assert listed(base_spans_df, "doc_id", "kind", "start", "end") == sort_rows(
        expected
    )


def test_build_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z]+") == BooleanQuery("&", ("aki", "kia"))
    or_query = BooleanQuery("|", ("abc", "abd"))
    assert build_trigram_query("ab[cd].*xyz") == BooleanQuery("&", (or_query, "xyz"))
    assert build_trigram_query("abc|d") is None
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES[:7])])
@settings(max_examples=30, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(build_trigram_query(pattern), text)


def test_search_index_returns_exactly_the_matching_documents(spark):
    rows = make_mixed_rows()[:400]
    query = build_trigram_query(RULES[0].pattern)
    bitmaps = search_index(
        build_index(select_texts(documents(spark, rows))), {"hits": query}
    ).collect()
    doc_ids = {
        64 * block + bit
        for block, hits in bitmaps
        for bit in range(64)
        if hits >> bit & 1
    }
    assert doc_ids == {doc_id for doc_id, text in rows if matches_query(query, text)}


@pytest.mark.parametrize(
    "rules", [RULES, [SecretRule("digits", "[0-9]+", min_length=4)]]
)
def test_spans_match_full_scan(spark, rules):
    result_df = find_secrets(documents(spark, make_mixed_rows()), rules)
    expected = [
        (doc_id, brute_force.secrets(text, rules)) for doc_id, text in make_mixed_rows()
    ]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in rules
    }
    actual = [
        (doc_id, list(map(tuple, spans))) for doc_id, spans in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert not has_python_operator(result_df)


def test_redaction_replaces_only_secrets(spark):
    expected = []
    for doc_id, text in make_mixed_rows():
        spans = brute_force.secrets(text, RULES)
        secret_positions = {pos for _, start, end in spans for pos in range(start, end)}
        runs = groupby(enumerate(text or ""), lambda pair: pair[0] in secret_positions)
        redacted_text = "".join(
            REDACTION_MARKER if is_secret else "".join(dict(run).values())
            for is_secret, run in runs
        )
        text_and_length = (
            (redacted_text, len(redacted_text)) if secret_positions else (text, -1)
        )
        expected.append((doc_id, *text_and_length, "extra"))
    docs = documents(
        spark, [(*row, -1) for row in make_mixed_rows()], ", n_chars bigint"
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert listed(redacted_df, "doc_id", "text", "n_chars", "original") == sort_rows(
        expected
    )


def test_report_assignment_span_includes_key_but_min_length_applies_to_value(
    spark, tmp_path
):
    cases = [
        ("😀 Token = 'abcdefghijkl'", (1, 0, 0), "assign:2:23"),
        ("password = abcdefghijk", (0, 0, 0), ""),
        ("api_key:0123456789abcdef", (1, 0, 1), "assign:0:24,hex:8:24"),
        ("secret=AKIAEXAMPLE0EXAMPL", (1, 1, 0), "assign:0:25,access:7:25"),
        (None, (0, 0, 0), ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert listed(secret_report(spark, str(tmp_path)), "*") == expected
