"""Test the source divergence audit against a brute-force sum over all terms and source pairs."""

import random
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.divergence import FIXED_POINT_SCALE, _smoothed_share, audit_sources
from panelcast.llm.run_lengths import (
    RunLengthColumn,
    chi_square_sums,
    compute_clustered_positions,
)
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, sort_rows

EXTRA_COLUMNS_DDL = ", lang string, source string"


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abCdÉéｚ😀", k=1 + n % 4)) for n in range(900)]
    sources = cycle(["hot", "hot", "hot", "a", "B", "ｚ", "😀", "", None, "b", "c"])
    rows = []
    for n in range(330):
        sampled_words = rng.choices(
            words, [1 / rank for rank in range(1, 901)], k=n % 50
        )
        text = "".join(
            word + rng.choice([" ", "7", "-", ".\n", "_", "\0"])
            for word in sampled_words
        )
        rows.append((n, text, ["en", "en", "fr", None][n % 4], next(sources)))
    rows += [(*row, "en", "odd") for row in make_edge_case_rows()]
    rows += [(1, "12 34", "en", "no terms"), (2, None, "en", "no text")]
    rows += [(3, "too rare", "xx", "a"), (4, "too rare", "xx", "b"), (5, "", "xx", "c")]
    return rows + [(6, "one source", "yy", "a")] * 3


@pytest.mark.parametrize(
    "settings",
    [{"top_terms": 200}, {"top_terms": 7, "block_cells": 150, "band_sources": 3}],
)
def test_audit_matches_brute_force_for_any_block_size(spark, settings):
    actual = audit_sources(
        documents(spark, make_skewed_rows(), EXTRA_COLUMNS_DDL), **settings
    )
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    expected = brute_force.divergence(make_skewed_rows(), settings["top_terms"])
    assert sort_rows(map(tuple, actual.collect())) == sort_rows(expected)


def test_sources_without_text_have_zero_divergence(spark):
    actual = audit_sources(
        documents(spark, [(1, None, None, "a"), (2, "", "", None)], EXTRA_COLUMNS_DDL)
    )
    expected = [("", "", "pair", "a", 0, 1), ("", "a", "pair", "", 0, 1)]
    assert sorted(map(tuple, actual.collect())) == expected


def test_smoothed_share_is_exact_for_large_counts(spark):
    counts = [0, 2**63 // FIXED_POINT_SCALE - 1, 2**63 // FIXED_POINT_SCALE, 10**13 + 7]
    divisor = 3 * 10**13 + 1
    actual = spark.sql(f"SELECT explode(array{tuple(counts)}) AS n").selectExpr(
        _smoothed_share("n", divisor)
    )
    assert [row[0] for row in actual.collect()] == [
        1 + FIXED_POINT_SCALE * (n + 1) // divisor for n in counts
    ]


@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3), max_size=40))
def test_run_length_sums_match_per_term_sums(rows):
    counts = np.array(rows, np.int64).reshape(-1, 3).T
    shares = 1 + 1_000 * counts
    columns = [
        (np.flatnonzero(source_counts), share[source_counts > 0])
        for source_counts, share in zip(counts, shares)
    ]
    positions = compute_clustered_positions(len(rows), columns)
    runs = [
        RunLengthColumn.of(len(rows), positions[terms], values, 1)
        for terms, values in columns
    ]
    assert len(set(np.concatenate([column.ends for column in runs]))) == len(set(rows))
    squared_diffs = (shares[0] - shares[1:]) ** 2
    expected = [
        (squared_diffs // divisor).sum(axis=1) for divisor in (shares[1:], shares[0])
    ]
    assert np.array_equal(chi_square_sums(runs[0], runs[1:]), expected)
