"""Test mixture targets against iterative redistribution, and sampling against a sort-based reference."""

import math
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
import xxhash

from panelcast.llm.mixing import apply_mixture_plan, plan_mixture
from panelcast.llm.token_counts import count_tokens
from panelcast.session import session_defaults
from tests.llm.support import (
    documents,
    library_ids,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

SOURCES = ["hot"] * 6 + ["B", "a", "é", "ｚ", "😀", "", None]
ROWS = [
    (n, generate_text(n, 1 + n * 37 % 90), SOURCES[n % len(SOURCES)])
    for n in range(400)
]
ROWS += [
    (*row, source)
    for row, source in zip(make_edge_case_rows(), cycle(["odd", "odd", None]))
]
ROWS += [(2_000, "", "wordless")] + [(2_001, generate_text(1, 30), "a")] * 40


def corpus(spark, rows=ROWS):
    return documents(spark, rows, ", source string")


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def redistribute_budget(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    targets, active_sources = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights[source]
    }
    while active_sources:
        total_weight = sum(weights[source] for source in active_sources)
        targets |= {
            source: budget * weights[source] / total_weight for source in active_sources
        }
        capped_sources = {
            source
            for source in active_sources
            if targets[source] > max_epochs * sizes[source]
        }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        budget -= sum(targets[source] for source in capped_sources)
        active_sources = active_sources - capped_sources if capped_sources else set()
    return targets


def exponential_draw(seed: int, doc_id: int | None, text_hash: int) -> float:
    """Reproduce the exponential draw. Spark seeds each hash with the previous one, starting from 42."""
    state = 42
    for value in (seed, doc_id, text_hash):
        if value is not None:
            state = xxhash.xxh64_intdigest(struct.pack("<q", value), state)
    return -math.log(((state >> 12) + 0.5) / 2**52)


@pytest.mark.parametrize(
    ("factor", "max_epochs"), [(1.5, 2), (0.25, 1), (2.75, 3), (5.0, 2)]
)
def test_plan_matches_brute_force(spark, factor, max_epochs):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mixture(
            corpus(spark), (3, 1, 2), factor, max_epochs, seed=5
        ).collect()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in ROWS:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    targets = redistribute_budget(
        sizes, weights, Fraction(factor) * sizes.total(), max_epochs
    )
    assert sort_rows(
        (row.doc_id, row.size, row.source, row.source_size) for row in plan
    ) == sort_rows(
        (doc_id, count_words(text), source, sizes[source])
        for doc_id, text, source in ROWS
    )
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
    for source, rows in rows_by_source.items():
        epochs, remaining = divmod(targets[source], sizes[source] or 1)
        rows.sort(
            key=lambda row: exponential_draw(5, row.doc_id, row.text_hash) / row.quality
        )
        expected = []
        for row in rows:
            expected.append(
                (row.doc_id, row.size * (epochs + (row.size / 2 < remaining)))
            )
            remaining -= row.size
        assert sort_rows((row.doc_id, row.taken) for row in rows) == sort_rows(expected)
        target_error = sum(row.taken for row in rows) - targets[source]
        assert abs(target_error) <= max(row.size for row in rows) / 2
        assert max(row.n_copies for row in rows) <= max_epochs


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_sampled_sizes(docs, seed: int) -> list[tuple]:
        return listed(
            plan_mixture(docs, (1, 2), 0.6, seed=seed), "doc_id", "source", "taken"
        )

    baseline = collect_sampled_sizes(corpus(spark), 0)
    assert (
        collect_sampled_sizes(corpus(spark, ROWS[::-1]).repartition(7), 0)
        == baseline
        != collect_sampled_sizes(corpus(spark), 1)
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    ratings = [1.0, 4.0, None, math.nan, -1.0]
    rows = [(n, "one two", "only", ratings[n % 5]) for n in range(20_000)]
    docs = documents(spark, rows, ", source string, rating double")
    plan = plan_mixture(docs, {"only": 1}, 0.04, quality="rating")
    sample_counts = Counter(
        row.doc_id % 5 for row in plan.filter("taken > 0").collect()
    )
    assert (
        sample_counts.keys() == {0, 1}
        and sample_counts.total() == 800
        and 3 < sample_counts[1] / sample_counts[0] < 5
    )


def test_named_weights_produce_expected_mixture(spark):
    rows = [
        (0, generate_text(0, 80), "a"),
        (1, "spam " * 80, "a"),
        (2, generate_text(2, 5), None),
        (3, "x", "b"),
    ]
    plan = plan_mixture(
        corpus(spark, [*rows, rows[2]]), {"a": 1, None: 1, "absent": 9}, 1.05
    )
    quality = dict(plan.select("doc_id", "quality").collect())
    assert quality[0] > 5 * max(quality[1], quality[2])
    mixture = apply_mixture_plan(corpus(spark, [*rows, rows[2]]), plan)
    expected = [(*rows[0], 0), (*rows[1], 0), *[(*rows[2], 0), (*rows[2], 1)] * 2]
    assert listed(mixture, "doc_id", "text", "source", "epoch") == sort_rows(expected)


def test_mixture_meets_token_budget(spark):
    docs = corpus(spark, ROWS[:400])
    weights = {"hot": 1, "a": 3, None: 1}
    docs_with_counts = docs.join(count_tokens(docs), "doc_id")
    plan = plan_mixture(docs_with_counts, weights, size="n_tokens", budget=25_000)
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in ROWS[:400]:
        sizes[source] += len(library_ids(text))
    for row in apply_mixture_plan(docs, plan).collect():
        sampled_tokens[row.source] += len(library_ids(row.text))
    targets = redistribute_budget(sizes, defaultdict(int, weights), Fraction(25_000), 2)
    assert sum(targets.values()) == 25_000 and sampled_tokens["a"] == 2 * sizes["a"]
    max_doc_tokens = max(len(library_ids(text)) for _, text, _ in ROWS[:400])
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max_doc_tokens / 2
        for source in sizes
    )


def test_mixture_grows_monotonically_with_budget(spark):
    def count_copies(budget: int) -> Counter:
        plan = plan_mixture(corpus(spark, ROWS[:400]), (3, 1, 2), budget=budget)
        return Counter(dict(plan.select("doc_id", "n_copies").collect()))

    assert Counter() == count_copies(0) < count_copies(6_000) < count_copies(24_000)


def test_size_column_accepts_null_negative_and_large_values(spark):
    rows = [(n, None, "only", size) for n, size in enumerate([None, -5, 0, 7, 10**12])]
    docs = documents(spark, rows, ", source string, given bigint")
    plan = plan_mixture(docs, (1,), 2, quality="1", size="given")
    expected = [(0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 7, 14), (4, 10**12, 2 * 10**12)]
    assert listed(plan, "doc_id", "size", "taken") == expected


@pytest.mark.parametrize(
    "wrong",
    [
        {"weights": ()},
        {"weights": (1, math.nan)},
        {"budget": math.inf},
        {"max_epochs": 1.5},
    ],
)
def test_rejects_invalid_arguments(spark, wrong):
    with pytest.raises(ValueError, match="A mix needs"):
        plan_mixture(corpus(spark), **{"weights": (1,)} | wrong)


def test_samples_nothing_from_corpus_without_words(spark):
    plan = plan_mixture(corpus(spark, [(1, None, None)]), (1,))
    assert listed(plan, "size", "source_size", "target", "taken") == [(0, 0, 0.0, 0)]
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(corpus(spark), (1, -1))
