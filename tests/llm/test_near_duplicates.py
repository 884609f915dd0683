"""Tests for circulant MinHash and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import crowds
from panelcast.llm.minhash import (
    CirculantMinHash,
    count_required_bands,
    build_shingle_sets,
    find_similar_pairs,
)
from panelcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from panelcast.operators.relational import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicates(n_texts: int) -> list[str]:
    """Generate variants of one text with similarities above and below the thresholds."""
    parents = [
        apply_random_edits(generate_text(1, 150), seed % 4, seed)
        for seed in range(n_texts // 3)
    ]
    return [
        apply_random_edits(parents[seed % len(parents)], seed % 3, -seed)
        for seed in range(n_texts)
    ]


def make_star_cluster(n_variants: int) -> list[tuple[int, str]]:
    """Return variants followed by their original. Even ids are 87% similar to it, odd ids 81%."""
    original = generate_text(1, 150).split()
    rng = random.Random(0)
    rows = []
    for n in range(n_variants):
        edit_positions = rng.sample(range(5, 145, 5), 2 + n % 2)
        words = (
            f"own{n}" if i in edit_positions else word
            for i, word in enumerate(original)
        )
        rows.append((n, " ".join(words)))
    return [*rows, (n_variants, " ".join(original))]


def make_templated_rows(n_texts: int) -> list[tuple[int, str]]:
    """Generate rows from a six-slot template with thirty possible phrases per slot."""
    rng = random.Random(1)
    slot_phrases = [
        [f"{generate_text(k, 33)} {generate_text(100 * k + n, 8)}" for n in range(30)]
        for k in range(1, 7)
    ]
    return [(n, " ".join(map(rng.choice, slot_phrases))) for n in range(n_texts)]


def get_link_candidates(members, docs, percent: int):
    members = members.withColumnRenamed("doc_id", "node")
    shingle_sets = crowds.with_shingles(docs.selectExpr("doc_id AS node", "text"))
    candidates = crowds.filter_linkable_members(
        members, crowds.count_shared_shingles(members, shingle_sets), percent
    )
    return candidates.withColumnRenamed("node", "doc_id")


@pytest.fixture
def tiles(monkeypatch) -> list[list[int]]:
    """Record the number of shingle sets per tile for each comparison pass."""
    sizes_by_pass = []
    original_links_in_tiles = crowds.links_in_tiles

    def record_tile_sizes(tile_assignments, shingle_sets, percent):
        sizes = (
            tile_assignments.join(shingle_sets, "node")
            .groupBy("leader", "tile")
            .count()
        )
        sizes_by_pass.append([row["count"] for row in sizes.collect()])
        return original_links_in_tiles(tile_assignments, shingle_sets, percent)

    monkeypatch.setattr(crowds, "links_in_tiles", record_tile_sizes)
    return sizes_by_pass


def test_signatures_estimate_similarity_and_bands_have_no_false_negatives():
    hasher = CirculantMinHash(count_required_bands(0.8), seed=0)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(300):
        union = rng.integers(2**63, size=100).astype(np.uint64)
        left, right = union[:90], union[10:]
        estimates.append((hasher.signature(left) == hasher.signature(right)).mean())
        assert (hasher.buckets(left) == hasher.buckets(right)).any()
        assert not (hasher.buckets(union[:50]) == hasher.buckets(union[50:])).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_similar_pairs_match_brute_force():
    texts = make_near_duplicates(120)
    shingle_sets = list(map(brute_force.shingles, texts))
    expected = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 85 * len(shingle_sets[i] | shingle_sets[j])
    ]
    assert 100 < len(expected) < 3_000
    assert (
        list(zip(*find_similar_pairs(build_shingle_sets(pa.array(texts)), 85)))
        == expected
    )


@pytest.mark.parametrize(("percent", "block_documents"), [(80, 768), (85, 12)])
def test_groups_match_brute_force(spark, percent, block_documents):
    words = generate_text(2, 124).split()
    texts = [
        *make_near_duplicates(120),
        *(" ".join(words[start : start + 104]) for start in (0, 8, 16)),
        *(generate_text(3, length) for length in (24, 21)),
        *(generate_text(4, length) for length in (104, 88)),
        *("Few Words", "few\twords ", "few words more", "É", "é"),
    ]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    rows = [*zip(ids, texts), *make_edge_case_rows(), (None, texts[0])]
    rows.append((2_000, apply_random_edits(make_edge_case_rows()[3][1], 90, 0)))
    actual = find_near_duplicate_groups(
        documents(spark, rows), percent, block_documents=block_documents
    )
    expected = sort_rows(brute_force.near_duplicates(rows, percent))
    assert listed(actual, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_cluster_too_large_for_one_task_forms_one_group(spark):
    shared_text = generate_text(1, 80)
    rows = [
        (n, f"{shared_text} ending{n}" if n % 5 else generate_text(10 + n, 20))
        for n in range(4_000)
    ]
    actual = find_near_duplicate_groups(documents(spark, rows))
    expected = sort_rows((n, 1 if n % 5 else n) for n, _ in rows)
    assert listed(actual, "doc_id", "component_id") == expected


def test_finds_links_in_oversized_bucket_of_templated_documents(spark):
    template = generate_text(1, 104)
    texts = [f"{template} {generate_text(10 + n, 14 + n % 20)}" for n in range(150)]
    texts += [f"{text} more" for text in texts[:10]]
    # These two have exactly 100 of 125 shingles in common.
    texts += [
        f"{template} {generate_text(500, 12)}",
        f"{template} {generate_text(501, 13)}",
    ]
    rows = [*enumerate(texts), (20, texts[20]), (21, texts[41])]
    actual = find_near_duplicate_groups(documents(spark, rows), block_documents=12)
    expected = sort_rows(brute_force.near_duplicates(rows, 80))
    assert (161, 113, 160, False) in expected
    assert listed(actual, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_similarity_bound_keeps_only_cross_group_candidates(spark):
    template = generate_text(1, 104)
    suffix_lengths = [12, 13, 14, 25, 26, 60]
    rows = [
        (n, f"{template} {generate_text(10 + n, size)}")
        for n, size in enumerate(suffix_lengths)
    ]
    # The suffix shared by the last two documents occurs only within their group.
    rows.append((6, f"{rows[5][1]} more"))
    members = [(0, doc_id, min(doc_id, 5)) for doc_id, _ in rows]
    members_df = create_local_dataframe(
        spark, members, "leader bigint, doc_id bigint, component bigint"
    )
    assert listed(
        get_link_candidates(members_df, documents(spark, rows), 80), "doc_id"
    ) == [(0,), (1,)]


def test_selects_original_as_centre_and_prunes_dissimilar_variants(spark):
    docs = documents(spark, make_star_cluster(40))
    members_df = docs.selectExpr("0L AS leader", "doc_id", "doc_id AS component")
    actual = listed(get_link_candidates(members_df, docs, 85), "doc_id", "centre")
    assert actual == sort_rows((n, 40) for n in range(0, 41, 2))


def test_variants_similar_only_to_original_form_one_group(spark):
    rows = make_star_cluster(200)
    actual = find_near_duplicate_groups(documents(spark, rows), 85, block_documents=12)
    expected = sort_rows(brute_force.near_duplicates(rows, 85))
    assert sum(component == 0 for _, _, component, _ in expected) == 101
    assert listed(actual, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_tile_size_stays_bounded_with_duplicate_rows_and_ids(spark, tiles):
    shared_text = generate_text(1, 60)
    rows = [(7, shared_text)] * 30_000 + [
        (9, f"{shared_text} ending{n}") for n in range(600)
    ]
    actual = find_near_duplicate_groups(documents(spark, rows), block_documents=50)
    counts = listed(actual.groupBy("doc_id", "component_id").count(), "*")
    assert counts == [(7, 7, 30_000), (9, 7, 600)]
    assert 0 < max(size for sizes in tiles for size in sizes) <= 100


def test_grouping_templated_documents_scales_linearly(spark, tiles):
    actual = find_near_duplicate_groups(
        documents(spark, make_templated_rows(600)), block_documents=100
    )
    expected = sort_rows(brute_force.near_duplicates(make_templated_rows(600), 80))
    assert listed(actual, "doc_id", "n_shingles", "component_id", "kept") == expected
    assert not all(is_kept for *_, is_kept in expected)
    baseline_cross_block_sets = sum(tiles[-1])
    find_near_duplicate_groups(
        documents(spark, make_templated_rows(2_400)), block_documents=100
    )
    assert sum(tiles[-1]) <= 5 * baseline_cross_block_sets
    assert max(map(sum, tiles)) <= count_required_bands(0.8) * 2_400


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, generate_text(1, 200)),
        (3, apply_random_edits(generate_text(1, 200), 1, 0)),
        (9, generate_text(1, 200)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert listed(deduplicated, "doc_id", "text") == sort_rows(
        {rows[1], *make_edge_case_rows()}
    )


def test_prefix_filter_avoids_join_fan_out_on_shared_shingles(spark, monkeypatch):
    rows = [
        (n, apply_random_edits(generate_text(1, 200), 3 + n % 3, n)) for n in range(120)
    ]
    shingle_sets = crowds.with_shingles(
        documents(spark, rows).selectExpr("doc_id AS node", "text")
    )
    members = shingle_sets.selectExpr(
        "0L AS leader", "node", "1L AS weight", "node AS component"
    )
    shared_shingles = crowds.count_shared_shingles(members, shingle_sets)
    candidates = crowds.filter_linkable_members(members, shared_shingles, 80)
    original_join = crowds.join_large
    join_sizes = []

    def record_join_size(*args):
        join_sizes.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(crowds, "join_large", record_join_size)
    assignments = crowds._apply_prefix_filter(candidates, shared_shingles, 80).collect()
    assert shared_shingles.count() > 20 * len(rows) and 0 < max(join_sizes) <= len(rows)
    leaders = [
        {row.leader for row in assignments if row.node == node} for node, _ in rows
    ]
    doc_shingles = [brute_force.shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if 100 * len(doc_shingles[a] & doc_shingles[b])
        >= 80 * len(doc_shingles[a] | doc_shingles[b])
    ]
    assert links and all(leaders[a] & leaders[b] for a, b in links)
