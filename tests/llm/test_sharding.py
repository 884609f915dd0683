"""Tests for shard assignment by vector bin packing."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.sharding import dot_product_fit, shard_documents, write_shards
from tests.llm.support import (
    documents,
    library_ids,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

LOADS = st.lists(st.integers(0, 4), min_size=3, max_size=3)


@given(
    st.lists(LOADS, min_size=1, max_size=30), st.lists(LOADS, min_size=1, max_size=5)
)
def test_dot_product_fit_matches_brute_force_and_breaks_ties_by_index(items, bins):
    weights = (4, 2, 1)
    capacity = [[9 * load for load in loads] for loads in bins]
    expected = {}

    def weighted_dot(left: list[int], right: list[int]) -> int:
        return sum(w * a * b for w, a, b in zip(weights, left, right))

    for item_idx in sorted(
        range(len(items)), key=lambda n: (-weighted_dot(items[n], [1] * 3), n)
    ):
        best_bin = min(
            range(len(capacity)),
            key=lambda k: (-weighted_dot(capacity[k], items[item_idx]), k),
        )
        expected[item_idx], capacity[best_bin] = best_bin, [
            a - b for a, b in zip(capacity[best_bin], items[item_idx])
        ]
    assignments = dot_product_fit(
        np.array(items, float), 9.0 * np.array(bins), np.array(weights)
    )
    assert dict(enumerate(assignments)) == expected


def test_item_is_assigned_to_bin_with_best_aligned_capacity():
    demands = np.array([[4.0, 1.0], [1.0, 5.0], [1.0, 1.0]])
    capacity = np.array([[6.0, 2.0], [2.0, 6.0]])
    assert dot_product_fit(demands, capacity, np.ones(2)).tolist() == [0, 1, 0]


@pytest.mark.parametrize("groups_per_task", [10_000, 300])
def test_shards_are_balanced_by_bytes_tokens_and_rows(spark, groups_per_task):
    # Mix two kinds of text, one with several times as many tokens per byte as the other.
    rows = [
        (n, generate_text(n, 1 + n % 40) if n % 3 else f"{n}" + " something" * (n % 50))
        for n in range(1_200)
    ]
    sharded_pdf = shard_documents(
        documents(spark, rows), 4, groups_per_task=groups_per_task
    ).toPandas()
    loads = (
        sharded_pdf.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    )
    assert len(loads) == 4
    assert ((loads.max() / loads.mean()) < [1.01, 1.02, 1.05]).all(), loads


def test_shard_bytes_stay_balanced_with_skewed_duplicate_group(spark):
    rows = [
        (n, generate_text(n, 1 + n % 90) if n % 3 else "Page not found")
        for n in range(1_500)
    ]
    sharded_pdf = shard_documents(documents(spark, rows), 8).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert sharded_pdf.groupby("content")["shard"].nunique().max() == 1
    assert sizes.max() - sizes.min() < 0.03 * sizes.mean(), sizes


def test_write_shards_writes_every_row_to_a_unique_slot(spark, tmp_path):
    rows = [(n, generate_text(n % 20, 30)) for n in range(50)] + make_edge_case_rows()
    write_shards(shard_documents(documents(spark, rows), 3), str(tmp_path / "shards"))
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = sort_rows(
        (doc_id, text or "", len((text or "").encode()) + 1, len(library_ids(text)))
        for doc_id, text in rows
    )
    assert listed(sharded_df, "doc_id", "content", "size", "n_tokens") == expected
    sharded_pdf = sharded_df.toPandas()
    assert sharded_pdf.groupby("content")["shard"].nunique().max() == 1
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
