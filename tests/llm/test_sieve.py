"""Tests for filtering documents with broadcast joins and Bloom filter joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.llm.corpus import TEXT_HASH, among, select_texts, without
from panelcast.llm.sieve import bloom_filter_join, split_by_bloom_filter
from panelcast.operators import joins
from panelcast.operators.relational import create_local_dataframe
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    documents,
    listed,
    make_edge_case_rows,
    sort_rows,
    has_python_operator,
)


@pytest.fixture(params=[joins.BROADCAST_BYTES, -1], ids=["broadcast", "sifted"])
def either_plan(request, monkeypatch) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", request.param)


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(40_000)
    lookup_df = spark.range(0, 40_000, 10).toDF("key")
    splits = split_by_bloom_filter(df, col("id"), lookup_df, n_bitmaps=2)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(40_000))
    assert all(row_id % 10 for row_id in unmatched_ids)
    assert 4_000 < len(candidate_ids) < 4_000 + 0.07 * 36_000
    for split_df in splits:
        plan = split_df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and not has_python_operator(split_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, either_plan, how):
    df = create_local_dataframe(
        spark, [(n,) for n in [*range(-5, 20), 3, None]], "id bigint"
    )
    lookup_df = create_local_dataframe(
        spark, [(n, 1) for n in (-2, 3, 3, 99, None)], "key bigint, mark int"
    )
    expected_df = df.join(lookup_df, df["id"] == lookup_df["key"], how).drop("key")
    assert listed(bloom_filter_join(df, "id", lookup_df, how), "*") == listed(
        expected_df, "*"
    )


def test_document_filters_distinguish_rows_with_null_or_duplicate_ids(
    spark, either_plan
):
    selected_rows = [
        (None, HASH_COLLISION_TEXTS[0]),
        (7, HASH_COLLISION_TEXTS[1]),
        *make_edge_case_rows()[:2],
    ]
    other_rows = [
        (None, HASH_COLLISION_TEXTS[1]),
        (7, HASH_COLLISION_TEXTS[0]),
        *make_edge_case_rows()[2:],
    ]
    docs = documents(spark, selected_rows + other_rows)
    assert docs.filter("doc_id = 7").select(F.hash("text")).distinct().count() == 1
    selected_df = select_texts(documents(spark, selected_rows), text_hash=TEXT_HASH)
    for filter_fn, expected in ((among, selected_rows), (without, other_rows)):
        result_df = filter_fn(docs, selected_df)
        assert result_df.dtypes == docs.dtypes
        assert listed(result_df, "doc_id", "text") == sort_rows(expected)
