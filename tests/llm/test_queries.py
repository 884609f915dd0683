"""Tests for the queries and the corpus pipeline on the supplied tables and on empty tables."""

import hashlib
import math
import zlib
from collections import Counter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelcast.llm import queries
from panelcast.llm.secret_scan import BASE_RULES, RULES
from panelcast.operators import joins
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    library_ids,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(small) -> list[tuple]:
    return table(small, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def no_rows(small, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{small}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_url_verdicts(spark, small):
    expected = []
    for page_id, url in table(small, "pages", "page_id", "url"):
        _, host, path, _, _ = urlsplit(url)
        matching_rules = {
            domain + prefix: action
            for action, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        }
        rule = max(matching_rules, key=len, default=None)
        expected.append((page_id, host, path, rule, matching_rules.get(rule, "allow")))
    result_df = queries.url_verdicts(spark, small)
    assert listed(result_df, *result_df.columns[:5]) == sort_rows(expected)


def test_url_verdicts_use_redirects_table(spark, tmp_path):
    urls = ["https://example.com/moved", "https://example.com/stayed"]
    pages = {"page_id": [0, 1], "url": urls, "html": ["", ""]}
    redirects = {"url": urls[:1], "target": ["https://example.net/new"]}
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    pq.write_table(pa.table(redirects), tmp_path / "redirects.parquet")
    actual = listed(
        queries.url_verdicts(spark, str(tmp_path)), "page_id", "rule", "verdict"
    )
    assert actual == [(0, None, "block"), (1, None, "allow")]


def test_near_duplicates(spark, small, rows):
    actual = listed(queries.near_duplicates(spark, small), "*")
    assert actual == sort_rows(brute_force.near_duplicates(rows, 85))


def test_quality_verdicts_match_labels(spark, medium):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium).collect()
    }
    for doc_id, is_high_quality in table(medium, "labels", "doc_id", "quality"):
        row = verdicts[doc_id]
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (is_high_quality and not row.base_failed)


def test_packing_plan(spark, small, rows):
    pieces = queries.packing_plan(spark, small).collect()
    token_bytes = {}
    for doc_id, text in rows:
        token_bytes[doc_id] = b"".join(
            token_id.to_bytes(4, "little") for token_id in [*library_ids(text), 0]
        )
    for piece in pieces:
        piece_bytes = token_bytes[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(piece_bytes)
    n_tokens = sum(map(len, token_bytes.values())) // 4
    assert sum(piece.length for piece in pieces) == n_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= math.ceil(n_tokens / 2_048) + 1
    )


def test_pseudonymized_documents_contain_no_original_emails(spark, small, rows):
    pseudonymized = dict(
        listed(queries.pseudonymized_documents(spark, small), "doc_id", "text")
    )
    emails = [
        (doc_id, word) for doc_id, text in rows for word in text.split() if "@" in word
    ]
    assert emails and not any(
        email in pseudonymized[doc_id] for doc_id, email in emails
    )
    assert all(len(pseudonymized[doc_id]) == len(text) for doc_id, text in rows)


def test_shard_plan(spark, small, rows):
    plan_df = queries.shard_plan(spark, small)
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None) for doc_id, text in rows
    ]
    assert listed(plan_df, "doc_id", "text_crc32", "law", "grown_shard") == sort_rows(
        expected
    )
    sizes = plan_df.toPandas().groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.02 * sizes.min()


def test_secret_report(spark, small, rows):
    expected = []
    for doc_id, text in rows:
        base_spans, all_spans = (
            brute_force.secrets(text, rules, BASE_RULES)
            for rules in (BASE_RULES, RULES)
        )
        counts = Counter(kind for kind, _, _ in base_spans)
        serialized = [
            ",".join(":".join(map(str, span)) for span in spans)
            for spans in (base_spans, all_spans)
        ]
        totals = [counts[rule.kind] for rule in BASE_RULES]
        expected.append((doc_id, *totals, sha256(serialized[0]), serialized[1]))
    assert listed(queries.secret_report(spark, small), "*") == sort_rows(expected)


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, medium):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    labels = table(medium, "labels", "doc_id", "toxic")
    confusion = Counter(
        (toxic, scored[doc_id].predicted)
        for doc_id, toxic in labels
        if scored[doc_id].held_out
    )
    f1 = 2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    assert f1 > 0.8, confusion


def test_contamination_report(spark, small, rows):
    results = brute_force.contamination(
        rows, table(small, "benchmark", "item_id", "text")
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3])), row[4]) for row in results
    ]
    assert any(row[-1] for row in expected)
    assert listed(queries.contamination_report(spark, small), "*") == sort_rows(
        expected
    )


def test_token_counts(spark, small, rows):
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in rows
    ]
    expected = sort_rows((*row, row[2] > 1_024) for row in counts)
    assert listed(queries.token_counts(spark, small), "*") == expected


def test_source_divergence(spark, small):
    expected = brute_force.divergence(
        table(small, "documents", "doc_id", "text", "lang", "source")
    )
    assert listed(queries.source_divergence(spark, small), "*") == sort_rows(expected)


def test_source_mixture(spark, small, rows):
    mixture_pdf = queries.source_mixture(spark, small).toPandas()
    sizes = [
        (doc_id, len(brute_force.split_on_whitespace(text))) for doc_id, text in rows
    ]
    assert sorted(zip(mixture_pdf.doc_id, mixture_pdf["size"])) == sorted(sizes)
    sources = mixture_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mixture_pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (mixture_pdf.taken <= 2 * mixture_pdf["size"]).all()


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_pipeline_packs_exactly_the_documents_passing_all_filters(
    spark, small, rows, monkeypatch, broadcast_bytes
):
    quality_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, small).where("kept").collect()
    }
    filtered = [row for row in rows if row[0] in quality_ids]
    deduped = [
        row
        for row, verdict in zip(filtered, brute_force.near_duplicates(filtered, 80))
        if verdict[-1]
    ]
    verdicts = brute_force.contamination(
        deduped, table(small, "benchmark", "item_id", "text")
    )
    decontaminated = [row for row, verdict in zip(deduped, verdicts) if not verdict[-1]]
    assert len(rows) > len(filtered) > len(deduped) > len(decontaminated)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lengths = dict(
        corpus_pipeline.run(spark, small).groupBy("doc_id").sum("length").collect()
    )
    assert lengths.keys() == dict(decontaminated).keys()
    changed_ids = {
        doc_id
        for doc_id, text in decontaminated
        if lengths[doc_id] != len(library_ids(text)) + 1
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id, text in decontaminated
            if brute_force.secrets(text, RULES)
        }
        != set()
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, small, tmp_path):
    # The password is a dummy value.
    rows = [
        (1, f"{generate_text(1, 60)} password=made-up-for-tests"),
        *make_edge_case_rows(),
    ]
    docs = documents(
        spark, [(*row, None, None) for row in rows], ", source string, n_chars bigint"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, small)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    valid_length_rows = {
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    expected = [(1, f"{generate_text(1, 60)} password=[REDACTED]"), *valid_length_rows]
    assert listed(docs, "doc_id", "text") == sort_rows(expected)
    packed_df = corpus_pipeline.pack(spark, docs, small)
    assert listed(packed_df.where("piece = 0"), "doc_id") == sort_rows(
        row[:1] for row in expected
    )
