"""Chi-square divergence between the term distributions of each language's sources.

1. Each task counts the terms in its documents, and the counts are shuffled once, by term.
2. A language's vocabulary is hash-partitioned into blocks of bounded size. Within a block, terms
   are reordered to cluster equal counts, and each source's column is run-length encoded.
3. The encoded columns are grouped into tiles with a bounded number of sources, where each pair's
   divergence is summed run by run. This avoids a row per term and source pair.

All arithmetic uses integers, so results do not depend on partitioning or summation order.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    dictionary_encode,
    offsets_to_segment_ids,
    find_run_starts,
    iter_slices,
    limit_arrow_batch_size,
    summed,
    count_by_segment,
    to_utf8_buffer,
)
from panelcast.llm.corpus import TEXT
from panelcast.llm.run_lengths import (
    RunLengthColumn,
    chi_square_sums,
    compute_clustered_positions,
)
from panelcast.operators.joins import attach, join_large
from panelcast.operators.relational import aggregate, extend, over_clause, project
from panelcast.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_result,
    measure,
)

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares (relative term frequencies) are stored as integers scaled by this factor.
FIXED_POINT_SCALE = 10**9
BLOCK_CELLS = 100_000
SOURCES_PER_BAND = 32

# A term is a run of ASCII letters (lowercased) and non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
# `member` is a source's index within its language.
_GROUP_KEY = ("lang", "member")
_RANKING_SALTS = 64


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    block_cells: int = BLOCK_CELLS,
    band_sources: int = SOURCES_PER_BAND,
) -> DataFrame:
    """Compare each ``source`` of a ``lang`` with the others, and with the language as a whole.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its rows. In a
    source or language with N occurrences of those terms, a term that occurs n times has the share
    1 + floor(FIXED_POINT_SCALE * (n + 1) / (N + V)). The divergence of share p from share q is
    floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and the ``rank`` by descending value,
    with ties broken by item in byte order. Part 'pair' lists every other source, whose shares are
    q, with the divergence summed over the vocabulary. Part 'term' lists the ``top_terms`` that occur
    in the source and are most overrepresented relative to its language.

    A null text, language or source is treated as an empty string. Sources without terms are still
    compared, and all values are 0 if the vocabulary is empty. Duplicate rows each count, and texts
    are never truncated. Other columns, including the id, are ignored. Empty input yields no rows.
    """
    key_exprs = {
        column: f"make_valid_utf8(coalesce(string({column}), ''))"
        for column in ("lang", "source")
    }
    texts = project(docs, [], **key_exprs, text=TEXT)

    def build_report() -> DataFrame:
        # One task indexes a language's sources; the result already has that many rows per source.
        index_expr = f"row_number() {over_clause(['lang'], 'source')} - 1"
        sources = measure(
            extend(texts.drop("text").distinct(), member=index_expr), "sources"
        )
        indexed_texts = attach(texts, sources, list(key_exprs), "inner").drop("source")
        term_counts = materialize(
            _count_frequent_terms(indexed_texts, min_documents), "term-counts"
        )
        groups = measure(
            _compute_group_sizes(sources.rows, term_counts, block_cells), "groups"
        )
        shares = extend(
            attach(term_counts, groups, _GROUP_KEY, "inner"),
            p=_smoothed_share("n", "divisor"),
        )
        pairs = _compute_pairwise_divergence(
            _encode_share_columns(shares, groups.rows), groups, band_sources
        )
        return _rank_items(pairs, "pair").unionByName(
            _select_distinctive_terms(shares, top_terms)
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_report, "divergence")


def _smoothed_share(count: str, divisor: str) -> str:
    """Build the SQL for an add-one smoothed share, using decimals where 64 bits would overflow."""
    as_bigint = f"({count} + 1L)"
    as_decimal = f"CAST({count} + 1 AS decimal(20))"
    branches = [
        f"({smoothed} * {FIXED_POINT_SCALE}) div greatest({divisor}, 1)"
        for smoothed in (as_bigint, as_decimal)
    ]
    return f"1 + if({count} < {2**63 // FIXED_POINT_SCALE}, {', '.join(branches)})"


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term's occurrences per group (``n``) and language (``n_in_lang``)."""
    keys = [*_GROUP_KEY, "term"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(map(_count_terms, iter_slices(batches)), keys, ["n", "n_docs"])

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, member int, term string, n bigint, n_docs bigint"
    )
    counts = aggregate(
        partial_counts.repartition("lang", "term"),
        keys,
        n="sum(n)",
        n_docs="sum(n_docs)",
    )
    term_window = over_clause(["lang", "term"])
    flagged = extend(
        counts,
        n_in_lang=f"sum(n) {term_window}",
        is_first=f"member = min(member) {term_window}",
        is_kept=f"sum(n_docs) {term_window} >= {min_documents}",
    )
    return flagged.filter("is_kept").drop("is_kept", "n_docs")


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies per group for a batch of documents."""
    data, offsets = to_utf8_buffer(batch["text"])
    buffers = map(
        pa.py_buffer, [offsets, data.tobytes().translate(_NORMALIZATION_TABLE)]
    )
    tokens = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(batch), *buffers)
    )
    term_ids, terms = dictionary_encode(tokens.flatten())
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    doc_indices, term_ids, counts = count_by_segment(
        offsets_to_segment_ids(tokens.offsets.to_numpy())[is_term], term_ids[is_term]
    )

    group_keys = (
        dictionary_encode(batch["lang"])[0].astype(np.int64) << 32
        | batch["member"].to_numpy()
    )
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    key_indices, packed_keys = dictionary_encode(
        pa.array(group_ids[doc_indices] << 32 | term_ids)
    )
    row_indices = first_rows[packed_keys.to_numpy() >> 32]
    packed_keys = packed_keys.to_numpy()
    return pa.record_batch(
        {
            "lang": batch["lang"].take(row_indices),
            "member": batch["member"].take(row_indices),
            "term": terms.take(packed_keys & 0xFFFFFFFF),
            "n": np.bincount(key_indices, counts).astype(np.int64),
            "n_docs": np.bincount(key_indices),
        }
    )


def _compute_group_sizes(
    sources: DataFrame, term_counts: DataFrame, block_cells: int
) -> DataFrame:
    """Compute each group's share ``divisor`` and its language's divisor, source and block counts."""
    group_totals = aggregate(
        term_counts,
        _GROUP_KEY,
        n="sum(n)",
        n_cells="count(*)",
        n_first="count_if(is_first)",
    )
    lang_window = over_clause(["lang"])
    return project(
        join_large(sources, group_totals, _GROUP_KEY, "left").fillna(0),
        [*_GROUP_KEY, "source"],
        divisor=f"n + sum(n_first) {lang_window}",
        lang_divisor=f"sum(n + n_first) {lang_window}",
        n_sources=f"count(*) {lang_window}",
        n_blocks=f"greatest(1, ceil(sum(n_cells) {lang_window} / {block_cells}))",
    )


def _encode_share_columns(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Run-length encode each group's shares per vocabulary ``block`` as ``ends`` and ``values``."""
    observed = project(
        shares, [*_GROUP_KEY, "p", "term"], block="pmod(xxhash64(term), n_blocks)"
    )
    # In each block, a row with a null term carries the group's default share for unseen terms.
    defaults = project(
        groups,
        _GROUP_KEY,
        p=_smoothed_share("0", "divisor"),
        block="explode(sequence(0L, n_blocks - 1))",
    )
    blocks = observed.unionByName(defaults, allowMissingColumns=True).groupBy(
        "lang", "block"
    )
    schema = "lang string, member int, block bigint, ends array<bigint>, values array<bigint>"
    return blocks.applyInArrow(_encode_block, schema)


def _encode_block(block: pa.Table) -> pa.Table:
    ordered = block.sort_by("member")
    observed = ordered.drop_null()
    defaults = ordered.filter(ordered["term"].is_null())
    term_ids, vocabulary = dictionary_encode(observed["term"].combine_chunks())
    shares = observed["p"].to_numpy()
    members = observed["member"].to_numpy()
    offsets = np.searchsorted(members, np.arange(len(defaults) + 1))
    columns = [
        (term_ids[start:end], shares[start:end]) for start, end in pairwise(offsets)
    ]
    positions = compute_clustered_positions(len(vocabulary), columns)
    encoded = [
        RunLengthColumn.of(len(positions), positions[observed_ids], values, fill_value)
        for (observed_ids, values), fill_value in zip(columns, defaults["p"].to_numpy())
    ]
    ends, values = (pa.array(field, pa.list_(pa.int64())) for field in zip(*encoded))
    keys = defaults.select([*_GROUP_KEY, "block"])
    return keys.append_column("ends", ends).append_column("values", values)


def _compute_pairwise_divergence(
    encoded_shares: DataFrame, groups: MaterializedTable, band_sources: int
) -> DataFrame:
    """Compute each source's divergence (``value``) from every other (``item``) in its language."""

    def compare_sources(tile: pa.Table) -> pa.Table:
        ordered = tile.sort_by("member")
        members = ordered["member"].to_numpy()
        columns = [
            RunLengthColumn(ends.values.to_numpy(), values.values.to_numpy())
            for ends, values in zip(ordered["ends"], ordered["values"])
        ]
        # A two-band tile compares sources across its bands; a one-band tile compares within the band.
        second_band_start = find_run_starts(members // band_sources)[-1]
        results = [np.empty((3, 0), np.int64)]
        for i in range(second_band_start or len(columns) - 1):
            start = second_band_start or i + 1
            left, right = np.broadcast_arrays(members[i], members[start:])
            forward, reverse = chi_square_sums(columns[i], columns[start:])
            results += [[left, right, forward], [right, left, reverse]]
        member, other, value = np.concatenate(results, axis=1)
        lang = pa.repeat(tile["lang"][0], len(value))
        return pa.table(
            {"lang": lang, "member": member, "other": other, "value": value}
        )

    assignments = extend(
        project(
            attach(encoded_shares, groups, _GROUP_KEY, "inner"),
            [*encoded_shares.columns, "n_sources"],
        ),
        band=f"member div {band_sources}",
        partner=f"explode(sequence(0L, (n_sources - 1) div {band_sources}))",
    )
    tiles = extend(
        assignments, tile="least(band, partner) * n_sources + greatest(band, partner)"
    )
    partial_sums = tiles.groupBy("lang", "block", "tile").applyInArrow(
        compare_sources, "lang string, member bigint, other bigint, value bigint"
    )
    totals = aggregate(partial_sums, [*_GROUP_KEY, "other"], value="sum(value)")
    source_names = project(groups.rows, ["lang"], other="member", item="source")
    return attach(
        attach(totals, groups, _GROUP_KEY, "inner"),
        source_names,
        ["lang", "other"],
        "inner",
    )


def _select_distinctive_terms(shares: DataFrame, top_terms: int) -> DataFrame:
    """Select each source's most overrepresented terms, using a salted first pass to avoid skew."""
    overrepresented = extend(
        shares, q=_smoothed_share("n_in_lang", "lang_divisor")
    ).filter("p > q")
    terms = project(
        overrepresented,
        ["lang", "source"],
        item="term",
        value="((p - q) * (p - q)) div q",
        salt=f"spark_partition_id() % {_RANKING_SALTS}",
    )
    salted_window = over_clause(["lang", "source", "salt"], "value DESC, item")
    candidates = extend(terms, rank=f"row_number() {salted_window}").filter(
        f"rank <= {top_terms}"
    )
    return _rank_items(candidates, "term").filter(f"rank <= {top_terms}")


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_expr = f"row_number() {over_clause(['lang', 'source'], 'value DESC, item')}"
    labelled = extend(items, part=f"'{part}'")
    return project(
        labelled, ["lang", "source", "part", "item", "value"], rank=rank_expr
    )
