"""Learn a lexicon from labelled documents, and match lexicons of any size in bounded blocks.

A lexicon is a table of ``spelling``, ``weight`` and ``is_stem``. A weight of 0 marks an allowlisted
word: one that resembles a toxic term but is harmless.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.sql import literal, literal_array
from panelcast.llm.batches import (
    WorkerSingleton,
    map_text_column,
    map_slices,
    count_by_segment,
)
from panelcast.llm.toxic_terms import HITS_SCHEMA, Lexicon, Term
from panelcast.operators.joins import attach, join_large
from panelcast.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_dataframe,
    union_all,
)
from panelcast.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_totals,
    measure,
)

STEM_LENGTHS = range(3, 9)
# A block uses about 50 times this much memory once loaded into a trie.
BLOCK_BYTES = 2 * 2**20
LEXICON_SCHEMA = "spelling string, weight double, is_stem boolean"

_LABELS = ("clean", "toxic")
_LABEL_COUNT_AGGS = {label: f"sum({label})" for label in _LABELS}
_GROUP_COLUMNS = ("original", "clean_texts", "toxic_texts")


def learn_lexicon(
    examples_df: DataFrame, seed_terms: Sequence[Term], block_bytes: int
) -> MaterializedTable:
    """Build a lexicon of ``seed_terms``, significantly toxic words and stems, and an allowlist.

    ``examples_df`` holds deduplicated texts with a ``toxic`` label and, for texts in a
    near-duplicate group, the group's canonical id in ``original``.
    """
    group_sizes_df = aggregate(
        examples_df.filter("original IS NOT NULL"),
        ["original"],
        clean_texts="count_if(NOT toxic)",
        toxic_texts="count_if(toxic)",
    )
    frequencies_df = materialize(
        attach(
            _compute_document_frequencies(examples_df), group_sizes_df, ["original"]
        ),
        "uses",
    )
    words_df = materialize(_aggregate_term_counts(frequencies_df), "words")
    # In a single-label group, variants of one stem ('ticket1', 'ticket2') add no extra evidence.
    stem_aggs = {
        label: f"if(least(clean_texts, toxic_texts) = 0, max({label}), sum({label}))"
        for label in _LABELS
    }
    stems_df = _aggregate_term_counts(
        aggregate(
            _explode_stems(frequencies_df), ["text", *_GROUP_COLUMNS], **stem_aggs
        )
    )
    seeds_df = create_local_dataframe(
        examples_df.sparkSession, seed_terms, LEXICON_SCHEMA
    )
    all_terms_df = seeds_df.unionByName(_select_toxic_terms(words_df, stems_df))
    terms = measure(
        aggregate(all_terms_df, ["spelling", "is_stem"], weight="max(weight)"), "terms"
    )

    def find_false_positives(lexicon: WorkerSingleton[Lexicon], _: int) -> DataFrame:
        return map_slices(
            words_df.filter("n_uses - n_toxic > 2 * n_toxic + 1").select("text"),
            lambda batch: [
                batch["text"].filter(lexicon.get().weigh(batch["text"])[0] > 0)
            ],
            "spelling string",
        )

    allowlist_df = union_all(
        _map_lexicon_blocks(terms, block_bytes, find_false_positives)
    ).distinct()
    return measure(
        terms.rows.unionByName(extend(allowlist_df, weight="0D", is_stem="false")),
        "lexicon",
    )


def find_hits(
    df: DataFrame, lexicon: MaterializedTable | Sequence[Term], block_bytes: int
) -> DataFrame:
    """Replace the ``text`` column of ``df`` with its lexicon hits, following ``HITS_SCHEMA``.

    A multi-block lexicon requires one scan of the texts per block. Each word keeps its best match
    across all blocks, and allowlisted words are removed with a join.
    """

    def match_texts(texts_df: DataFrame, block: WorkerSingleton[Lexicon]) -> DataFrame:
        return map_text_column(
            texts_df, lambda texts: block.get().hits(texts), HITS_SCHEMA
        )

    if not isinstance(lexicon, MaterializedTable):
        return match_texts(df, _broadcast_lexicon(df, lexicon))
    if lexicon.n_bytes <= block_bytes:
        return match_texts(
            df, _broadcast_lexicon(df, lexicon.rows.select(*Term._fields).collect())
        )

    def match_block(block: WorkerSingleton[Lexicon], block_index: int) -> DataFrame:
        matches_df = match_texts(
            extend(df, _text="struct(doc_id, xxhash64(text))"), block
        )
        return matches_df.filter("size(hits) > 0") if block_index else matches_df

    first_block_df, *other_block_dfs = _map_lexicon_blocks(
        lexicon, block_bytes, match_block
    )
    hits_df = union_all([first_block_df, *other_block_dfs]).selectExpr(
        "_text", "inline(hits)"
    )
    best_hits_df = aggregate(
        hits_df,
        hits_df.columns[:2],
        **{column: f"max({column})" for column in hits_df.columns[2:]},
    )
    allowlist_df = project(
        lexicon.rows.filter("weight = 0"), [], word="spelling", is_harmless="true"
    )
    hits_by_text_df = aggregate(
        attach(best_hits_df, allowlist_df, ["word"]).filter("is_harmless IS NULL"),
        ["_text"],
        hits=f"sort_array(collect_list(struct({', '.join(hits_df.columns[1:])})))",
    )
    result_df = attach(first_block_df.drop("hits"), hits_by_text_df, ["_text"]).drop(
        "_text"
    )
    return extend(result_df, hits="coalesce(hits, array())")


def _map_lexicon_blocks(
    lexicon: MaterializedTable,
    block_bytes: int,
    process_block: Callable[[WorkerSingleton[Lexicon], int], DataFrame],
) -> list[DataFrame]:
    """Broadcast each ``lexicon`` block in turn and materialize its ``process_block`` result."""
    n_blocks = max(1, math.ceil(lexicon.n_bytes / block_bytes))
    results = []
    for block_index in range(n_blocks):
        block_df = lexicon.rows.filter(
            f"pmod(xxhash64(spelling), {n_blocks}) = {block_index}"
        )
        block = _broadcast_lexicon(block_df, block_df.select(*Term._fields).collect())
        results.append(materialize(process_block(block, block_index), "matches"))
        block.release()
    return results


def _broadcast_lexicon(
    df: DataFrame, entries: Sequence[Term]
) -> WorkerSingleton[Lexicon]:
    # Use plain tuples so that workers without this package can deserialize them.
    terms = [tuple(entry) for entry in entries if entry.weight]
    allowlist = [entry.spelling for entry in entries if not entry.weight]
    return WorkerSingleton(df.sparkSession, Lexicon, terms, allowlist)


def _compute_document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` rows containing each word (``text``), per ``original``."""
    lexicon = _broadcast_lexicon(examples_df, ())

    def count_batch(batch: pa.RecordBatch) -> list:
        words = lexicon.get().words(batch["text"])
        doc_indices, word_ids, _ = count_by_segment(words.owners, words.numbers)
        canonical_ids = batch["original"].dictionary_encode(null_encoding="encode")
        group_indices = canonical_ids.indices.to_numpy().astype(np.int64)
        group_word_keys, key_indices = np.unique(
            group_indices[doc_indices] << 32 | word_ids, return_inverse=True
        )
        bin_indices = (
            2 * key_indices + batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        )
        counts = np.bincount(bin_indices, minlength=2 * len(group_word_keys))
        decoded_words = words.vocabulary.take(group_word_keys & 0xFFFFFFFF)
        return [
            decoded_words,
            canonical_ids.dictionary.take(group_word_keys >> 32),
            counts[::2],
            counts[1::2],
        ]

    schema = "text string, original bigint, clean bigint, toxic bigint"
    return aggregate(
        map_slices(examples_df, count_batch, schema),
        ["text", "original"],
        **_LABEL_COUNT_AGGS,
    )


def _aggregate_term_counts(frequencies_df: DataFrame) -> DataFrame:
    """Return the total count ``n_uses`` and toxic count ``n_toxic`` for each term in ``text``.

    A term found in most of a group's texts under each of its labels is treated as copied or
    template content and counts once per label. Other terms count once per text containing them.
    """
    is_shared = " AND ".join(
        f"(2 * {label} > {label}_texts OR {label}_texts = 0)" for label in _LABELS
    )
    clean_expr, toxic_expr = (
        f"if({is_shared}, least({label}, 1), {label})" for label in _LABELS
    )
    return aggregate(
        frequencies_df,
        ["text"],
        n_uses=f"sum({clean_expr} + {toxic_expr})",
        n_toxic=f"sum({toxic_expr})",
    )


def _explode_stems(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per proper prefix whose length is in ``STEM_LENGTHS``."""
    exploded_df = extend(df, size=f"explode({literal_array(STEM_LENGTHS)})")
    return extend(
        exploded_df.filter("size < length(text)"), text="left(text, size)"
    ).drop("size")


def _select_toxic_terms(words_df: DataFrame, stems_df: DataFrame) -> DataFrame:
    """Select the words and stems that occur mostly in toxic texts and pass a significance test."""
    candidates_df = extend(words_df, is_stem="false").unionByName(
        extend(stems_df, is_stem="true")
    )
    counts_df, totals = materialize_with_totals(
        candidates_df.filter("n_uses > 2"),
        "terms",
        toxic_share="try_divide(sum(n_toxic), sum(n_uses))",
        n_tested="count(*)",
    )
    base_rate = totals["toxic_share"]
    if not base_rate or base_rate == 1:
        return create_local_dataframe(words_df.sparkSession, [], LEXICON_SCHEMA)
    # Log-likelihood ratio (half the G statistic). About one in n terms exceeds ln(n) by chance.
    llr_expr = " + ".join(
        f"if({n} = 0, 0, ({n}) * ln(({n}) / n_uses / {literal(expected_rate)}))"
        for n, expected_rate in (
            ("n_toxic", base_rate),
            ("n_uses - n_toxic", 1 - base_rate),
        )
    )
    significant_df = extend(
        counts_df, surprise=llr_expr, weight="n_toxic / (n_uses + 2)"
    ).filter(
        f"weight > {literal((1 + base_rate) / 2)} AND surprise > ln({totals['n_tested']} + 20)"
    )
    # Drop stems made redundant by a longer term, e.g. 'path' if it is only toxic in 'pathetic'.
    longer_terms_df = aggregate(
        _explode_stems(significant_df), ["text"], n_longer="max(n_toxic)"
    )
    selected_df = join_large(significant_df, longer_terms_df, ["text"], "left").filter(
        "NOT is_stem OR coalesce(n_longer, 0) < 0.9D * n_toxic"
    )
    return project(selected_df, ["weight", "is_stem"], spelling="text")
