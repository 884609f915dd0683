"""Count the tokens in each document without generating token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    WorkerSingleton,
    map_text_column,
    collect_by_segment,
    map_slices,
    dictionary_encode,
    offsets_to_segment_ids,
    limit_arrow_batch_size,
    count_by_segment,
)
from panelcast.llm.byte_bpe import ByteLevelBpe, load_tokenizer
from panelcast.llm.corpus import TEXT, select_texts
from panelcast.operators.joins import join_large
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 * 2**20
_BYTES_PER_ENTRY = 16
_MAX_COMMON_PRE_TOKEN_LENGTH = 1_024


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    common_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``doc_id``, UTF-8 ``n_bytes`` and exact ``n_tokens`` for each row of ``docs``.

    BPE merges run once per distinct pre-token in the corpus, and the resulting piece counts are
    joined to the per-document pre-token frequencies. The most frequent pre-tokens, up to
    ``common_bytes`` in total, are broadcast for a map-side join. This avoids a shuffle for most
    rows and removes the hot keys from the join of the remaining pre-tokens.

    Null text is treated as empty and has no tokens. Duplicate rows and rows with a null id are
    counted independently, and texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)
    with limit_arrow_batch_size(docs.sparkSession):
        vocabulary_df = materialize(
            build_pre_token_vocabulary(docs, tokenizer), "pre-tokens"
        )
        common_lookup = WorkerSingleton(
            docs.sparkSession,
            pa.table,
            _collect_common_pre_tokens(vocabulary_df, common_bytes),
        )
        partial_counts_df = map_text_column(
            select_texts(docs, n_bytes=f"bigint(octet_length({TEXT}))"),
            lambda texts: _join_common_pre_tokens(
                texts, tokenizer.get(), common_lookup.get()
            ),
            "of_common bigint, rare array<struct<pre_token string, frequency int>>",
        )
        # Materialize a surrogate key for each row so that duplicate ids cannot become hot keys.
        frequencies_df = materialize(
            extend(partial_counts_df, row="monotonically_increasing_id()"),
            "frequencies",
        )
    rare_df = join_large(
        frequencies_df.selectExpr("row", "inline(rare)"), vocabulary_df, ["pre_token"]
    )
    rare_counts_df = aggregate(rare_df, ["row"], of_rare="sum(frequency * n_pieces)")
    joined_df = join_large(frequencies_df, rare_counts_df, ["row"], "left")
    return project(
        joined_df, ["doc_id", "n_bytes"], n_tokens="of_common + coalesce(of_rare, 0)"
    )


def build_pre_token_vocabulary(
    docs: DataFrame, tokenizer: WorkerSingleton[ByteLevelBpe]
) -> DataFrame:
    """Return each distinct ``pre_token`` in ``docs`` with ``n_occurrences`` and ``n_pieces``."""

    def count_occurrences(batch: pa.RecordBatch) -> list:
        pre_token_ids, distinct_pre_tokens = dictionary_encode(
            tokenizer.get().pre_tokens(batch["text"])[0]
        )
        return [distinct_pre_tokens, np.bincount(pre_token_ids)]

    def add_piece_counts(batch: pa.RecordBatch) -> list:
        pre_tokens = batch["text"].to_numpy(zero_copy_only=False)
        return [*batch.columns, list(map(tokenizer.get().count_pieces, pre_tokens))]

    partial_counts_df = map_slices(
        select_texts(docs).select("text"),
        count_occurrences,
        "text string, n_occurrences bigint",
    )
    return map_slices(
        aggregate(partial_counts_df, ["text"], n_occurrences="sum(n_occurrences)"),
        add_piece_counts,
        "pre_token string, n_occurrences bigint, n_pieces bigint",
    )


def _collect_common_pre_tokens(vocabulary_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the pre-tokens in the highest frequency buckets that together fit ``max_bytes``."""
    eligible_df = vocabulary_df.filter(
        f"octet_length(pre_token) <= {_MAX_COMMON_PRE_TOKEN_LENGTH}"
    )
    bucketed_df = extend(eligible_df, level="int(4 * log2(n_occurrences))")
    size_expr = f"sum(octet_length(pre_token) + {_BYTES_PER_ENTRY})"
    cutoff_level, total_bytes = -1, 0
    for level, n_bytes in sorted(
        aggregate(bucketed_df, ["level"], size=size_expr).collect(), reverse=True
    ):
        total_bytes += n_bytes
        if total_bytes > max_bytes:
            cutoff_level = level
            break
    return (
        bucketed_df.filter(f"level > {cutoff_level}")
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _join_common_pre_tokens(
    texts: pa.Array, tokenizer: ByteLevelBpe, common_lookup: pa.Table
) -> list:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""
    pre_tokens, offsets = tokenizer.pre_tokens(texts)
    pre_token_ids, distinct_pre_tokens = dictionary_encode(pre_tokens)
    doc_indices, pre_token_ids, frequencies = count_by_segment(
        offsets_to_segment_ids(offsets), pre_token_ids
    )
    n_pieces = _lookup_piece_counts(distinct_pre_tokens, common_lookup)[pre_token_ids]
    common_token_counts = np.bincount(
        doc_indices, frequencies * n_pieces, len(texts)
    ).astype(np.int64)
    is_rare = n_pieces == 0
    rare_pre_tokens = pa.StructArray.from_arrays(
        [
            distinct_pre_tokens.take(pre_token_ids[is_rare]),
            frequencies[is_rare].astype(np.int32),
        ],
        ["pre_token", "frequency"],
    )
    return [
        common_token_counts,
        collect_by_segment(doc_indices[is_rare], rare_pre_tokens, len(texts)),
    ]


def _lookup_piece_counts(
    distinct_pre_tokens: pa.Array, common_lookup: pa.Table
) -> np.ndarray:
    """Return ``n_pieces`` for each pre-token, or 0 if it is not in ``common_lookup``."""
    # Arrow rehashes the second argument on every call, so pass the smaller side there.
    indices = pc.index_in(common_lookup["pre_token"], distinct_pre_tokens)
    n_pieces = np.zeros(len(distinct_pre_tokens), np.int64)
    n_pieces[indices.drop_null().to_numpy()] = common_lookup["n_pieces"].filter(
        indices.is_valid()
    )
    return n_pieces
