"""Benchmark decontamination: detect and remove documents that contain benchmark passages."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    map_text_column,
    collect_by_segment,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    limit_arrow_batch_size,
    count_by_segment,
    to_utf8_buffer,
)
from panelcast.llm.corpus import DOCUMENT_KEY, TEXT, TEXT_HASH, select_texts, without
from panelcast.llm.wu_manber import WuManber
from panelcast.operators.joins import attach
from panelcast.operators.relational import aggregate, extend, project, union_all
from panelcast.sources.scratch import materialize, measure

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 16 * 2**20

_SPACE, _END_OF_TEXT = ord(" "), 0
# A word is a run of ASCII letters (lowercased), digits and non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_SEARCH_SCHEMA = (
    "n_words long, spans array<struct<start long, end long>>, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search ``docs`` for every n-gram of ``window_words`` words in the ``benchmark`` texts.

    Shorter items are matched whole. ASCII case and punctuation are ignored. The benchmark is
    hash-partitioned into blocks of about ``block_bytes``, which are broadcast and matched one at a
    time, so document texts are never shuffled.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, the matched word
    ``spans``, their word count ``n_hit``, the matched ``item_id``s as sorted strings in ``items``,
    and ``contaminated``: whether matches cover at least ``threshold_percent`` of the words.

    Null texts in either input have no words. An item with a null id still matches, but is not
    listed. Duplicate items count once. Duplicate documents and those with a null id are evaluated
    independently, and texts are never truncated. Other columns are ignored, and empty ``docs``
    yields no rows.
    """
    texts = select_texts(docs, text_hash=TEXT_HASH)
    benchmark_texts = project(benchmark, [], item_id="string(item_id)", text=TEXT)
    items = measure(benchmark_texts.distinct(), "items")
    n_blocks = max(1, math.ceil(items.n_bytes / block_bytes))

    def search_block(block_id: int, condition: str) -> DataFrame:
        block_items = items.rows.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        )
        index = WorkerSingleton(
            docs.sparkSession, _WindowIndex, block_items.toArrow(), window_words
        )
        block_hits = map_text_column(
            texts, lambda batch: index.get().search(batch), _SEARCH_SCHEMA
        )
        with limit_arrow_batch_size(docs.sparkSession):
            materialized = materialize(block_hits.filter(condition), "hits")
        index.release()
        return materialized

    hits = search_block(0, "true")
    if n_blocks > 1:
        extra_hits = union_all(
            search_block(block_id, "size(spans) > 0") for block_id in range(1, n_blocks)
        )
        hits = _merge_hits(hits, extra_hits)
    # Spans from different blocks can overlap, so count only words past the furthest end so far.
    merge_expr = """named_struct('reach', greatest(so_far.reach, span.end),
        'words', so_far.words + greatest(0, span.end - greatest(span.start, so_far.reach)))"""
    initial_state = "named_struct('reach', 0L, 'words', 0L)"
    hit_counts = project(
        hits,
        ["doc_id", "text_hash", "n_words", "spans"],
        n_hit=f"aggregate(spans, {initial_state}, (so_far, span) -> {merge_expr}).words",
        items="sort_array(array_distinct(array_compact(items)))",
    )
    return extend(
        hit_counts,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving the rest unchanged."""
    return without(docs, find_contamination(docs, benchmark).filter("contaminated"))


def _merge_hits(hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    extra_by_document = aggregate(
        extend(extra_hits, document=DOCUMENT_KEY),
        ["document"],
        more_spans="flatten(collect_set(spans))",
        more_items="flatten(collect_set(items))",
    )
    return extend(
        attach(extend(hits, document=DOCUMENT_KEY), extra_by_document, ["document"]),
        spans="sort_array(concat(spans, coalesce(more_spans, array())))",
        items="concat(items, coalesce(more_items, array()))",
    )


class _WordBuffer:
    """Normalized texts in one byte string, with exactly one space before and after each word.

    Word k of text t lies between ``spaces[bounds[t] + k]`` and the next space. Each text ends in a
    sentinel byte that occurs in no pattern, so matches never cross text boundaries.
    """

    def __init__(self, batch: pa.Array):
        padded, byte_offsets = to_utf8_buffer(
            pc.binary_join_element_wise(" ", batch, "  ", "")
        )
        normalized = np.frombuffer(
            bytearray(padded).translate(_NORMALIZATION_TABLE), np.uint8
        )
        normalized[byte_offsets[1:] - 1] = _END_OF_TEXT
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= normalized[:-1] != _SPACE
        keep_mask[:1] = True
        normalized = normalized[keep_mask]
        self.data = normalized.tobytes()
        self.spaces = np.flatnonzero(normalized == _SPACE)
        ends = np.searchsorted(self.spaces, np.flatnonzero(normalized == _END_OF_TEXT))
        self.bounds = np.concatenate([[0], ends])
        self.counts = np.diff(self.bounds) - 1


class _WindowIndex:
    """An inverted index from the distinct n-grams of a benchmark block to their items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _WordBuffer(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window_words)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = offsets_to_segment_ids(sizes_to_offsets(n_windows))
        first_words = ranges(words.bounds[:-1], n_windows)
        starts = words.spaces[first_words]
        ends = words.spaces[first_words + lengths[item_indices]] + 1
        digests = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(words.data[start:end])
                for start, end in zip(starts, ends)
            ),
            np.uint64,
        )
        order = np.argsort(digests)
        self._owner_bounds = np.append(find_run_starts(digests[order]), len(order))
        self._owners = item_indices[order]
        self._item_ids = items["item_id"].combine_chunks()
        patterns = order[self._owner_bounds[:-1]]
        self._lengths = lengths[item_indices[patterns]]
        self._matcher = WuManber(words.data, starts[patterns], ends[patterns])

    def search(self, batch: pa.Array) -> list:
        """Return each text's word count, matched word spans and matched item ids."""
        words = _WordBuffer(batch)
        positions, patterns = self._matcher.search(words.data)
        first_words = np.searchsorted(words.spaces, positions)

        start_counts = np.bincount(first_words, minlength=len(words.spaces))
        end_counts = np.bincount(
            first_words + self._lengths[patterns], minlength=len(words.spaces)
        )
        span_bounds = np.flatnonzero(
            np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
        )
        span_docs = np.searchsorted(words.bounds, span_bounds[::2], "right") - 1
        doc_offsets = words.bounds[span_docs]
        spans = pa.StructArray.from_arrays(
            [span_bounds[::2] - doc_offsets, span_bounds[1::2] - doc_offsets],
            ["start", "end"],
        )

        hit_docs, patterns, _ = count_by_segment(
            np.searchsorted(words.bounds, first_words, "right") - 1, patterns
        )
        starts = self._owner_bounds[patterns]
        n_items = self._owner_bounds[patterns + 1] - starts
        hit_docs, item_indices, _ = count_by_segment(
            np.repeat(hit_docs, n_items), self._owners[ranges(starts, n_items)]
        )
        return [
            words.counts,
            collect_by_segment(span_docs, spans, len(batch)),
            collect_by_segment(hit_docs, self._item_ids.take(item_indices), len(batch)),
        ]
