"""Align two tokenizations of the same text by byte offset.

Each text is split into *chunks* at fixed byte offsets, which may fall inside a token or character.
Each chunk becomes a :class:`Fragment`, and merging a text's fragments yields its alignment groups.
Most texts fit in one chunk and are aligned without a shuffle. The chunks of a long text are
tokenized in separate tasks, and their fragments are merged by tree reduction.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    map_text_column,
    map_slices,
    to_utf8_buffer,
)
from panelcast.llm.byte_bpe import (
    ByteLevelBpe,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from panelcast.llm.corpus import select_texts
from panelcast.llm.fragments import Fragment, Groups, Tokens
from panelcast.llm.piece_bpe import DEFAULT_MODEL, PieceBpe
from panelcast.llm.token_links import count_links, pack_links
from panelcast.operators.relational import extend, union_all
from panelcast.sources.scratch import materialize, materialize_with_totals

CHUNK_BYTES = 32 * 2**10
FAN_IN = 16

# Both tokenizers reset at a space that follows a non-whitespace character. Each chunk includes
# context up to such a *safe split point* on both sides, so its tokens match those of the full text.
_SAFE_SPLIT_PATTERN = re.compile(
    rb"(?<=[!-\xff])(?<!\xc2.)(?<![\xe1-\xe3][\x80\x81\x9a\xa0].) "
)
_SAFE_SPLIT_SEARCH_BYTES = 512

_CHUNK_POSITION_COLUMNS = ("doc_id", "row", "index", "n_chunks")
_CHUNK_POSITION_SCHEMA = ", ".join(f"{name} bigint" for name in _CHUNK_POSITION_COLUMNS)
_FRAGMENT_SCHEMA = f"{_CHUNK_POSITION_SCHEMA}, has_cut boolean, is_exact boolean, parts array<array<int>>"
_ALIGNED_SCHEMA = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    groups string, links binary"""


def align_tokens(
    docs: DataFrame,
    byte_level_file: str | None = None,
    sentencepiece_file: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Split each text's byte-level tokens (A) and SentencePiece tokens (B) into aligned groups.

    Both tokenizers encode the text with a leading space and treat special tokens as plain text.

    Returns one row per row of ``docs``: ``doc_id``; the token counts ``n_a`` and ``n_b``;
    ``n_groups`` and the serialized ``groups``, e.g. ``1,2|7;3|8,9``; and ``n_links`` with the
    packed ``links``, which can be decoded with :mod:`panelcast.llm.token_links`.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers has no
    tokens or groups. Duplicate rows and rows with a null id are aligned independently. Texts are
    never truncated, and ``chunk_bytes`` and ``fan_in`` do not affect the result. Other columns are
    ignored, and empty input produces no rows.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "A chunk has at least one byte, and a node of the tree two children"
        )
    model = resolve_tokenizer_path(sentencepiece_file, DEFAULT_MODEL).read_bytes()
    aligner = WorkerSingleton(
        docs.sparkSession, Aligner, read_tokenizer_definition(byte_level_file), model
    )
    texts_df = extend(select_texts(docs), text="if(text = '', '', ' ' || text)")
    is_long = f"octet_length(text) > {chunk_bytes}"

    def align_short_texts(texts: pa.Array) -> list:
        spans = [(0, size) for size in pc.binary_length(texts).to_pylist()]
        return aligner.get().describe(aligner.get().fragments(texts, spans))

    def align_chunks(batch: pa.RecordBatch) -> list:
        fragments = aligner.get().fragments(batch["text"], batch["span"].to_pylist())
        return [
            *batch.select(_CHUNK_POSITION_COLUMNS).columns,
            *_fragments_to_columns(fragments).values(),
        ]

    def finalize_alignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = aligner.get().describe(_fragments_from_columns(batch))
            names = [field.split()[0] for field in _ALIGNED_SCHEMA.split(",")]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *names])

    aligned_dfs = [
        map_text_column(
            texts_df.filter(f"NOT {is_long}"), align_short_texts, _ALIGNED_SCHEMA
        )
    ]
    # Materialize a unique row id for each long text to use as the grouping key for its chunks.
    long_texts_df = extend(
        texts_df.filter(is_long), row="monotonically_increasing_id()"
    )
    chunks_df, totals = materialize_with_totals(
        map_slices(
            long_texts_df,
            lambda batch: _split_into_chunks(batch, chunk_bytes),
            f"{_CHUNK_POSITION_SCHEMA}, span array<bigint>, text string",
        ),
        "chunks",
        most="coalesce(max(n_chunks), 0)",
    )
    fragments_df = map_slices(
        chunks_df.repartition("row", "index"), align_chunks, _FRAGMENT_SCHEMA
    )
    for merged_df in _tree_reduce_fragments(fragments_df, totals["most"], fan_in):
        aligned_dfs.append(
            merged_df.mapInArrow(
                finalize_alignments, f"doc_id bigint, {_ALIGNED_SCHEMA}"
            )
        )
    return union_all(aligned_dfs)


class Aligner:
    """Token aligner built from a ``tokenizers`` JSON definition and SentencePiece model bytes."""

    def __init__(self, definition: str, model: bytes):
        config = json.loads(definition)
        byte_bpe = ByteLevelBpe(json.dumps(config | {"added_tokens": []}))
        piece_bpe = PieceBpe(model)
        vocabs = (byte_bpe.spellings(config["model"]["vocab"]), piece_bpe.spellings)
        self._tokenizers = (byte_bpe, piece_bpe)
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        token_ids = range(max(map(len, vocabs)))
        self._written = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in ",|;"]
        )
        self._packer = zstandard.ZstdCompressor(level=1)

    def fragments(
        self, texts: pa.Array, spans: Sequence[Sequence[int]]
    ) -> list[Fragment]:
        """Build one fragment per text from the tokens that end within its byte span."""
        a, b = (list(self._tokens(side, texts, spans)) for side in range(2))
        return [
            (
                Fragment.of(Tokens(a_ids, b_ids), a_ends, b_ends)
                if a_is_exact and b_is_exact
                else Fragment(is_exact=False)
            )
            for (a_ids, a_ends, a_is_exact), (b_ids, b_ends, b_is_exact) in zip(a, b)
        ]

    def describe(self, fragments: Sequence[Fragment]) -> list[list]:
        """Build the ``_ALIGNED_SCHEMA`` columns from fragments that each cover a full text."""
        rows = []
        for groups in map(Fragment.groups, fragments):
            pairs, counts = count_links(groups)
            sizes = (
                len(groups.a),
                len(groups.b),
                len(groups.a_sizes),
                int(counts.sum()),
            )
            rows.append(
                (*sizes, self._write(groups), pack_links(pairs, counts, self._packer))
            )
        return list(map(list, zip(*rows)))

    def _tokens(
        self, side: int, texts: pa.Array, spans: Sequence[Sequence[int]]
    ) -> Iterator:
        """Yield each text's in-span token ids and end offsets, and whether the text round-trips."""
        ids, bounds = self._tokenizers[side].encode(texts)
        token_bytes = self._spellings[side].take(ids)
        offsets = np.frombuffer(token_bytes.buffers()[1], np.int32, len(ids) + 1)
        decoded = pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(offsets[bounds]), token_bytes.buffers()[2]],
        )
        exact_flags = pc.equal(decoded, texts.cast(pa.binary())).to_pylist()
        for (start, end), span, is_exact in zip(pairwise(bounds), spans, exact_flags):
            end_offsets = offsets[start + 1 : end + 1] - offsets[start]
            in_span = slice(*end_offsets.searchsorted(span, "right"))
            yield ids[start:end].view(np.int32)[in_span], end_offsets[in_span], is_exact

    def _write(self, groups: Groups) -> str:
        """Serialize the groups in order by looking up each token id with its trailing separator."""
        a_offsets = sizes_to_offsets(groups.a_sizes)
        b_offsets = sizes_to_offsets(groups.b_sizes)
        codes = np.empty(len(groups.a) + len(groups.b), np.int32)
        codes[np.arange(len(groups.a)) + b_offsets[:-1].repeat(groups.a_sizes)] = (
            3 * groups.a
        )
        codes[np.arange(len(groups.b)) + a_offsets[1:].repeat(groups.b_sizes)] = (
            3 * groups.b
        )
        codes[a_offsets[1:] + b_offsets[:-1] - 1] += 1
        codes[a_offsets[1:] + b_offsets[1:] - 1] += 2
        return str(to_utf8_buffer(self._written.take(codes))[0][:-1], "ascii")


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> list:
    """Split texts into chunks, each a byte ``span`` within a ``text`` between safe split points.

    A boundary with no safe split point nearby is skipped, since that segment can only be tokenized
    as a whole.
    """
    rows = []
    for doc in batch.to_pylist():
        data = doc["text"].encode()
        boundaries = [(0, 0, 0)]
        for offset in range(chunk_bytes, len(data), chunk_bytes):
            before = _SAFE_SPLIT_PATTERN.search(
                data,
                max(0, offset - min(chunk_bytes, _SAFE_SPLIT_SEARCH_BYTES)),
                offset + 1,
            )
            if before and (
                after := _SAFE_SPLIT_PATTERN.search(
                    data, offset, offset + _SAFE_SPLIT_SEARCH_BYTES
                )
            ):
                boundaries.append((before.start(), offset, after.start()))
        boundaries.append((len(data),) * 3)
        for index, ((start, span_start, _), (_, span_end, end)) in enumerate(
            pairwise(boundaries)
        ):
            position = (doc["doc_id"], doc["row"], index, len(boundaries) - 1)
            rows.append(
                (
                    *position,
                    [span_start - start, span_end - start],
                    data[start:end].decode(),
                )
            )
    return list(map(list, zip(*rows)))


def _tree_reduce_fragments(
    level_df: DataFrame, max_chunks: int, fan_in: int
) -> Iterator[DataFrame]:
    """Merge ``fan_in`` adjacent fragments at a time, yielding the texts completed at each level."""

    def merge_fragments(siblings: pa.Table) -> pa.Table:
        ordered = siblings.sort_by("index")
        merged = sum(_fragments_from_columns(ordered), Fragment())
        keys = {name: ordered[name][:1] for name in ("doc_id", "row")}
        parent_position = {
            "index": ordered["parent"][:1],
            "n_chunks": ordered["n_parents"][:1],
        }
        return pa.table(keys | parent_position | _fragments_to_columns([merged]))

    while max_chunks:
        nodes_df = extend(
            level_df,
            parent=f"index div {fan_in}",
            n_parents=f"ceil(n_chunks / {fan_in})",
        )
        level_df = nodes_df.groupBy("row", "parent").applyInArrow(
            merge_fragments, _FRAGMENT_SCHEMA
        )
        if max_chunks <= fan_in:
            yield level_df
            return
        level_df = materialize(level_df, "fragments")
        max_chunks = -(-max_chunks // fan_in)
        yield level_df.filter("n_chunks = 1")
        level_df = level_df.filter("n_chunks > 1")


def _fragments_to_columns(fragments: Sequence[Fragment]) -> dict[str, pa.Array]:
    parts = [
        [
            part.astype(np.int32, copy=False)
            for part in (*frag.prefix, *frag.closed, *frag.suffix)
        ]
        for frag in fragments
    ]
    return {
        "has_cut": pa.array([frag.has_cut for frag in fragments]),
        "is_exact": pa.array([frag.is_exact for frag in fragments]),
        "parts": pa.array(parts, pa.list_(pa.list_(pa.int32()))),
    }


def _fragments_from_columns(batch: pa.Table | pa.RecordBatch) -> list[Fragment]:
    parts_per_row = (
        [part.values.to_numpy() for part in parts] for parts in batch["parts"]
    )
    flags_per_row = zip(batch["has_cut"].to_pylist(), batch["is_exact"].to_pylist())
    return [
        Fragment(Tokens(*parts[:2]), Groups(*parts[2:6]), Tokens(*parts[6:]), *flags)
        for parts, flags in zip(parts_per_row, flags_per_row)
    ]
