"""Group near-duplicate documents using circulant MinHash, LSH banding and exact verification.

1. A single pass computes each row's shingle-set fingerprint and one bucket per band. Rows with
   identical sets are deduplicated to one numbered *node*, so neither a text nor an id becomes a
   hot key, however often it is repeated.
2. A bucket's *leader* is its smallest node, and all buckets of one leader form a *neighbourhood*.
   Near duplicates share many buckets but few neighbourhoods, so their shingle sets are shuffled
   only a few times.
3. :mod:`panelcast.llm.crowds` verifies each neighbourhood's candidate pairs against the full sets.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    WorkerSingleton,
    map_text_column,
    limit_arrow_batch_size,
)
from panelcast.llm.components import connected_components
from panelcast.llm.corpus import DOCUMENT_KEY, TEXT_HASH, among, select_texts, without
from panelcast.llm.crowds import SHINGLES_PER_WEIGHT, find_verified_edges, with_shingles
from panelcast.llm.minhash import (
    CirculantMinHash,
    count_required_bands,
    build_shingle_sets,
)
from panelcast.llm.sieve import bloom_filter_join
from panelcast.operators.joins import HOT_KEYS, N_SALT_BUCKETS, attach, join_large
from panelcast.operators.relational import aggregate, extend, over_clause, project
from panelcast.sources.scratch import (
    materialize,
    materialize_result,
    materialize_with_totals,
    measure,
)

# A task compares at most two blocks of about this many documents.
DOCUMENTS_PER_BLOCK = 768
# Sampling for hot buckets affects only partitioning, never the results.
_PROBE_SAMPLE_MODULUS = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold_pct: int = 80,
    seed: int = 0,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity >= ``threshold_pct``.

    Every candidate pair is verified against the full shingle sets. A pair exactly at the threshold
    is missed with probability 1e-6, and more similar pairs far less often.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its connected component), ``kept`` (whether that is its own id) and ``text_hash``. Null
    or blank text has no shingles and no edges. A row without an id has no edges and no component,
    and is kept. Rows with the same id share a component. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    if not 50 <= threshold_pct <= 100:
        raise ValueError(
            f"Near duplicates are 50 to 100 percent alike, not {threshold_pct}"
        )

    def build_groups() -> DataFrame:
        indexed_sketches = extend(
            _compute_sketches(docs, threshold_pct, seed),
            node="monotonically_increasing_id()",
        )
        sketches, totals = materialize_with_totals(
            indexed_sketches, "sketches", n_cells="coalesce(sum(size(buckets)), 0)"
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        flagged_sketches = attach(
            valid_sketches,
            _find_duplicate_fingerprints(valid_sketches),
            ["fingerprint"],
        )
        exact_edges = project(flagged_sketches, [], one="doc_id", other="first_id")
        nodes = flagged_sketches.filter("first_node IS NULL OR first_node = node")
        members = _build_neighbourhoods(nodes, totals["n_cells"])
        fuzzy_edges = _find_duplicate_edges(
            docs, nodes, members, threshold_pct, block_documents
        )
        components = connected_components(
            exact_edges.unionByName(fuzzy_edges)
        ).withColumnRenamed("node", "doc_id")
        return project(
            attach(
                sketches.drop("buckets", "fingerprint", "node"), components, ["doc_id"]
            ),
            ["doc_id", "n_shingles"],
            component_id="coalesce(component, doc_id)",
            kept="component IS NULL",
            text_hash="text_hash",
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_groups, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` keeps, unchanged.

    Kept rows are also deduplicated by id and text.
    """
    groups = find_near_duplicate_groups(docs, threshold_pct)
    kept_counts = aggregate(
        groups.filter("kept"), ["doc_id", "text_hash"], n_rows="count(*)"
    )
    duplicate_keys = measure(
        kept_counts.filter("n_rows > 1").drop("n_rows"), "repeated"
    )
    dropped_keys = project(groups.filter("NOT kept"), ["doc_id", "text_hash"])
    unique_docs = without(docs, dropped_keys.unionByName(duplicate_keys.rows))
    if not duplicate_keys.n_rows:
        return unique_docs
    return unique_docs.union(
        among(docs, duplicate_keys.rows).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(docs: DataFrame, threshold_pct: int, seed: int) -> DataFrame:
    hasher = WorkerSingleton(
        docs.sparkSession,
        CirculantMinHash,
        count_required_bands(threshold_pct / 100),
        seed,
    )

    def sketch_batch(batch: pa.Array) -> list[list]:
        shingle_sets = build_shingle_sets(batch)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            list(map(hasher.get().buckets, shingle_sets)),
        ]

    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return map_text_column(
        select_texts(docs, text_hash=TEXT_HASH), sketch_batch, schema
    )


def _find_duplicate_fingerprints(sketches: DataFrame) -> DataFrame:
    """Return each duplicated ``fingerprint`` with its row count and minimum id and node."""
    min_exprs = {"first_id": "min(doc_id)", "first_node": "min(node)"}
    return aggregate(sketches, ["fingerprint"], **min_exprs, n_rows="count(*)").filter(
        "n_rows > 1"
    )


def _build_neighbourhoods(sketches: DataFrame, n_bucket_rows: int) -> DataFrame:
    """Return one row per ``leader`` and member ``node``, with the member's ``weight`` in a block.

    The ``n_bucket_rows`` (document, bucket) pairs dominate this job's shuffle volume and are
    shuffled only once. Hot buckets too large for one task are detected up front from a sample of
    the documents; they are salted, and their leaders are broadcast.
    """
    weight_expr = f"ceil(n_shingles / {SHINGLES_PER_WEIGHT})"
    bucket_rows = project(
        sketches, ["node"], weight=weight_expr, bucket="explode(buckets)"
    )
    sample = bucket_rows.filter(f"xxhash64(node) % {_PROBE_SAMPLE_MODULUS} = 0")
    sample_counts = aggregate(sample, ["bucket"], n="count(*)")
    hot_threshold = (
        max(n_bucket_rows // HOT_KEYS, N_SALT_BUCKETS) // _PROBE_SAMPLE_MODULUS
    )
    hot_rows = attach(
        bucket_rows, sample_counts.filter(f"n > {hot_threshold}"), ["bucket"], "inner"
    )
    salted = extend(
        attach(
            bucket_rows,
            aggregate(hot_rows, ["bucket"], hot_leader="min(node)"),
            ["bucket"],
        ),
        salt=f"if(hot_leader IS NULL, 0, pmod(hash(node), {N_SALT_BUCKETS}))",
    )
    bucket_window = over_clause(["bucket", "salt"])
    members = project(
        salted,
        ["node", "weight"],
        leader=f"coalesce(hot_leader, if(count(*) {bucket_window} > 1, min(node) {bucket_window}, NULL))",
    )
    return materialize(
        members.filter("leader IS NOT NULL").distinct(), "neighbourhoods"
    )


def _find_duplicate_edges(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    threshold_pct: int,
    block_documents: int,
) -> DataFrame:
    """Load the shingle sets of ``members`` and return verified edges between document ids."""
    candidate_nodes = join_large(
        nodes, members.select("node").distinct(), ["node"], "left_semi"
    )
    candidate_keys = materialize(
        project(candidate_nodes, ["node", "n_rows"], key=DOCUMENT_KEY), "wanted"
    )
    candidate_docs = bloom_filter_join(
        select_texts(docs, text_hash=TEXT_HASH), DOCUMENT_KEY, candidate_keys, "inner"
    )
    candidate_sets = materialize(
        with_shingles(candidate_docs.select("node", "n_rows", "text")), "candidates"
    )
    # The join returns every copy of a duplicated row, so deduplicate those matches.
    unique_sets, duplicate_sets = (
        candidate_sets.filter(f"n_rows IS {null_check}").drop("n_rows")
        for null_check in ("NULL", "NOT NULL")
    )
    shingle_sets = unique_sets.union(duplicate_sets.distinct())
    edges = find_verified_edges(members, shingle_sets, threshold_pct, block_documents)
    doc_id_lookup = measure(
        project(candidate_keys, ["node"], doc_id="key.doc_id"), "ids"
    )
    for endpoint in ("one", "other"):
        joined = attach(
            edges.withColumnRenamed(endpoint, "node"), doc_id_lookup, ["node"], "inner"
        )
        edges = joined.drop("node").withColumnRenamed("doc_id", endpoint)
    return edges
