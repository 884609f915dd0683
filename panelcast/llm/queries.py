"""Queries that run each operator with production settings on the full tables in a directory.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. Results
are reports with one row per page, document or chunk, with large outputs replaced by digests.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import is_one_of, literal_array
from panelcast.llm.alignment import align_tokens
from panelcast.llm.corpus import read_documents, read_table
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.divergence import audit_sources
from panelcast.llm.mixing import plan_mixture
from panelcast.llm.near_duplicates import find_near_duplicate_groups
from panelcast.llm.packing import pack_documents
from panelcast.llm.pseudonyms import pseudonymize
from panelcast.llm.quality import evaluate_quality
from panelcast.llm.secret_scan import BASE_RULES, RULES, find_secrets
from panelcast.llm.sharding import shard_documents
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.token_links import score_links
from panelcast.llm.toxicity import ToxicityModel
from panelcast.llm.url_filter import RULE_SCHEMA, evaluate_urls
from panelcast.operators.relational import extend, project, create_local_dataframe
from panelcast.sources import files

log = logging.getLogger(__name__)

# The crawl policy: action, host and path.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NEAR_DUPLICATE_PERCENT = 85
BASE_QUALITY_RULES = ("too_short", "repetitive")
IDS_DIGEST = {"ids_crc32": "crc32(ids)"}
N_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 1_024
# Weights are assigned to sources round-robin. The mixture is MIX_FACTOR times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_FACTOR = 1.5

# Spark redacts settings with 'secret' in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.panelcast.pseudonyms.secret"
PUBLIC_PSEUDONYM_KEY = "a public key for trial runs"

_IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and the results for its aliases.

    An optional ``redirects`` table (``url``, ``target``) supplements the pages' own links.
    """
    rules = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    has_redirects = files.exists(spark, f"{data_dir}/redirects.parquet")
    redirects = read_table(spark, data_dir, "redirects") if has_redirects else None
    return evaluate_urls(read_table(spark, data_dir, "pages"), rules, redirects)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_PERCENT
    )
    return groups.drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and its rule-level and source-level filter results."""
    return project(
        evaluate_quality(read_documents(spark, data_dir)),
        [
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed=f"arrays_overlap(failed_rules, {literal_array(BASE_QUALITY_RULES)})",
        kept="kept",
        failed_rules="array_join(failed_rules, ',')",
        host_failure_rate="host_failure_rate",
        host_blocked="host_blocked",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a CRC of its ids."""
    return pack_documents(read_documents(spark, data_dir), payload=IDS_DIGEST)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pseudonymized texts and PII counts, using the key in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "Anyone can undo these pseudonyms: %s is not set", PSEUDONYM_KEY_SETTING
        )
    return pseudonymize(read_documents(spark, data_dir), key or PUBLIC_PSEUDONYM_KEY)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``law`` records that shards are balanced primarily by bytes. Adding shards requires a new plan,
    so ``grown_shard`` is always null.
    """
    digest = {"text_crc32": "crc32(text)"}
    return project(
        shard_documents(read_documents(spark, data_dir), N_SHARDS, payload=digest),
        ["doc_id", "size", "text_crc32"],
        law="'bytes'",
        shard="shard",
        slot="slot",
        grown_shard="int(NULL)",
        n_tokens="n_tokens",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for the base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: str) -> str:
        formatted_span = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans}, span -> {formatted_span}), ',')"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, span -> {is_one_of('span.kind', kinds)})"

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return project(
        find_secrets(read_documents(spark, data_dir), rules),
        ["doc_id"],
        **{f"n_{kind}": f"bigint(size({filter_spans(kind)}))" for kind in base_kinds},
        base_sha256=f"sha2({format_spans(filter_spans(*base_kinds))}, 256)",
        spans=format_spans("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third's labels from training."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs, labels.filter(f"NOT ({_IS_HELD_OUT})"))
    scored_df = extend(
        model.score(docs),
        held_out=_IS_HELD_OUT,
        predicted=f"int(score >= {TOXICITY_THRESHOLD}D)",
    )
    return project(
        scored_df,
        [
            "doc_id",
            "held_out",
            "score",
            "predicted",
            "n_hits",
            "n_misspelt",
            "n_mentioned",
        ],
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return project(
        find_contamination(read_documents(spark, data_dir), benchmark),
        ["doc_id", "n_words", "n_hit"],
        n_items="bigint(size(items))",
        items_sha256="sha2(array_join(items, ','), 256)",
        contaminated="contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_documents(spark, data_dir))
    return extend(counts, over_limit=f"n_tokens > {TOKEN_LIMIT}")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise term divergence between sources and each source's distinctive terms."""
    return audit_sources(read_documents(spark, data_dir))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score the links by frequency."""
    aligned_df = align_tokens(read_documents(spark, data_dir))
    hashed_df = extend(
        aligned_df, groups_sha256="if(n_groups = 0, '', sha2(groups, 256))"
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return project(
        score_links(hashed_df.drop("groups")), ["doc_id", *count_cols, "groups_sha256"]
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count in the training mixture, using ``SOURCE_WEIGHTS``."""
    plan = plan_mixture(read_documents(spark, data_dir), SOURCE_WEIGHTS, MIX_FACTOR)
    return plan.drop("text_hash")


QUERIES = (
    url_verdicts,
    near_duplicates,
    quality_verdicts,
    packing_plan,
    pseudonymized_documents,
    shard_plan,
    secret_report,
    toxicity_scores,
    contamination_report,
    token_counts,
    source_divergence,
    token_alignment,
    source_mixture,
)
