"""Secret detection and redaction in Spark SQL, using a trigram index to prefilter regex scans."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions.sql import array, literal, quote
from panelcast.llm.corpus import select_texts
from panelcast.llm.formulas import let, prefix_scan
from panelcast.llm.sieve import bloom_filter_join
from panelcast.llm.trigrams import (
    POSTING_KEY,
    build_index,
    list_candidates,
    build_trigram_query,
    trigrams_of,
)
from panelcast.operators.relational import project

REDACTION_MARKER = "[REDACTED]"
_EMPTY_SPANS = (
    "CAST(array() AS array<struct<start bigint, rank int, end bigint, kind string>>)"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags capture ``group`` of ``pattern`` as a secret if it meets ``min_length``.

    The group must end where the match ends, and the pattern must not match the empty string.
    Spans cover the group. With ``whole_match`` they include its prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]+-{5}",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row of ``docs``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as 0-based code point offsets.
    Each rule yields its leftmost non-overlapping matches. Spans are sorted by start, with ties
    broken by the order of ``rules``.

    A pattern runs only on documents that satisfy its trigram query, or on all documents if it has
    none. ``index`` can be a precomputed ``trigrams.build_index`` result for these documents. If
    omitted, an index is built for the trigrams that the rules need.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are scanned
    independently, and texts are never truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    spans_df = _with_spans(select_texts(docs), rules, index)
    span = "named_struct('kind', span.kind, 'start', span.start, 'end', span.end)"
    return project(spans_df, ["doc_id"], spans=f"transform(spans, span -> {span})")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace the secrets that :func:`find_secrets` detects in ``text`` with ``marker``.

    Overlapping or adjacent spans merge into one marker, and ``n_chars`` is updated if present.
    All rows and other columns are preserved, and rows without secrets are unchanged.
    """
    spans_df = _with_spans(select_texts(docs, original="struct(*)"), rules, None)
    # UTF-32 is fixed-width, so a substring can be sliced without scanning the preceding text.
    next_start = "coalesce(get(spans, n + 1).start, length(wide) div 4 + 1)"
    gap = f"substring(wide, int(4 * reach + 1), int(4 * ({next_start} - reach)))"
    marker_and_gap = (
        f"decode(concat(encode({literal(marker)}, 'UTF-32'), {gap}), 'UTF-32')"
    )
    running_max_ends = prefix_scan("spans.end", "greatest(own, earlier)")
    segments = f"transform({running_max_ends}, (reach, n) -> if({next_start} > reach, {marker_and_gap}, ''))"
    suffix = let("wide", "encode(text, 'UTF-32')", f"array_join({segments}, '')")
    redacted = f"if(size(spans) > 0, left(text, int(spans[0].start)) || {suffix}, NULL)"
    overrides = {
        "text": "coalesce(redacted, original.text)",
        "n_chars": "coalesce(length(redacted), original.n_chars)",
    }
    columns = {
        name: overrides.get(name, f"original.{quote(name)}") for name in docs.columns
    }
    return project(project(spans_df, ["original"], redacted=redacted), [], **columns)


def _with_spans(
    df: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        f"candidates_{rank}": build_trigram_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query is not None
    }
    if index is None:
        index = build_index(df, set().union(*map(trigrams_of, index_queries.values())))
    flagged_df = bloom_filter_join(
        df, POSTING_KEY, list_candidates(index, index_queries), "left"
    )
    spans_per_rule = [
        f"if({name if name in index_queries else 'true'}, {_find_rule_spans(rule, rank)}, array())"
        for rank, (name, rule) in enumerate(zip(queries, rules))
    ]
    spans = f"sort_array(flatten({array([_EMPTY_SPANS, *spans_per_rule])}))"
    return project(flagged_df, df.columns, spans=spans)


def _find_rule_spans(rule: SecretRule, rank: int) -> str:
    """Build SQL for a rule's spans from cumulative lengths, as Spark reports no match offsets."""
    pattern = literal(rule.pattern)
    gaps = f"slice(split(text, {pattern}), 1, size(matches))"
    lengths = f"zip_with({gaps}, matches, (gap, match) -> bigint(length(gap) + length(match)))"
    span = (
        f"named_struct('start', stop - length(covered), 'rank', {rank},"
        f" 'end', stop, 'kind', {literal(rule.kind)})"
    )
    span_texts = "matches" if rule.whole_match else "secrets"
    spans = f"zip_with({prefix_scan(lengths, 'own + earlier')}, {span_texts}, (stop, covered) -> {span})"
    valid_spans = let(
        "secrets",
        f"regexp_extract_all(text, {pattern}, {rule.group})",
        f"filter({spans}, (span, n) -> length(secrets[n]) >= {rule.min_length})",
    )
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    return let("matches", matches, f"if(size(matches) = 0, array(), {valid_spans})")
