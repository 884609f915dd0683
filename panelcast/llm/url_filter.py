"""Rule-based URL filtering that propagates blocks to redirect and canonical-link aliases."""

import string

from pyspark.sql import DataFrame

from panelcast.functions.sql import literal
from panelcast.llm.components import connected_components
from panelcast.llm.formulas import let
from panelcast.operators.joins import attach
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize, measure

RULE_SCHEMA = "action string, host string, path string"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = literal(r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?")
_DEFAULT_PORT_PATTERN = literal(r":(?:80|443)\z")
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = literal(r"^(?:utm_\w+|fbclid|gclid)=|^\z")

# Captures <link> and <meta> tags. Comments and scripts are matched only to skip their contents.
_TAG_PATTERN = literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_TARGET_PATTERN = literal(
    r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
)
_REFRESH_TARGET_PATTERN = literal(
    r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']+)"""
)


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has an ``action`` ('allow' or 'block'), a ``host`` and a ``path``. A rule matches URLs
    on its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence, and ties go to 'allow'.

    URLs are aliases if they differ only in scheme, default port, fragment or tracking parameters,
    or if a chain of canonical links, refresh tags and ``redirects`` (``url``, ``target``) connects
    them, even through uncrawled URLs. A URL with no matching rule is blocked if a rule blocks any
    of its aliases. An explicitly allowed URL stays allowed, but this does not extend to its aliases.

    Returns one row per row of ``pages``, including duplicates: ``page_id``, ``host``, ``path``, the
    matching ``rule``, the ``verdict``, the smallest normalized alias URL as ``alias_group``, and
    the ``inherited_rule`` that blocked it through an alias. A URL that is null or has no '://' has
    an empty host and path, no aliases, and is allowed. Null ``html`` has no links, and URLs and
    pages are never truncated. Empty input returns no rows. Extra columns are ignored, as are rules
    without a host or a valid action.
    """
    typed_pages = project(pages, ["page_id"], url="string(url)", html="string(html)")
    crawled = materialize(
        project(
            typed_pages, ["page_id", "url"], targets=_extract_redirect_targets("html")
        ),
        "pages",
    )
    links = project(crawled, ["url"], target="explode(targets)")
    if redirects is not None:
        links = links.unionByName(project(redirects, ["url", "target"]))
    links = materialize(
        project(links, ["url"], target=_resolve_url("url", "target")), "links"
    )
    edges = project(
        links, [], one=_normalize_url("url"), other=_normalize_url("target")
    )
    aliases = project(connected_components(edges), ["component"], address="node")

    linked_urls = project(links, [], url="explode(array(url, target))").distinct()
    urls = project(crawled, ["page_id", "url"], is_page="true").unionByName(
        linked_urls, True
    )
    parsed_urls = project(
        urls,
        ["page_id", "is_page"],
        host=_extract_host("url"),
        path=_part("url", 2),
        address=_normalize_url("url"),
    )
    with_aliases = attach(_with_matching_rule(parsed_urls, rules), aliases, ["address"])
    evaluated = materialize(
        extend(with_aliases, alias_group="coalesce(component, address)"), "judged"
    )
    blocked_groups = aggregate(
        evaluated.filter("action = 'block'"), ["alias_group"], blocked_by="min(rule)"
    )
    return project(
        attach(evaluated.filter("is_page"), blocked_groups, ["alias_group"]),
        ["page_id", "host", "path", "rule"],
        verdict="coalesce(action, if(blocked_by IS NULL, 'allow', 'block'))",
        alias_group="alias_group",
        inherited_rule="if(action IS NULL, blocked_by, NULL)",
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``action``. Rules are joined per host, not per URL."""
    valid_rules = rules.filter("host != '' AND action IN ('allow', 'block')")
    rule_table = measure(
        project(
            valid_rules,
            ["action"],
            domain=_ascii_lower("host"),
            prefix="coalesce(path, '')",
        ),
        "rules",
    )
    max_depth = (
        aggregate(rule_table.rows, [], depth="max(size(split(domain, '[.]')))").first()[
            0
        ]
        or 1
    )
    suffixes = f"transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels))"
    domains = extend(
        urls.select("host").distinct(), domain=f"explode(array_distinct({suffixes}))"
    )
    rule_struct = """named_struct('length', length(domain || prefix), 'allows', action = 'allow',
        'rule', domain || prefix, 'action', action, 'prefix', prefix)"""
    rules_by_host = aggregate(
        attach(domains, rule_table, ["domain"], "inner"),
        ["host"],
        rules=f"collect_set({rule_struct})",
    )
    matched = extend(
        attach(urls, rules_by_host, ["host"]),
        winner="array_max(filter(rules, each -> startswith(path, each.prefix)))",
    )
    return project(matched, urls.columns, rule="winner.rule", action="winner.action")


def _extract_redirect_targets(html: str) -> str:
    """Build SQL that extracts the unresolved targets of canonical links and meta refresh tags."""
    target = f"regexp_extract(tag, {_CANONICAL_TARGET_PATTERN}) || regexp_extract(tag, {_REFRESH_TARGET_PATTERN})"
    unescaped = f"replace({target}, {literal('&amp;')}, '&')"
    return f"array_remove(transform(regexp_extract_all({html}, {_TAG_PATTERN}), tag -> {unescaped}), '')"


def _resolve_url(base: str, target: str) -> str:
    """Build SQL that resolves ``target`` against the ``base`` URL."""
    host, path = _extract_host(base), _part(base, 2)
    directory = f"coalesce(regexp_substr({path}, '(?s)^.*/'), '/')"
    return f"""CASE
        WHEN {target} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {target}
        WHEN {target} = '' OR startswith({target}, '#') THEN {base}
        WHEN startswith({target}, '//') THEN 'https:' || {target}
        WHEN startswith({target}, '/') THEN 'https://' || {host} || {target}
        WHEN startswith({target}, '?') THEN 'https://' || {host} || {path} || {target}
        ELSE 'https://' || {host} || {directory} || {target} END"""


def _normalize_url(url: str) -> str:
    """Build SQL that normalizes a URL. The result is null if the URL has no host."""
    host = (
        f"nullif(regexp_replace({_extract_host(url)}, {_DEFAULT_PORT_PATTERN}, ''), '')"
    )
    merge_expr = """CASE segment WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE array_append(kept, segment) END"""
    empty_array = "CAST(array() AS array<string>)"
    segments = (
        f"aggregate(split(raw, '/'), {empty_array}, (kept, segment) -> {merge_expr})"
    )
    path = let(
        "raw",
        _part(url, 2),
        f"if(contains(raw, '/.'), array_join({segments}, '/'), raw)",
    )
    parameters = f"filter(split({_part(url, 3)}, '&'), each -> each NOT RLIKE {_TRACKING_PARAM_PATTERN})"
    query = f"coalesce('?' || nullif(array_join({parameters}, '&'), ''), '')"
    return f"concat({host}, coalesce(nullif({path}, ''), '/'), {query})"


def _extract_host(url: str) -> str:
    return _ascii_lower(_part(url, 1))


def _part(url: str, group_index: int) -> str:
    return f"coalesce(regexp_extract({url}, {_URL_PARTS_PATTERN}, {group_index}), '')"


def _ascii_lower(value: str) -> str:
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
