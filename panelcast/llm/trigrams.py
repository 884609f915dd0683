"""A trigram inverted index, queried with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts are lowercased
before indexing, so one index serves both case-sensitive and case-insensitive patterns. Posting
lists are stored as bitmaps of 64 consecutive ids, which makes AND and OR bitwise operations.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser
from typing import Literal

from pyspark.sql import DataFrame

from panelcast.functions.sql import is_one_of, literal
from panelcast.operators.relational import aggregate, extend, project

# A document's key in the index. Key collisions can only add false positives.
POSTING_KEY = "coalesce(doc_id, xxhash64(text))"
_BLOCK = f"shiftright({POSTING_KEY}, 6)"
_BIT_MASK = f"shiftleft(1L, int({POSTING_KEY} & 63))"

# Subpatterns that match more strings than this are not enumerated.
_MAX_EXACT_STRINGS = 8
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)


@dataclass(frozen=True)
class BooleanQuery:
    """A conjunction ('&') or disjunction ('|') of subqueries."""

    operator: Literal["&", "|"]
    parts: tuple["Query", ...]


# A trigram, a Boolean combination of queries, or None for the match-all query.
Query = str | BooleanQuery | None


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by all texts matching ``pattern``; None if no trigram is required.

    The pattern must have the same semantics in Python and Java.
    """
    return _analyze_sequence(parser.parse(pattern))[1]


def trigrams_of(query: Query) -> set[str]:
    """Return the trigrams referenced by ``query``."""
    if isinstance(query, BooleanQuery):
        return set().union(*map(trigrams_of, query.parts))
    return {query} - {None}


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings for ``docs``: a document ``bitmap`` per ``trigram`` and ``block`` of ids.

    The full index can be persisted and reused for any later query. If the queries are known in
    advance, pass their ``trigrams`` to index only those.
    """
    lowercased_df = project(
        docs, [], block=_BLOCK, bit=_BIT_MASK, folded="binary(lower(text))"
    )
    # Use byte trigrams, because seeking to the n-th character requires a linear scan.
    positions_df = extend(
        lowercased_df, at="explode(sequence(1, greatest(length(folded) - 2, 1)))"
    )
    trigrams_df = project(
        positions_df, ["block", "bit"], trigram="string(substring(folded, at, 3))"
    )
    trigram_filter = (
        "is_valid_utf8(trigram)"
        if trigrams is None
        else is_one_of("trigram", sorted(trigrams))
    )
    return aggregate(
        trigrams_df.filter(trigram_filter), ["trigram", "block"], bitmap="bit_or(bit)"
    )


def search_index(
    index_df: DataFrame, queries: Mapping[str, str | BooleanQuery]
) -> DataFrame:
    """Return each ``block`` that has candidates, with one candidate bitmap column per query."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    blocks_df = aggregate(
        index_df.filter(is_one_of("trigram", query_trigrams)),
        ["block"],
        postings="map_from_entries(collect_list(struct(trigram, bitmap)))",
    )
    bitmaps_df = project(
        blocks_df,
        ["block"],
        **{name: _build_bitmap_expr(query) for name, query in queries.items()},
    )
    return bitmaps_df.filter(
        " OR ".join(["false", *(f"`{name}` != 0" for name in queries)])
    )


def list_candidates(
    index_df: DataFrame, queries: Mapping[str, str | BooleanQuery]
) -> DataFrame:
    """Return each candidate's ``POSTING_KEY`` as ``key``, with a Boolean match column per query."""
    bits_df = extend(search_index(index_df, queries), bit="explode(sequence(0, 63))")
    match_exprs = {name: f"getbit(`{name}`, bit) = 1" for name in queries}
    candidates_df = bits_df.filter(" OR ".join(["false", *match_exprs.values()]))
    return project(candidates_df, [], key="shiftleft(block, 6) | bit", **match_exprs)


def _build_bitmap_expr(query: str | BooleanQuery) -> str:
    if isinstance(query, str):
        return f"coalesce(try_element_at(postings, {literal(query)}), 0L)"
    return f"({f' {query.operator} '.join(map(_build_bitmap_expr, query.parts))})"


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings ``items`` can match (None if too many) and the implied query."""
    required_queries, run_strings, is_exact = [], {""}, True
    for opcode, argument in items:
        exact_strings, query = _analyze_item(opcode, argument)
        if (
            exact_strings is not None
            and len(run_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in exact_strings
            }
        else:
            required_queries += [
                _build_any_of_query(run_strings),
                query if exact_strings is None else None,
            ]
            run_strings, is_exact = exact_strings or {""}, False
    return run_strings if is_exact else None, _combine_queries(
        "&", [*required_queries, _build_any_of_query(run_strings)]
    )


def _analyze_item(opcode: int, argument) -> tuple[set[str] | None, Query]:
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}, None
    if opcode is codes.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None, None
    if opcode is codes.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode in (codes.IN, codes.BRANCH):
        alternatives = (
            [[member] for member in argument] if opcode is codes.IN else argument[1]
        )
        exact_strings, queries = zip(*map(_analyze_sequence, alternatives))
        return (
            None if None in exact_strings else set().union(*exact_strings)
        ), _combine_queries("|", queries)
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, subpattern = argument
        exact_strings, query = _analyze_sequence(subpattern)
        if exact_strings is not None and max_repeats == 1:
            return exact_strings | ({""} if min_repeats == 0 else set()), None
        return None, query if min_repeats else None
    return None, None


def _build_any_of_query(strings: set[str]) -> Query:
    """Build the query for texts that contain any of ``strings``."""
    trigram_lists = (
        [string[i : i + 3] for i in range(len(string) - 2)]
        for string in sorted(strings)
    )
    return _combine_queries(
        "|", [_combine_queries("&", trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(operator: Literal["&", "|"], queries: Collection[Query]) -> Query:
    subqueries = tuple(dict.fromkeys(query for query in queries if query is not None))
    if not subqueries or (operator == "|" and None in queries):
        return None
    return subqueries[0] if len(subqueries) == 1 else BooleanQuery(operator, subqueries)
