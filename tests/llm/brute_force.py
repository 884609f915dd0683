"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from panelcast.llm.secret_scan import SecretRule


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set[tuple]:
    words = split_on_whitespace(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def near_duplicates(rows: Sequence[tuple], percent: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    roots = find_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(valid_sets, 2)
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        and 100 * len(a & b) >= percent * len(a | b)
    )
    return [
        (
            doc_id,
            len(shingle_set),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]


def quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def secrets(
    text: str | None,
    rules: Sequence[SecretRule],
    full_match_rules: Sequence[SecretRule] = (),
) -> list[tuple[str, int, int]]:
    """Return capture group spans, extended to the match start for ``full_match_rules``."""
    matches = sorted(
        (
            match.start(0 if rule in full_match_rules else rule.group),
            rank,
            match.end(rule.group),
            rule.kind,
        )
        for rank, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


def contamination(rows: Sequence[tuple], items: Sequence[tuple]) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, items, contaminated)`` for each row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return results


def edit_distance(left: str, right: str) -> int:
    """Return the restricted Damerau-Levenshtein (optimal string alignment) distance."""
    distances = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            costs = [distances[i - 1][j] + 1, distances[i][j - 1] + 1]
            costs.append(distances[i - 1][j - 1] + (left[i - 1] != right[j - 1]))
            if i > 1 and j > 1 and left[i - 2 : i] == right[j - 2 : j][::-1]:
                costs.append(distances[i - 2][j - 2] + 1)
            distances[i][j] = min(costs)
    return distances[-1][-1]


def divergence(rows: Sequence[tuple], top_terms: int = 200) -> list[tuple]:
    """Compute the source divergence audit of ``(doc_id, text, lang, source)`` rows term by term."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_shares(
        counts: Counter, vocabulary: list[bytes]
    ) -> dict[bytes, int]:
        divisor = sum(counts[term] for term in vocabulary) + len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // divisor for term in vocabulary}

    results = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [term for term, n_docs in doc_freqs[lang].items() if n_docs >= 3]
        lang_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares_by_source.items():
            pairs = {
                other_source.encode(): sum(
                    (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
                )
                for other_source, q in shares_by_source.items()
                if other_source != source
            }
            terms = {
                term: (p[term] - q) ** 2 // q
                for term, q in lang_shares.items()
                if counts_by_source[source][term] and p[term] > q
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, start=1):
                    results.append((lang, source, part, item.decode(), -value, rank))
    return results
