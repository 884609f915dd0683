"""Tests for fuzzy lexicon matching and toxicity scoring. All abusive sentences are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.levenshtein import MAX_TERM_LENGTH, LexiconTrie, LongTermMatcher
from panelcast.llm.toxic_lexicon import LEXICON_SCHEMA
from panelcast.llm.toxic_terms import EDIT_DECAY, Lexicon, Term
from panelcast.llm.toxicity import SEED_TERMS, ToxicityModel
from panelcast.operators.relational import create_local_dataframe
from panelcast.sources.scratch import measure
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    listed,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

WORDS = st.text("abé", min_size=1, max_size=7)
TERMS = st.dictionaries(st.tuples(WORDS, st.booleans()), st.integers(0, 2), max_size=8)


def scores(spark, model: ToxicityModel, texts: list[str]) -> list[float]:
    scores_by_id = dict(
        listed(model.score(documents(spark, enumerate(texts))), "doc_id", "score")
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


def fit_model(spark, rows: list[tuple[int, str, int]]) -> ToxicityModel:
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, toxic) for doc_id, _, toxic in rows],
        "doc_id bigint, toxic int",
    )
    return ToxicityModel.fit(documents(spark, [row[:2] for row in rows]), labels_df)


def get_lexicon_terms(model: ToxicityModel) -> set[Term]:
    return {Term(*row) for row in model.lexicon.rows.select(*Term._fields).collect()}


def get_learned_terms(model: ToxicityModel) -> set[str]:
    return {
        term.spelling
        for term in get_lexicon_terms(model)
        if term.weight and term not in SEED_TERMS
    }


def get_zero_weight_terms(model: ToxicityModel) -> set[str]:
    return {term.spelling for term in get_lexicon_terms(model) if not term.weight}


def expected_unfitted_score(text: str, lexicon: list[Term]) -> float:
    """Compute the unfitted model's score word by word for text of letters, spaces and quotes."""
    word_matches = list(re.finditer("[a-z]+", text))
    words = [m[0] for m in word_matches]
    quote_positions = [m.start() for m in re.finditer('"', text)]
    opening_quotes = {m.start() for m in re.finditer('(?<![a-z])"(?=[a-z])', text)}
    quoted_spans = [
        [i for i, m in enumerate(word_matches) if start < m.start() < end]
        for start, end in pairwise(quote_positions)
        if start in opening_quotes and end not in opening_quotes
    ]
    word_scores = []
    for i, word in enumerate(words):
        weights = [0.0]
        for spelling, weight, is_stem in lexicon:
            candidates = (
                [word[:end] for end in range(1, len(word))] if is_stem else [word]
            )
            edits = min(
                (
                    brute_force.edit_distance(candidate, spelling)
                    for candidate in candidates
                ),
                default=9,
            )
            if word[0] == spelling[0] and edits <= (len(spelling) > 4) + (
                len(spelling) > 8
            ):
                weights.append(weight * 0.7**edits * (Term(word, 0) not in lexicon))
        context = set(words[max(0, i - 4) : i + 5])
        is_quoted = any(
            i in span and max(i - span[0], span[-1] - i) <= 25 for span in quoted_spans
        )
        factor = (
            1.5
            if "you" in context and not is_quoted
            else 0.4 if "said" in context else 1
        )
        word_scores.append(max(weights) * factor * (0.25 if is_quoted else 1))
    evidence = sum(
        score / math.sqrt(Counter(words)[word])
        for score, word in zip(word_scores, words)
    )
    density = math.log1p(100 * evidence / (len(words) + 20))
    logit = (
        -5 + 1.5 * math.log1p(evidence) + 4 * density + 2 * max(word_scores, default=0)
    )
    return 1 / (1 + math.exp(-logit))


@settings(max_examples=300, deadline=None)
@given(
    TERMS, st.lists(st.text("abéz", min_size=1, max_size=9), min_size=1, max_size=12)
)
def test_trie_matches_exactly_the_terms_within_max_edit_distance(edit_limits, words):
    terms = [
        (spelling, max_edits, is_stem)
        for (spelling, is_stem), max_edits in edit_limits.items()
    ]
    expected = []
    for word_idx, word in enumerate(words):
        for term_idx, (spelling, max_edits, is_stem) in enumerate(terms):
            candidates = (
                [word[:end] for end in range(1, len(word))] if is_stem else [word]
            )
            distances = [
                brute_force.edit_distance(candidate[1:], spelling[1:])
                for candidate in candidates
            ]
            if candidates and word[0] == spelling[0] and min(distances) <= max_edits:
                expected.append([word_idx, term_idx, min(distances)])
    assert sorted(LexiconTrie(terms).matches(pa.array(words)).T.tolist()) == expected


def test_words_far_longer_than_any_term_do_not_match():
    words = pa.array(
        "a" * (MAX_TERM_LENGTH + extra_chars) for extra_chars in (0, 2, 3, 4, 500)
    )
    matches = LexiconTrie([("a" * MAX_TERM_LENGTH, 2, False)]).matches(words)
    assert matches.T.tolist() == [[0, 0, 0], [1, 0, 2]]


def test_terms_of_any_length_match_within_two_edits():
    rng = random.Random(0)
    terms = ["a" + "".join(rng.choices("ab", k=size)) for size in (28, 29, 40)]
    terms.append(terms[-1][:30] + "cc")
    words = []
    for word in rng.choices(terms, k=200):
        for pos in rng.sample(range(1, len(word)), rng.randrange(4)):
            pair = word[pos : pos + 2]
            word = (
                word[:pos]
                + rng.choice([pair[::-1], pair[1:], f"c{pair}"])
                + word[pos + 2 :]
            )
        words.append(word)
    distances = [
        [word_idx, term_idx, brute_force.edit_distance(word[1:], term[1:])]
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
    ]
    matches = LongTermMatcher(terms).matches(pa.array(words))
    assert sorted(matches.T.tolist()) == [match for match in distances if match[2] <= 2]


@pytest.mark.parametrize("block_bytes", [10_000, 50])
def test_scores_match_reference_scorer_for_any_block_size(spark, block_bytes):
    lexicon = [Term("wazzock", 0.5), Term("wazzocks", 0.9), Term("snarf", 0.3, True)]
    lexicon += [Term("snarfed", 0), Term("wazzack", 0)]
    vocabulary = (
        "wazzock wazock wazzack snarfle snrafing snarfed you said".split()
        + ["plain"] * 30
    )
    rng = random.Random(4)

    def make_text(n_words: int) -> str:
        separators = rng.choices([" ", ' "', '" ', '"'], [30, 1, 1, 0.3], k=n_words)
        return "".join(rng.choice(vocabulary) + separator for separator in separators)

    texts = [make_text(n % 90) for n in range(120)]
    model = ToxicityModel(
        measure(create_local_dataframe(spark, lexicon, LEXICON_SCHEMA))
    )
    actual = scores(spark, replace(model, block_bytes=block_bytes), texts)
    assert actual == pytest.approx(
        [expected_unfitted_score(text, lexicon) for text in texts]
    )


def test_documents_sharing_a_template_keep_their_labels(spark):
    toxic_terms = ["wazzock", "grumblewortish" * 3]

    def make_text(n: int) -> str:
        return f"{generate_text(n, 40)} {toxic_terms[n // 10 % 2] * (n % 10 == 0)} {generate_text(9_999, 400)}"

    model = fit_model(spark, [(n, make_text(n), int(n % 10 == 0)) for n in range(600)])
    assert (
        set(toxic_terms)
        <= get_learned_terms(model)
        <= {*toxic_terms, *(term[:n] for term in toxic_terms for n in range(9))}
    )
    actual = scores(spark, model, [make_text(n) for n in range(600, 900)])
    assert [n for n, score in enumerate(actual) if score >= 0.7] == list(
        range(0, 300, 10)
    )


def test_stem_allows_same_edit_distance_as_word_of_equal_length():
    lexicon = Lexicon([Term("wazzock", 1, True), Term("snar", 1, True)], ["wazzocean"])
    # The misspellings are synthetic.
    misspelt = ["wazockish", "wazzokcery", "wazzzocks", "wuzzock" + "s" * 50]
    non_matching = ["wuzzuckish", "bazzockish", "wazzocean", "snerfle"]
    weights, is_exact = lexicon.weigh(
        pa.array(["wazzockish", "snarfle", *misspelt, *non_matching])
    )
    assert weights.tolist() == [1] * 2 + [EDIT_DECAY] * 4 + [0] * 4
    assert is_exact.tolist() == [True] * 2 + [False] * 8


def test_flags_misspelt_abuse_but_not_quotations(spark):
    abusive = [
        "You stupid idiot!",
        "you STUPlD id1ot",
        "What a st*pid mor0n.",
        "You are an idoit",
    ]
    benign = [
        'The word "idiot" is an old one.',
        "A witness said “you stupid idiot” was shouted twice before the meeting ended.",
        "Come closer, the motor is running and we are late for the train to the coast again.",
    ]
    actual = scores(spark, ToxicityModel(), abusive + benign)
    assert min(actual[:4]) > 0.7 > max(actual[4:]), actual


def test_fitted_model_generalizes_to_unseen_documents(spark):
    rng = random.Random(0)
    toxic_terms = ["grumblewort", "snarfle", "blighter", "wazzock"]
    rows = []
    for n in range(600):
        words = [*generate_text(n, rng.randint(30, 200)).split(), "snaffle"]
        for _ in range(3 if n % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(toxic_terms))
        rows.append((n, " ".join(words)))
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows += [(n, f"{rows[0][1]} {generate_text(n, 1)}") for n in range(600, 750, 5)]
    labels += [(n, 1) for n in range(600, 750, 5)]
    labels += [(0, 0), (None, 1), (401, None), (1_000, 0)]
    docs = documents(spark, rows + make_edge_case_rows())
    model = ToxicityModel.fit(
        docs, create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
    )
    assert get_learned_terms(model) == set(toxic_terms)
    assert "snaffle" in get_zero_weight_terms(model)
    scored = listed(model.score(docs), "doc_id", "score")
    assert sort_rows(row[:1] for row in scored) == listed(docs, "doc_id")
    assert {doc_id for doc_id, score in scored if score >= 0.7} == set(range(0, 750, 5))
    assert all(0 <= score <= 1 for _, score in scored)
    assert (
        scores(spark, model, [f"grumbelwortt {generate_text(1, 30)} wazock bl1ghter"])[
            0
        ]
        > 0.7
    )


def test_fit_counts_large_toxic_duplicate_group_once(spark):
    rows = [
        (n, generate_text(n, 80) + " wazzock" * (n % 10 == 0), int(n % 10 == 0))
        for n in range(1_200)
    ]
    duplicates = [(n, rows[0][1], 1) for n in range(2_000, 2_050)]
    duplicates += [
        (n, f"{rows[0][1]} {generate_text(n, 7)} ticket{n}", 1)
        for n in range(2_050, 2_650)
    ]
    baseline_model = fit_model(spark, rows)
    skewed_model = fit_model(spark, rows + duplicates + [rows[10]] * 100)
    assert get_learned_terms(skewed_model) == {"wazzock"}
    assert get_lexicon_terms(skewed_model) == get_lexicon_terms(baseline_model)
    assert skewed_model.coefficients == pytest.approx(baseline_model.coefficients)


def test_fit_does_not_learn_benign_words_from_heavily_edited_duplicates(spark):
    rows = [
        (n, generate_text(n, 80) + " wazzock" * (n % 10 == 0), int(n % 10 == 0))
        for n in range(200)
    ]
    duplicates = [
        (n, f"{rows[0][1]} {generate_text(n, 22)}", 1) for n in range(1_000, 1_012)
    ]
    assert get_learned_terms(fit_model(spark, rows + duplicates)) == {"wazzock"}


def test_fit_learns_term_found_only_in_later_near_duplicates(spark):
    rows = [(n, generate_text(n, 80), int(n % 10 == 0)) for n in range(200)]
    duplicates = [(1_000 + n, f"{text} wazzock", 1) for n, text, toxic in rows if toxic]
    assert get_learned_terms(fit_model(spark, rows + duplicates)) == {"wazzock"}


def test_large_lexicon_retains_all_terms_and_benign_near_matches(spark):
    rng = random.Random(0)
    toxic_terms = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(2_100)]
    near_matches = [
        term[0] + char + term[2:]
        for term in toxic_terms
        for char in ascii_lowercase
        if char != term[1]
    ]
    rows = [
        (n, " ".join(rng.sample(toxic_terms, len(toxic_terms))), 1) for n in range(10)
    ]
    rows += [
        (n, " ".join(rng.sample(near_matches, len(near_matches))), 0)
        for n in range(10, 13)
    ]
    model = fit_model(spark, rows)
    assert {
        spelling for spelling in get_learned_terms(model) if len(spelling) > 6
    } == set(toxic_terms)
    assert get_zero_weight_terms(model) == set(near_matches)


def test_fit_without_labels_returns_default_model(spark):
    assert fit_model(spark, []) == ToxicityModel()
