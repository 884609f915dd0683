"""Score documents for toxicity by fuzzy matching against a lexicon learned from labels."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.sql import array, literal
from panelcast.llm.batches import map_text_column, limit_arrow_batch_size
from panelcast.llm.components import connected_components
from panelcast.llm.corpus import select_texts
from panelcast.llm.minhash import build_shingle_sets
from panelcast.llm.near_duplicates import find_near_duplicate_groups
from panelcast.llm.sieve import bloom_filter_join
from panelcast.llm.toxic_lexicon import BLOCK_BYTES, find_hits, learn_lexicon
from panelcast.llm.toxic_terms import Term
from panelcast.operators.joins import attach
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import (
    MaterializedTable,
    materialize,
    new_scratch_path,
    scratch_scope,
)

# Common English insults that seed the lexicon before training.
INSULTS = (
    "asshole bastard cretin dumbass idiot imbecile jackass loser moron scumbag stupid"
)
SEED_TERMS = tuple(Term(spelling, 0.9) for spelling in INSULTS.split())

# Logistic regression features as SQL expressions, mapped to their coefficients before training.
DEFAULT_COEFFICIENTS = {
    "1": -5.0,
    "log1p(evidence)": 1.5,
    "log1p(100 * evidence / (n_words + 20))": 4.0,
    "strongest": 2.0,
}
MAX_EXAMPLES = 200_000

_SKETCH_SHINGLES = 32
# Maximum number of majority-class training examples per minority-class example within a group.
_MAX_CLASS_IMBALANCE = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients that convert its hits to a score. Usable without fitting.

    A learned ``lexicon`` is a table, which is matched in blocks of ``block_bytes``.
    """

    lexicon: MaterializedTable | tuple[Term, ...] = SEED_TERMS
    coefficients: tuple[float, ...] = tuple(DEFAULT_COEFFICIENTS.values())
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[Term] = SEED_TERMS,
        max_examples: int = MAX_EXAMPLES,
        block_bytes: int = BLOCK_BYTES,
    ) -> Self:
        """Fit a model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Words and stems are counted across all labelled documents. Those strongly associated with
        the toxic class are added to ``seed_terms``, and words that resemble a term but occur mostly
        in clean documents are allowlisted. Only the four coefficients are fitted on a sample: at
        most ``max_examples`` documents, selected by hash.

        Identical texts with the same label are deduplicated. Within a near-duplicate group, words
        shared by most texts count once, so copies of a toxic text do not mark all its words as
        toxic. Words that differ count once per text, so comments that share a template keep their
        own labels. A single-label group counts as one example in the sample.

        Label rows containing nulls are ignored, and an id with conflicting labels is treated as
        toxic. Null text is treated as empty, and texts and words are never truncated. Other columns
        are ignored. Returns the unfitted model if there are no labelled documents.
        """
        spark = docs.sparkSession
        model = cls(tuple(seed_terms), block_bytes=block_bytes)
        valid_labels_df = project(
            labels, [], key="bigint(doc_id)", toxic="int(toxic) > 0"
        ).dropna()
        resolved_labels_df = aggregate(valid_labels_df, ["key"], toxic="max(toxic)")
        lexicon_path = new_scratch_path(spark, "lexicon")
        with scratch_scope(spark), limit_arrow_batch_size(spark):
            labelled_df = materialize(
                bloom_filter_join(
                    select_texts(docs), "doc_id", resolved_labels_df, "inner"
                )
            )
            if labelled_df.isEmpty():
                return model
            examples_df = _deduplicate_examples(_with_canonical_ids(labelled_df))
            learned_lexicon = learn_lexicon(examples_df, seed_terms, block_bytes)
            learned_lexicon.rows.write.parquet(lexicon_path)
            model = replace(
                model,
                lexicon=replace(learned_lexicon, rows=spark.read.parquet(lexicon_path)),
            )
            sample = model._sample(examples_df, max_examples)
        features = (
            sample["x"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(DEFAULT_COEFFICIENTS))
        )
        coefficients = _fit_logistic_regression(
            features, sample["toxic"].to_numpy(), np.array(model.coefficients)
        )
        return replace(model, coefficients=tuple(coefficients.tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and supporting features.

        The score depends only on the text. Hits are down-weighted if misspelt (``n_misspelt``) or
        if quoted or near a reporting cue (``n_mentioned``), and up-weighted if directed at the
        reader.

        Null or empty text scores the same as any other text with no hits. Duplicate rows and rows
        with a null id are scored independently, and texts are never truncated. Other columns are
        ignored, and empty input returns no rows.
        """
        logit = " + ".join(
            f"{literal(coef)} * {feature}"
            for coef, feature in zip(self.coefficients, DEFAULT_COEFFICIENTS)
        )
        return extend(
            self._evidence(select_texts(docs)), score=f"1 / (1 + exp(-({logit})))"
        )

    def _evidence(self, df: DataFrame) -> DataFrame:
        """Aggregate each text's hits into features. A word with n hits counts sqrt(n) times."""

        def sum_over_hits(hit_expr: str, zero: str = "0L") -> str:
            return f"aggregate(hits, {zero}, (so_far, hit) -> so_far + {hit_expr})"

        hits_df = extend(
            find_hits(df, self.lexicon, self.block_bytes), hits="sort_array(hits)"
        )
        return extend(
            hits_df,
            n_hits=sum_over_hits("hit.n_uses"),
            n_misspelt=sum_over_hits("if(hit.is_exact, 0, hit.n_uses)"),
            n_mentioned=sum_over_hits("hit.n_mentioned"),
            evidence=sum_over_hits("hit.weight * hit.total / sqrt(hit.n_uses)", "0D"),
            strongest="coalesce(array_max(transform(hits, hit -> hit.weight * hit.peak)), 0)",
            hit_words="hits.word",
        ).drop("hits")

    def _sample(self, examples_df: DataFrame, max_examples: int) -> pa.Table:
        """Sample up to ``max_examples`` labels and features ``x``, using each unit's first text."""
        group_limits_df = aggregate(
            examples_df.filter("original IS NOT NULL"),
            ["original"],
            n_units=f"{_MAX_CLASS_IMBALANCE} * least(count_if(toxic), count_if(NOT toxic))",
        )
        sampling_unit_expr = (
            "xxhash64(coalesce(original, doc_id), pmod(xxhash64(doc_id), n_units))"
        )
        units_df = extend(
            attach(examples_df, group_limits_df.filter("n_units > 0"), ["original"]),
            unit=sampling_unit_expr,
        )
        sampling_modulus = (
            units_df.select("unit", "toxic").distinct().count() // max_examples + 1
        )
        sampled_df = self._evidence(units_df.filter(f"unit % {sampling_modulus} = 0"))
        features_df = extend(
            sampled_df,
            x=array(f"double({feature})" for feature in DEFAULT_COEFFICIENTS),
        )
        first_per_unit_df = aggregate(
            features_df, ["unit", "toxic"], x="min_by(x, struct(doc_id, x))"
        )
        return first_per_unit_df.orderBy("unit", "toxic").limit(max_examples).toArrow()


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Deduplicate by text and label. Only rows with an ``original`` can have duplicates."""
    min_id_aggs = {"doc_id": "min(doc_id)", "original": "min(original)"}
    deduplicated_df = aggregate(
        examples_df.filter("original IS NOT NULL"), ["text", "toxic"], **min_id_aggs
    )
    return materialize(
        examples_df.filter("original IS NULL").unionByName(deduplicated_df), "examples"
    )


def _with_canonical_ids(examples_df: DataFrame) -> DataFrame:
    """Add ``original``: the smallest id in the row's duplicate group, or null for unique rows."""
    edges_df = project(
        find_near_duplicate_groups(examples_df), [], one="doc_id", other="component_id"
    )
    components_df = connected_components(
        edges_df.unionByName(_find_fuzzy_duplicate_edges(examples_df))
    )
    members_df = project(
        components_df, ["component"], key="explode(array(node, component))"
    )
    duplicate_ids_df = aggregate(edges_df, ["one"], n_rows="count(*)").filter(
        "n_rows > 1"
    )
    duplicates_df = members_df.unionByName(
        project(duplicate_ids_df, [], component="one", key="one")
    )
    canonical_ids_df = aggregate(duplicates_df, ["key"], original="min(component)")
    return bloom_filter_join(examples_df, "doc_id", canonical_ids_df, "left")


def _find_fuzzy_duplicate_edges(examples_df: DataFrame) -> DataFrame:
    """Link each text to the first with the same minimum shingle, if their sketches overlap >= 50%.

    A heavily edited copy is not a near duplicate, but still contains most of the original's rare
    words. Comparing sketches avoids linking texts that only share a common line.
    """

    def compute_sketches(texts: pa.Array) -> list[list]:
        return [
            [
                shingles[:_SKETCH_SHINGLES].view(np.int64)
                for shingles in build_shingle_sets(texts)
            ]
        ]

    sketches_df = map_text_column(
        select_texts(examples_df), compute_sketches, "own array<bigint>"
    ).filter("size(own) > 0")
    keyed_df = materialize(
        project(sketches_df, ["own"], one="doc_id", smallest="own[0]"), "sketches"
    )
    representatives_df = aggregate(
        keyed_df, ["smallest"], leader="min(struct(one, own))", n_rows="count(*)"
    )
    candidates_df = attach(
        keyed_df, representatives_df.filter("n_rows > 1"), ["smallest"], "inner"
    )
    overlap_condition = "2 * size(array_intersect(own, leader.own)) >= greatest(size(own), size(leader.own))"
    return project(candidates_df.filter(overlap_condition), ["one"], other="leader.one")


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a unit normal prior around ``prior``."""
    coefficients = prior
    for _ in range(200):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - probabilities) + prior - coefficients
        )
        coefficients = coefficients + step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return coefficients
