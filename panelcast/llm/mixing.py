"""Mix sources to target weights using full epochs and weighted sampling, entirely in Spark SQL.

Each source's target is first filled with as many full epochs as fit. The remainder is an
Efraimidis-Spirakis sample without replacement: each document gets an exponential random key divided
by its quality, and documents are selected in ascending key order until their sizes, in words or
tokens, reach the target.

Texts are read once and never shuffled. No single task holds all of a source's documents or the full
list of sources: prefix sums over both are computed in sorted ranges.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.sql import finite_or_null, literal, literal_array
from panelcast.llm.corpus import TEXT, TEXT_HASH, select_texts
from panelcast.llm.formulas import let
from panelcast.operators.joins import attach, join_large
from panelcast.operators.ordering import with_prefix_sums, with_positions
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize_result, materialize_with_totals

MAX_EPOCHS = 2

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
# Score from 0 to 1 that rewards lexical diversity and penalizes texts under 50 words.
_DEFAULT_QUALITY_EXPR = (
    "pow(log1p(size(array_distinct(found))) / log1p(greatest(1, size(found))), 4)"
    " * least(1, size(found) / 50)"
)
_MIN_QUALITY = 1e-9
_ROW_KEY = "struct(doc_id, text_hash, source)"


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    factor: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    quality: str | None = None,
    seed: int = 0,
    size: str | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Compute each document's number of copies in a mixture ``factor`` times the corpus size.

    Sizes are word counts unless ``size`` gives a SQL expression over ``docs``, such as a token
    count. A ``budget`` in the same unit sets the total mixture size and overrides ``factor``.

    ``weights`` either maps each ``source`` to its weight (0 if missing) or lists weights assigned
    round-robin to the sources, ordered by code point with nulls last. Each source's target is
    capped at ``max_epochs`` times its size, and the excess is redistributed to the others by
    weight. ``quality`` is a SQL expression over ``docs``; by default, texts are scored by length
    and lexical diversity.

    Returns one row per row of ``docs``: ``doc_id``, its ``size``, its source's ``source_size`` and
    ``target``, the total size ``taken`` across its ``n_copies``, its ``source``, ``quality`` and
    ``text_hash``. Documents are never split, so a source misses its target by at most half a
    document. The result depends only on the input rows and ``seed``.

    Null or blank text has no words, and a null or negative custom size is treated as 0. Documents
    of size 0 are never selected. A null source is treated as a separate source. Documents with
    null, non-finite or non-positive quality are sampled last. Duplicate rows and rows without an
    id each count as a document; identical rows tie and are selected consecutively. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in (*weight_values, factor, budget or 0)
    ):
        raise ValueError(
            "A mix needs weights and a factor or budget that are finite and 0 or more"
        )
    if max_epochs < 1 or max_epochs % 1:
        raise ValueError(
            f"A mix needs a whole number of epochs from 1, not {max_epochs}"
        )

    def build_plan() -> DataFrame:
        keyed_docs, totals = materialize_with_totals(
            _assign_sampling_keys(docs, size, quality, seed),
            "draws",
            size="coalesce(sum(size), 0)",
        )
        source_sizes = aggregate(keyed_docs, ["origin"], source_size="sum(size)")
        target_size = factor * totals["size"] if budget is None else budget
        targets = _allocate_source_targets(
            _with_source_weights(source_sizes, weights), target_size, max_epochs
        )
        sort_columns = ["key", "doc_id", "text_hash", "row"]
        cumulative_sizes = with_prefix_sums(
            keyed_docs, ["origin"], sort_columns, ahead="size"
        )
        copy_counts = extend(
            attach(cumulative_sizes, targets, ["origin"], "inner"),
            epochs="floor(try_divide(target, source_size))",
            is_drawn="ahead + size / 2 < target - epochs * source_size",
            n_copies="int(if(size = 0, 0, epochs + int(is_drawn)))",
        )
        return project(
            copy_counts,
            ["doc_id", "size", "source_size", "target"],
            taken="size * n_copies",
            n_copies="n_copies",
            source="if(origin.is_null, NULL, origin.name)",
            quality="quality",
            text_hash="text_hash",
        )

    return materialize_result(docs.sparkSession, build_plan, "mixture")


def apply_mixture_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``text`` once per planned ``epoch`` of each document."""
    keyed_docs = extend(
        select_texts(docs, text_hash=TEXT_HASH, source="string(source)"),
        identity=_ROW_KEY,
    )
    selected = project(plan.filter("n_copies > 0"), ["n_copies"], identity=_ROW_KEY)
    joined = join_large(selected, keyed_docs.dropDuplicates(["identity"]), ["identity"])
    return project(
        joined, ["doc_id", "source", "text"], epoch="explode(sequence(0, n_copies - 1))"
    )


def _assign_sampling_keys(
    docs: DataFrame, size: str | None, quality: str | None, seed: int
) -> DataFrame:
    """Compute each row's ``size``, sampling ``key`` and ``origin`` (a sortable, non-null source)."""
    rating_expr = f"double({quality})" if quality else "double(NULL)"
    text_stats_expr = f"struct(size(found) AS size, {'0D' if quality else _DEFAULT_QUALITY_EXPR} AS quality)"
    # If both expressions are provided, `own` is unused, so Spark prunes it and skips word splitting.
    quality_expr = finite_or_null("rating") if quality else "own.quality"
    doc_stats = project(
        docs,
        [],
        doc_id="bigint(doc_id)",
        text_hash=TEXT_HASH,
        origin="struct(source IS NULL AS is_null, coalesce(string(source), '') AS name)",
        rating=rating_expr,
        given_size=f"bigint({size or 'NULL'})",
        own=let(
            "found", f"regexp_extract_all({TEXT}, {_WORD_PATTERN}, 0)", text_stats_expr
        ),
    )
    uniform_expr = f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text_hash), 12) + 0.5D) / {2**52}"
    return project(
        doc_stats,
        ["doc_id", "text_hash", "origin"],
        size="greatest(given_size, 0)" if size else "bigint(own.size)",
        quality=f"greatest({quality_expr}, {literal(_MIN_QUALITY)})",
        key=f"-ln({uniform_expr}) / quality",
        # Only a tiebreaker for identical rows, so any number of them can be spread across ranges.
        row="monotonically_increasing_id()",
    )


def _with_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``."""
    if isinstance(weights, Mapping):
        when_clauses = " ".join(
            f"WHEN if(origin.is_null, NULL, origin.name) <=> {literal(source)} THEN {weight}D"
            for source, weight in weights.items()
        )
        return extend(source_sizes, weight=f"CASE {when_clauses} ELSE 0D END")
    ranked = with_positions(extend(source_sizes, corpus="0"), ["corpus"], ["origin"])
    round_robin_expr = (
        f"{literal_array(map(float, weights))}[int(position % {len(weights)})]"
    )
    return project(ranked, source_sizes.columns, weight=round_robin_expr)


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: weight times a shared scale, up to a cap.

    Sources saturate in order of cap / weight. Assuming all sources before a given one are capped,
    the scale is the remaining budget divided by the remaining weight. Any wrong cutoff gives a
    lower value, so the true scale is the maximum and no iterative redistribution is needed.
    """
    source_caps, totals = materialize_with_totals(
        extend(sources, cap=f"{max_epochs} * source_size"),
        "sources",
        weight="sum(weight)",
    )
    active_sources = extend(
        source_caps.filter("weight > 0"), corpus="0", fills_at="cap / weight"
    )
    running_totals = with_prefix_sums(
        active_sources,
        ["corpus"],
        ["fills_at", "origin"],
        caps_before="cap",
        weight_before="weight",
    )
    remaining_weight_expr = (
        f"greatest(weight, {literal(totals['weight'])} - weight_before)"
    )
    (scale,) = running_totals.selectExpr(
        f"max(({literal(float(budget))} - caps_before) / {remaining_weight_expr})"
    ).first()
    target_expr = f"least(double(cap), weight * {literal(scale or 0.0)})"
    return project(source_caps, ["origin", "source_size"], target=target_expr)
