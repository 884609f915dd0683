"""Rule-based document quality filtering and host-level blocking, implemented in Spark SQL."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from panelcast.functions.sql import array, literal, quote
from panelcast.llm.corpus import TEXT_HASH, select_texts, without
from panelcast.operators.joins import attach
from panelcast.operators.relational import aggregate, extend, project
from panelcast.sources.scratch import materialize

# Each rule is a SQL predicate over the `compute_quality_signals` columns that is true on failure.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

# Bounds on the prior strength, as a pseudo-count of documents per host.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1_000.0

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal(r"[#*$%&|<>]+")


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates, parameterized by mean and strength (alpha + beta)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> Self:
        """Fit the prior by beta-binomial moment matching on per-host ``n_docs`` and ``n_failed``.

        The more overdispersed the failure rates are, the weaker the prior.
        """
        n_hosts, n_docs, n_failed, squared_sizes, squared_rates = aggregate(
            hosts,
            [],
            n_hosts="count(*)",
            docs="sum(n_docs)",
            failed="sum(n_failed)",
            squared_sizes="sum(pow(n_docs, 2))",
            squared_rates="sum(pow(n_failed, 2) / n_docs)",
        ).first()
        mean = n_failed / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_hosts == n_docs or not 0 < mean < 1:
            return cls(mean, STRONGEST_PRIOR)
        chi_square = (squared_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_square - n_hosts + 1) / (
            n_docs - squared_sizes / n_docs - n_hosts + 1
        )
        strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
        return cls(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    min_relative_yield: float = 0.5,
) -> DataFrame:
    """Flag documents as ``kept`` if they pass all ``rules`` and their host is not blocked.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``host``, the columns from
    :func:`compute_quality_signals`, ``failed_rules``, ``host_failure_rate`` and ``host_blocked``
    from :func:`evaluate_hosts`, and ``kept``. Null text is treated as empty and so is too short.
    Documents with a null host are evaluated on the rules alone. Duplicate rows and rows with a null
    id are counted normally, and texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    signals_df = compute_quality_signals(
        select_texts(docs, text_hash=TEXT_HASH, host=f"string({quote(host_col)})")
    )
    failures = array(
        f"if({predicate}, {literal(name)}, NULL)" for name, predicate in rules.items()
    )
    evaluated_df = materialize(
        extend(
            signals_df, failed_rules=f"array_compact(CAST({failures} AS array<string>))"
        ),
        "signals",
    )
    host_counts_df = aggregate(
        evaluated_df.filter("host IS NOT NULL"),
        ["host"],
        n_docs="count(*)",
        n_failed="count_if(size(failed_rules) > 0)",
    )
    host_status_df = evaluate_hosts(
        materialize(host_counts_df, "hosts"), min_relative_yield
    )
    return project(
        attach(evaluated_df, host_status_df.drop("n_docs", "n_failed"), ["host"]),
        [*evaluated_df.columns, "host_failure_rate"],
        host_blocked="host_blocked IS TRUE",
        kept="size(failed_rules) = 0 AND host_blocked IS NOT TRUE",
    )


def drop_low_quality(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged.

    If a row is rejected, all rows with the same id and text are dropped.
    """
    return without(docs, evaluate_quality(docs, host_col).filter("NOT kept"))


def evaluate_hosts(hosts: DataFrame, min_relative_yield: float = 0.5) -> DataFrame:
    """Add ``host_failure_rate`` and ``host_blocked`` to hosts with ``n_docs`` and ``n_failed``.

    The rate is the posterior mean under a :class:`BetaPrior` fitted to all hosts, so small hosts
    are not blocked because of sampling noise. A host is blocked if its smoothed pass rate is below
    ``min_relative_yield`` times the corpus pass rate.
    """
    prior = BetaPrior.fit(hosts)
    alpha = literal(prior.mean * prior.strength)
    strength = literal(prior.strength)
    return extend(
        hosts,
        host_failure_rate=f"(n_failed + {alpha}) / (n_docs + {strength})",
        host_blocked=f"1 - host_failure_rate < {literal(min_relative_yield * (1 - prior.mean))}",
    )


def compute_quality_signals(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the signals used by the rules.

    ==================  ======================================================================
    ``n_words``         number of words, split on ASCII whitespace
    ``word_chars``      total code points in those words
    ``n_symbols``       number of markup and spam characters: # * $ % & | < >
    ``n_dup_lines``     number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``  number of words covered by a word trigram that occurs more than once
    ==================  ======================================================================
    """
    passthrough_cols = [name for name in df.columns if name != "text"]
    tokenized_df = extend(
        df,
        words=f"regexp_extract_all(text, {_WORD_PATTERN}, 0)",
        lines=f"filter(split(text, chr(10)), line -> line RLIKE {_WORD_PATTERN})",
    )
    shifted_df = extend(
        tokenized_df,
        second="slice(words, 2, size(words))",
        third="slice(words, 3, size(words))",
        start="sequence(0, size(words))",
    )
    # Sorting makes duplicate trigrams adjacent. Trailing ones are null-padded and never match.
    trigrams_df = extend(
        shifted_df, windows="sort_array(arrays_zip(words, second, third, start))"
    )
    is_repeated = " OR ".join(
        " AND ".join(
            f"own.{field} = get(windows, {index}).{field}"
            for field in ("third", "second", "words")
        )
        for index in ("i - 1", "i + 1")
    )
    repeats_df = extend(
        trigrams_df,
        starts=f"sort_array(filter(windows, (own, i) -> {is_repeated}).start)",
    )
    covered_counts = "transform(starts, (own, i) -> least(3, get(starts, i + 1) - own))"
    return project(
        repeats_df,
        passthrough_cols,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(octet_length(array_join(regexp_extract_all(text, {_SYMBOL_PATTERN}, 0), '')))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"aggregate({covered_counts}, 0L, (so_far, more) -> so_far + more)",
    )
