"""Entropy and complexity descriptors for time series."""

import math

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.arrays import array_function
from panelcast.functions.sql import literal, literal_array
from panelcast.functions.statistics import entropy, equal_width_bin
from panelcast.operators.relational import aggregate, extend, project, explode_rows
from panelcast.series.layout import Series, ShortSeries, ahead

# Value histogram bin count, ordinal pattern lengths, and Lempel-Ziv alphabet sizes.
HISTOGRAM_BINS = 10
PATTERN_LENGTHS = (3, 4, 5, 6, 7)
SYMBOL_LEVELS = (2, 3, 5, 10, 100)

_BENFORD_PROBABILITIES = np.log10(1 + 1 / np.arange(1, 10))
# Casting to string is much cheaper for an integer than for a double.
_LEADING_DIGIT = """try_cast(if(abs(x) BETWEEN 1 AND 1e15,
    left(string(bigint(abs(x))), 1), regexp_substr(string(abs(x)), '[1-9]')) AS int)"""


def histogram_stats(series: Series) -> DataFrame:
    """Compute binned entropy, permutation entropies and the correlation with Benford's law."""
    patterns, prefix_code = {}, "0"
    for offset in range(1, max(PATTERN_LENGTHS)):
        # Lehmer code: identify an ordinal pattern by how many earlier points exceed each point.
        inversions = " + ".join(
            f"int({ahead(i)} > {ahead(offset)})" for i in range(offset)
        )
        patterns[f"pattern_{offset + 1}"] = (
            f"{prefix_code} + {math.factorial(offset)} * ({inversions})"
        )
        prefix_code = f"pattern_{offset + 1}"
    # Histogram IDs: 0 for values, 1 for leading digits, otherwise the pattern length.
    bin_exprs = {
        0: equal_width_bin("x", "lo", "hi", str(HISTOGRAM_BINS)),
        1: _LEADING_DIGIT,
    }
    bin_exprs |= {length: f"pattern_{length}" for length in PATTERN_LENGTHS}
    rows = [
        {"histogram": str(hist_id), "class": expr}
        for hist_id, expr in bin_exprs.items()
    ]
    binned = explode_rows(extend(series.points(), **patterns), series.ids, rows)
    counts = aggregate(
        binned.filter("class IS NOT NULL"),
        [*series.ids, "histogram", "class"],
        members="count(*)",
    )

    def bin_count(hist_id: int) -> str:
        return f"if(histogram = {hist_id}, double(members), NULL)"

    # Pearson correlation over all nine digits, rearranged so that missing digits need no row.
    covariance = f"sum({bin_count(1)} * (log10(1 + try_divide(1, class)) - 1 / 9))"
    scaled_variance = f"(9 * sum(pow({bin_count(1)}, 2)) - pow(sum({bin_count(1)}), 2))"
    return aggregate(
        counts,
        series.ids,
        binned_entropy=entropy(bin_count(0)),
        **{
            f"permutation_entropy_{length}": entropy(bin_count(length))
            for length in PATTERN_LENGTHS
        },
        benford_correlation=f"try_divide({covariance},"
        f" sqrt({scaled_variance} * {literal(_BENFORD_PROBABILITIES.var())}))",
    )


def lz_complexity(series: ShortSeries) -> DataFrame:
    """Compute the Lempel-Ziv phrase count and complexity for each alphabet size ``n_levels``."""
    counts = series.whole().withColumn("phrases", _phrase_counts("xs", "lo", "hi"))
    return project(
        counts.selectExpr(
            "*", f"posexplode({literal_array(SYMBOL_LEVELS)}) AS (slot, n_levels)"
        ),
        [*series.ids, "n_levels"],
        n_phrases="bigint(phrases[slot])",
        complexity="phrases[slot] / n",
    )


@array_function
def _phrase_counts(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Count phrases for all ``SYMBOL_LEVELS`` at once, so a task holds one copy of each series."""
    counts = []
    for n_levels in SYMBOL_LEVELS:
        scaled = n_levels * (values - low[:, None]) / (high - low)[:, None]
        counts.append(
            [
                _count_lz_phrases(symbols)
                for symbols in np.fmax(1, np.ceil(scaled)).tolist()
            ]
        )
    return np.column_stack(counts)


def _count_lz_phrases(symbols: list[float]) -> int:
    # Map (prefix phrase ID, last symbol) to a phrase ID. IDs start at 1; 0 is the empty prefix.
    phrases, prefix_id = {}, 0
    for symbol in symbols:
        key = (prefix_id, symbol)
        prefix_id = phrases.get(key, 0)
        if not prefix_id:
            phrases[key] = len(phrases) + 1
    return len(phrases)
