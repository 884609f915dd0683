"""Frequency-domain descriptors: Fourier terms, Welch power and wavelets."""

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.arrays import array_function
from panelcast.functions.sql import literal_array
from panelcast.functions.statistics import entropy, equal_width_bin
from panelcast.operators.relational import aggregate, extend, over_clause, project
from panelcast.series import fourier
from panelcast.series.layout import Series

FOURIER_TERMS = 100
# Welch segment length and hop size, terms to report, and histogram bin counts for the entropy.
SEGMENT_LENGTH = 256
SEGMENT_HOP = 128
POWER_TERMS = (2, 5, 8)
ENTROPY_BINS = (2, 3, 5, 10, 100)
# Ricker wavelet widths, and the number of leading positions to compute coefficients for.
WAVELET_WIDTHS = (2, 5, 10, 20)
WAVELET_POSITIONS = 15


def fourier_terms(series: Series) -> DataFrame:
    """Return the real part, imaginary part, magnitude and phase angle in degrees of each ``term``."""
    component_exprs = {
        name: f"if(abs({component}) <= {fourier.NOISE_FLOOR} * mass, 0D, {component})"
        for name, component in (("real_part", "re"), ("imaginary_part", "im"))
    }
    return extend(
        project(
            fourier.compute_leading_terms(series, FOURIER_TERMS),
            [*series.ids, "term"],
            **component_exprs,
        ),
        magnitude="hypot(real_part, imaginary_part)",
        angle="degrees(atan2(imaginary_part, real_part))",
    )


def spectral_shape(series: Series) -> DataFrame:
    """Compute spectral centroid, variance, skewness and kurtosis from magnitude-weighted term indices."""
    weight = "try_divide(x, total)"
    spectrum = fourier.compute_magnitudes(series).with_sum("centre", f"i * {weight}")
    m2, m3, m4 = (f"sum({weight} * pow(i - centre, {order}))" for order in (2, 3, 4))
    return spectrum.aggregate(
        centroid="any_value(centre)",
        variance=m2,
        skewness=f"if({m2} >= 0.5, {m3} / pow({m2}, 1.5), NULL)",
        kurtosis=f"if({m2} >= 0.5, {m4} / pow({m2}, 2), NULL)",
    )


def welch_power(series: Series) -> DataFrame:
    """Compute the mean ``power`` of each ``term`` over Hann-windowed segments with 50% overlap."""
    segment_starts = (
        series.extend(length=f"int(least(n, {SEGMENT_LENGTH}))")
        .points()
        .filter(f"i % {SEGMENT_HOP} = 0 AND i + length <= n")
    )
    segments = project(
        segment_starts,
        [*series.ids, "n"],
        constant="lo = hi",
        segment="slice(xs, j + 1, length)",
    )
    periodograms = segments.withColumn("powers", _periodogram("segment"))
    return aggregate(
        periodograms.selectExpr("*", "posexplode_outer(powers) AS (term, power)"),
        [*series.ids, "n", "constant", "term"],
        power="avg(if(constant AND n > 1, 0D, power))",
    )


def spectral_density(series: Series) -> DataFrame:
    """Return Welch power at ``POWER_TERMS`` and the spectrum's entropy for each of ``ENTROPY_BINS``."""
    # Each window partition has at most 129 terms, regardless of series length.
    with_bounds = extend(
        welch_power(series),
        weakest=f"min(power) {over_clause(series.ids)}",
        strongest=f"max(power) {over_clause(series.ids)}",
    )
    exploded = extend(with_bounds, bins=f"explode({literal_array(ENTROPY_BINS)})")
    histograms = aggregate(
        extend(exploded, bin=equal_width_bin("power", "weakest", "strongest", "bins")),
        [*series.ids, "bins", "bin"],
        members="if(max(n >= 5 AND NOT constant), count(*), NULL)",
        **{
            f"power_{term}": f"max(if(term = {term}, power, NULL))"
            for term in POWER_TERMS
        },
    )
    return aggregate(
        histograms,
        series.ids,
        **{f"power_{term}": f"max(power_{term})" for term in POWER_TERMS},
        **{
            f"entropy_{n_bins}": entropy(f"if(bins = {n_bins}, members, NULL)")
            for n_bins in ENTROPY_BINS
        },
    )


def spectrum(series: Series) -> DataFrame:
    """Return the full-series Fourier ``magnitude`` and ``welch_power`` for each leading ``term``."""
    join_keys = [*series.ids, "term"]
    joined = fourier.compute_leading_terms(series, FOURIER_TERMS).join(
        welch_power(series), join_keys
    )
    return project(joined, join_keys, magnitude="hypot(re, im)", welch_power="power")


def wavelet(series: Series) -> DataFrame:
    """Compute the Ricker wavelet coefficient for each ``width`` and leading ``position``."""
    # Only the first block is needed: the widest wavelet covers the first 114 points.
    per_width = extend(
        series.heads(), width=f"explode({literal_array(WAVELET_WIDTHS)})"
    )
    coefficients = per_width.withColumn("sums", _ricker_sums("xs", "width")).selectExpr(
        "*", "posexplode_outer(sums) AS (position, coefficient)"
    )
    return project(
        coefficients.filter("position < n"),
        [*series.ids, "width", "position", "coefficient"],
    )


@array_function
def _ricker_sums(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Compute leading coefficients from each series' first block, truncating wavelets to its length."""
    coefficients = np.zeros((len(values), WAVELET_POSITIONS))
    for width in np.unique(widths):
        n_taps = min(10 * width, values.shape[1])
        t_squared = np.square((np.arange(n_taps) - (n_taps - 1) / 2) / width)
        kernel = (
            2
            / (np.sqrt(3 * width) * np.pi**0.25)
            * (1 - t_squared)
            * np.exp(-t_squared / 2)
        )
        padded = np.pad(
            values[widths == width], ((0, 0), (n_taps // 2, WAVELET_POSITIONS))
        )
        indices = np.arange(n_taps)[::-1, None] + np.arange(WAVELET_POSITIONS)
        coefficients[widths == width] += (
            kernel[:, None] * padded.take(indices, axis=1)
        ).sum(axis=1)
    return coefficients


@array_function
def _periodogram(segments: np.ndarray) -> np.ndarray:
    """Compute the one-sided periodogram of each mean-centred, Hann-windowed segment."""
    length = segments.shape[1]
    window = (1 - np.cos(2 * np.pi * np.arange(length) / length)) / 2
    terms = np.fft.rfft((segments - segments.mean(axis=1, keepdims=True)) * window)
    power = np.square(np.abs(terms)) / np.square(window).sum()
    power[:, 1 : (length + 1) // 2] *= 2
    return power
