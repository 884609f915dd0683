"""Brute-force reference implementations of the series descriptors, for a single series.

Each public function is named after a descriptor family and yields that family's expected rows.
"""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _mean(x):
    return float(sum(map(Fraction, x)) / len(x))


def _standard_deviation(x):
    return math.sqrt(np.mean((x - _mean(x)) ** 2))


def _safe_divide(top, bottom):
    return top / bottom if bottom else None


def _mean_or_default(values, default):
    return np.mean(values) if len(values) else default


def _quantile(x, fraction):
    ordered = sorted(x)
    position = fraction * (len(x) - 1)
    low = ordered[math.floor(position)]
    high = ordered[math.ceil(position)]
    return low + float(position % 1) * (high - low)


def _entropy(labels):
    counts = np.array(list(Counter(labels).values()))
    return (
        -np.sum(counts / counts.sum() * np.log(counts / counts.sum()))
        if len(counts)
        else None
    )


def _binned_entropy(x, bins):
    if np.ptp(x) == 0:
        return 0.0
    return _entropy(np.minimum(bins - 1, np.floor(bins * (x - x.min()) / np.ptp(x))))


def _sliding_windows(x, length):
    return sliding_window_view(x, length) if len(x) >= length else np.empty((0, length))


def _autocorrelation_at_lag(x, lag):
    if np.ptp(x) == 0 or lag >= len(x):
        return None
    z = (x - _mean(x)) / _standard_deviation(x)
    return np.mean(z[: len(x) - lag] * z[lag:])


def _fit_line(y):
    n, t = len(y), np.arange(len(y))
    if n == 1:
        return dict.fromkeys(["slope", "intercept", "r", "slope_stderr"])
    slope = np.sum((t - t.mean()) * (y - _mean(y))) / np.sum((t - t.mean()) ** 2)
    residuals = y - _mean(y) - slope * (t - t.mean())
    return {
        "slope": slope,
        "intercept": _mean(y) - slope * t.mean(),
        "r": np.corrcoef(t, y)[0, 1] if np.ptp(y) > 1e-14 * np.abs(y).max() else None,
        "slope_stderr": (
            math.sqrt(np.mean(residuals**2) / (n - 2) / t.var()) if n > 2 else None
        ),
    }


def _student_t_p_value(t, dof):
    """Compute the two-sided p-value using the finite trigonometric series."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    odd = dof % 2
    term, total = math.cos(angle) ** odd, 0.0
    for k in range(1 + odd, dof, 2):
        total += term
        term *= k / (k + 1) * math.cos(angle) ** 2
    scaled_sum = math.sin(angle) * total
    return 1 - (2 / math.pi * (angle + scaled_sum) if odd else scaled_sum)


def _condition_number(design):
    norms = np.linalg.norm(design, axis=0)
    return np.linalg.cond(design / norms) if norms.all() else math.inf


def _welch_psd(x):
    length = min(len(x), 256)
    window = (1 - np.cos(2 * np.pi * np.arange(length) / length)) / 2
    segments = [
        segment - _mean(segment) for segment in _sliding_windows(x, length)[::128]
    ]
    power = np.mean(np.abs(np.fft.rfft(segments * window)) ** 2, axis=0) / np.sum(
        window**2
    )
    return np.array([p if 2 * k in (0, length) else 2 * p for k, p in enumerate(power)])


def _count_matches_per_template(x, length, radius):
    templates = _sliding_windows(x, length)
    return np.array(
        [
            np.sum(np.abs(templates - template).max(axis=1) <= radius)
            for template in templates
        ]
    )


def _longest_run_length(flags):
    return max((len(list(run)) for flag, run in groupby(flags) if flag), default=0)


def summary(x):
    yield {
        "n_points": len(x),
        "total": math.fsum(x),
        "mean": _mean(x),
        "minimum": x.min(),
        "maximum": x.max(),
        "energy": x @ x,
        "root_mean_square": math.sqrt(x @ x / len(x)),
    }


def moments(x):
    n, (m2, m3, m4) = len(x), (np.mean((x - _mean(x)) ** power) for power in (2, 3, 4))
    row = {"variance": m2, "standard_deviation": math.sqrt(m2)}
    row |= {
        "variation_coefficient": _safe_divide(m2**0.5, _mean(x)),
        "skewness": None,
        "kurtosis": None,
    }
    if m2 and n > 2:
        row["skewness"] = m3 / m2**1.5 * math.sqrt(n * (n - 1)) / (n - 2)
    if m2 and n > 3:
        row["kurtosis"] = (
            ((n + 1) * (m4 / m2**2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
        )
    yield row


def deciles(x):
    yield {f"q{percent}": np.percentile(x, percent) for percent in range(10, 100, 10)}


def shape_flags(x):
    def is_greater(left, right):
        return (
            ...
            if np.ptp(x) and math.isclose(left, right, rel_tol=1e-12)
            else left > right
        )

    sigma = _standard_deviation(x)
    skew = abs(_mean(x) - np.median(x))
    for percent in range(5, 100, 5):
        yield {
            "r_percent": percent,
            "large_deviation": is_greater(sigma, percent / 100 * np.ptp(x)),
            "looks_symmetric": is_greater(percent / 100 * np.ptp(x), skew),
            "variance_above_deviation": is_greater(sigma**2, sigma),
        }


def threshold_counts(x):
    mean = sum(map(Fraction, x)) / len(x)
    squares = [(Fraction(value) - mean) ** 2 for value in x]
    variance = sum(squares) / len(x)
    thresholds = {
        r: Fraction(r) ** 2 * variance for r in "0.5 1 1.5 2 2.5 3 5 6 7 10".split()
    }
    yield {
        "n_above_mean": np.sum(x > float(mean)),
        "n_below_mean": np.sum(x < float(mean)),
        "n_minus_one": np.sum(x == -1),
        "n_zero": np.sum(x == 0),
        "n_one": np.sum(x == 1),
        "n_in_unit_range": np.sum((x >= -1) & (x < 1)),
        "share_nonnegative": np.mean(x >= 0),
        "share_nonpositive": np.mean(x <= 0),
        **{
            f"beyond_{r.replace('.', '_')}_sigma": np.mean(
                [square > threshold for square in squares]
            )
            for r, threshold in thresholds.items()
        },
    }


def repeats(x):
    counts = Counter(x)
    repeated = {value: count for value, count in counts.items() if count > 1}
    yield {
        "has_repeat": bool(repeated),
        "minimum_repeats": x.min() in repeated,
        "maximum_repeats": x.max() in repeated,
        "repeated_value_share": len(repeated) / len(counts),
        "repeated_point_share": sum(repeated.values()) / len(x),
        "repeated_value_sum": math.fsum(repeated),
        "repeated_point_sum": math.fsum(
            value * count for value, count in repeated.items()
        ),
        "distinct_share": len(counts) / len(x),
    }


def changes(x):
    diffs = np.diff(x)
    yield {
        "abs_change_sum": np.abs(diffs).sum(),
        "mean_abs_change": _mean_or_default(np.abs(diffs), None),
        "mean_change": _mean_or_default(diffs, None),
        "mean_second_derivative": _mean_or_default(np.diff(diffs) / 2, None),
        "complexity": np.linalg.norm(diffs),
        "complexity_normalized": _safe_divide(
            np.linalg.norm(diffs), _standard_deviation(x)
        )
        or 0.0,
    }


def extrema_locations(x):
    yield {
        "first_minimum": x.argmin() / len(x),
        "last_minimum": 1 - x[::-1].argmin() / len(x),
        "first_maximum": x.argmax() / len(x),
        "last_maximum": 1 - x[::-1].argmax() / len(x),
    }


def longest_runs(x):
    above = _longest_run_length(x > _mean(x))
    below = _longest_run_length(x < _mean(x))
    yield {"n_points": len(x), "longest_above": above, "longest_below": below}


def peaks_crossings(x):
    peaks = {
        f"peaks_{s}": sum(
            window[s] > np.delete(window, s).max()
            for window in _sliding_windows(x, 2 * s + 1)
        )
        for s in (1, 3, 5, 10, 50)
    }
    levels = {"minus_one": -1, "zero": 0, "one": 1}
    yield peaks | {
        f"crossings_{name}": np.diff(x > level).sum() for name, level in levels.items()
    }


def nonlinearity(x):
    for lag in (1, 2, 3):
        a, b, c = _sliding_windows(x, 2 * lag + 1)[:, ::lag].T
        yield {
            "lag": lag,
            "triple_product": _mean_or_default(a * b * c, None),
            "reversal_asymmetry": _mean_or_default(c * c * b - b * a * a, None),
        }


def mass_profile(x):
    cumulative = list(accumulate(Fraction(abs(value)) for value in x))
    for decile, segment in enumerate(np.array_split(x, 10), start=1):
        index = next(
            i
            for i, mass in enumerate(cumulative)
            if 10 * mass >= decile * cumulative[-1]
        )
        yield {
            "tenth": decile,
            "mass_location": (index + 1) / len(x) if x.any() else None,
            "energy_share": _safe_divide(segment @ segment, x @ x),
        }


def corridor_changes(x):
    for low, high in combinations(range(0, 101, 20), 2):
        in_range = (x >= _quantile(x, Fraction(low, 100))) & (
            x <= _quantile(x, Fraction(high, 100))
        )
        diffs = np.diff(x)[in_range[:-1] & in_range[1:]]
        yield {
            "low_percent": low,
            "high_percent": high,
            "n_steps": len(diffs),
            "mean_change": _mean_or_default(diffs, 0.0),
            "change_variance": diffs.var() if len(diffs) else 0.0,
            "mean_abs_change": _mean_or_default(np.abs(diffs), 0.0),
            "abs_change_variance": np.abs(diffs).var() if len(diffs) else 0.0,
        }


def linear_trend(x):
    fit = _fit_line(x)
    if fit["slope_stderr"] is None or fit["r"] is None:
        yield fit | {"p_value": None}
    elif fit["slope_stderr"] == 0:
        yield fit | {"p_value": 0.0}
    else:
        yield fit | {
            "p_value": _student_t_p_value(
                fit["slope"] / fit["slope_stderr"], len(x) - 2
            )
        }


def chunked_trend(x):
    statistics = {
        "max": max,
        "min": min,
        "mean": _mean,
        "var": lambda chunk: _standard_deviation(chunk) ** 2,
    }
    for length in (5, 10, 50):
        chunks = [x[start : start + length] for start in range(0, len(x), length)]
        for name, statistic in statistics.items():
            row = {"chunk_length": length, "statistic": name, "n_chunks": len(chunks)}
            yield row | _fit_line(np.array([statistic(chunk) for chunk in chunks]))


def autocorrelation(x):
    acf = [
        r for lag in range(1, 41) if (r := _autocorrelation_at_lag(x, lag)) is not None
    ]
    statistics = {"acf_mean": np.mean, "acf_median": np.median, "acf_variance": np.var}
    row = {f"acf_{lag}": _autocorrelation_at_lag(x, lag) for lag in range(10)}
    yield row | {
        name: statistic(acf) if acf else None for name, statistic in statistics.items()
    }


def autocorrelation_by_lag(x):
    for lag in range(1, min(41, len(x))):
        yield {
            "lag": lag,
            "n_pairs": len(x) - lag,
            "autocorrelation": _autocorrelation_at_lag(x, lag),
        }


def partial_autocorrelation(x):
    acf = [_autocorrelation_at_lag(x, lag) for lag in range(10)]
    solvable = np.ptp(x) > 0
    for order in range(1, 10):
        toeplitz = [[acf[abs(i - j)] for j in range(order)] for i in range(order)]
        solvable = solvable and order < len(x) // 2 and np.linalg.cond(toeplitz) < 1e12
        pacf = np.linalg.solve(toeplitz, acf[1 : order + 1])[-1] if solvable else None
        yield {"lag": order, "partial_autocorrelation": pacf}


def autoregression(x):
    windows = _sliding_windows(x, 11)
    design = np.column_stack([np.ones(len(windows)), windows[:, -2::-1]])
    if len(x) < 22 or _condition_number(design) > 1e13:
        coefficients = [None] * 11
    elif _condition_number(design) > 1e4:
        coefficients = [...] * 11
    else:
        coefficients = np.linalg.lstsq(design, windows[:, -1])[0]
    names = ["intercept", *(f"ar_{lag}" for lag in range(1, 11))]
    yield {"n_points": len(x)} | dict(zip(names, coefficients))


def dickey_fuller(x):
    row = {"n_observations": max(len(x) - 2, 0), "gamma": None, "statistic": None}
    diffs = np.diff(x)
    design = np.column_stack([np.ones(row["n_observations"]), x[1:-1], diffs[:-1]])
    if len(x) >= 6 and _condition_number(design) < 1e13:
        norms = np.linalg.norm(design, axis=0)
        pinv = np.linalg.pinv(design / norms) / norms[:, None]
        coefficients = pinv @ diffs[1:]
        rss = np.sum((diffs[1:] - design @ coefficients) ** 2)
        row["gamma"] = coefficients[1]
        if rss > 1e-12 * np.sum(diffs[1:] ** 2):
            row["statistic"] = coefficients[1] / math.sqrt(
                rss / (len(x) - 5) * pinv[1] @ pinv[1]
            )
    yield row


def drift_fit(x):
    row = dict.fromkeys(["c3", "c2", "c1", "c0", "fixed_point"])
    edges = (
        [_quantile(x[:-1], Fraction(j, 30)) for j in range(31)] if len(x) >= 5 else []
    )
    if len(set(edges)) == 31:
        bins = np.maximum(1, np.searchsorted(edges, x[:-1]))
        means = [
            (x[:-1][bins == b].mean(), np.diff(x)[bins == b].mean()) for b in set(bins)
        ]
        if len(means) >= 4:
            levels, diffs = np.array(means).T
            cubic = np.polynomial.Polynomial.fit(levels, diffs, 3).trim(
                1e-11 * np.abs(diffs).max()
            )
            coefficients = [*cubic.convert().coef, 0.0, 0.0, 0.0][:4]
            root = max(
                (root.real for root in cubic.roots() if root.imag == 0), default=None
            )
            row = dict(zip(row, [*reversed(coefficients), root]))
    yield row


def fourier_terms(x):
    tolerance = 1e-9 * np.abs(x).sum()
    for k, term in enumerate(np.fft.rfft(x)[:100]):
        real, imag = (
            part if abs(part) > tolerance else 0.0 for part in (term.real, term.imag)
        )
        yield {
            "term": k,
            "real_part": real,
            "imaginary_part": imag,
            "magnitude": math.hypot(real, imag),
            "angle": math.degrees(math.atan2(imag, real)),
        }


def spectral_shape(x):
    row = dict.fromkeys(["centroid", "variance", "skewness", "kurtosis"])
    weights = np.abs(np.fft.rfft(x))
    weights[weights <= 1e-9 * np.abs(x).sum()] = 0
    if x.any():
        centroid = np.average(np.arange(len(weights)), weights=weights)
        offsets = np.arange(len(weights)) - centroid
        m2, m3, m4 = (
            np.average(offsets**power, weights=weights) for power in (2, 3, 4)
        )
        row |= {"centroid": centroid, "variance": m2}
        if m2 >= 0.5:
            row |= {"skewness": m3 / m2**1.5, "kurtosis": m4 / m2**2}
    yield row


def spectral_density(x):
    power = _welch_psd(x) if len(x) > 1 else []
    has_entropy = len(x) >= 5 and np.ptp(x) > 0
    yield {f"power_{k}": power[k] if k < len(power) else None for k in (2, 5, 8)} | {
        f"entropy_{b}": _binned_entropy(power, b) if has_entropy else None
        for b in (2, 3, 5, 10, 100)
    }


def spectrum(x):
    power = _welch_psd(x) if len(x) > 1 else [None]
    for k, (term, welch_power) in enumerate(zip(np.fft.rfft(x)[:100], power)):
        yield {"term": k, "magnitude": abs(term), "welch_power": welch_power}


def wavelet(x):
    for width in (2, 5, 10, 20):
        taps = min(10 * width, len(x))
        t = (np.arange(taps) - (taps - 1) / 2) / width
        ricker = (
            2
            / (math.sqrt(3 * width) * math.pi**0.25)
            * (1 - t**2)
            * np.exp(-(t**2) / 2)
        )
        coefficients = np.convolve(x, ricker)[(taps - 1) // 2 :]
        for position in range(min(15, len(x))):
            yield {
                "width": width,
                "position": position,
                "coefficient": coefficients[position],
            }


def histogram_stats(x):
    row = {"binned_entropy": _binned_entropy(x, 10)}
    for length in range(3, 8):
        patterns = np.argsort(_sliding_windows(x, length), kind="stable")
        row[f"permutation_entropy_{length}"] = _entropy(map(tuple, patterns))
    digits = Counter(int(np.format_float_scientific(abs(value))[0]) for value in x)
    counts = [digits[digit] for digit in range(1, 10)]
    benford = np.log10(1 + 1 / np.arange(1, 10))
    yield row | {
        "benford_correlation": (
            np.corrcoef(benford, counts)[0, 1] if np.ptp(counts) else None
        )
    }


def lz_complexity(x):
    for levels in (2, 3, 5, 10, 100):
        phrases, phrase = set(), ()
        for symbol in np.maximum(1, np.ceil(levels * (x - x.min()) / (np.ptp(x) or 1))):
            phrase += (symbol,)
            if phrase not in phrases:
                phrases.add(phrase)
                phrase = ()
        yield {
            "n_levels": levels,
            "n_phrases": len(phrases),
            "complexity": len(phrases) / len(x),
        }


def sample_entropy(x):
    radius = 0.2 * _standard_deviation(x)
    matches_2, matches_3 = (
        np.sum(_count_matches_per_template(x, length, radius) - 1) for length in (2, 3)
    )
    entropy = math.log(matches_2 / matches_3) if matches_3 else None
    yield {"n_points": len(x), "radius": radius, "sample_entropy": entropy}


def template_entropy(x):
    def phi(length, percent):
        matches = _count_matches_per_template(
            x, length, percent / 100 * _standard_deviation(x)
        )
        return np.mean(np.log(matches / len(matches)))

    yield {"sample_entropy": next(sample_entropy(x))["sample_entropy"]} | {
        f"approximate_entropy_{r}": abs(phi(2, r) - phi(3, r)) if len(x) >= 4 else None
        for r in (10, 30, 50, 70, 90)
    }


def matrix_profile(x):
    starts = np.flatnonzero(np.ptp(_sliding_windows(x, 12), axis=1))
    normalized = np.array(
        [
            (window - window.mean()) / window.std()
            for window in _sliding_windows(x, 12)[starts]
        ]
    )
    profile = [
        np.linalg.norm(normalized[outside_exclusion_zone] - window, axis=1).min()
        for start, window in zip(starts, normalized)
        if (outside_exclusion_zone := np.abs(starts - start) > 3).any()
    ]
    names = ["minimum", "maximum", "mean", "q25", "median", "q75"]
    values = [None] * 6
    if profile:
        quartiles = np.percentile(profile, [25, 50, 75])
        values = [min(profile), max(profile), np.mean(profile), *quartiles]
    yield {"n_windows": len(profile)} | dict(zip(names, values))


def core_descriptors(x):
    yield {
        "length": len(x),
        "mean": _mean(x),
        "median": np.median(x),
        "minimum": x.min(),
        "maximum": x.max(),
        "standard_deviation": _standard_deviation(x),
        "variation_coefficient": _safe_divide(_standard_deviation(x), _mean(x)),
        "mean_abs_change": _mean_or_default(np.abs(np.diff(x)), None),
        "trend_slope": _fit_line(x)["slope"],
        "autocorrelation_1": _autocorrelation_at_lag(x, 1),
        "longest_above_mean": _longest_run_length(x > _mean(x)),
        "first_maximum": x.argmax() / len(x),
    }
