"""Statistical SQL expressions. Those marked "Aggregate" are for use with ``groupBy``."""

import numpy as np

from panelcast.functions.sql import array, literal

_QUADRATURE_NODES = 32


def exact_mean(value: str) -> str:
    """Aggregate: the mean, with no rounding error when all values are equal."""
    return f"if(min({value}) = max({value}), min({value}), avg({value}))"


def deviation(value: str, if_constant: float = 0.0) -> str:
    """Aggregate: the population standard deviation, or ``if_constant`` for constant input."""
    return (
        f"if(min({value}) = max({value}), {literal(if_constant)}, stddev_pop({value}))"
    )


def standard_scale(value: str) -> str:
    """Aggregate: the divisor that scales values to unit variance, or 1 for constant input."""
    return deviation(value, if_constant=1.0)


def min_max_scale(value: str) -> str:
    """Aggregate: the factor that scales values to unit range, or 1 for constant input."""
    return f"if(min({value}) = max({value}), 1D, try_divide(1D, max({value}) - min({value})))"


def min_max_offset(value: str) -> str:
    """Aggregate: the offset to add after :func:`min_max_scale` to shift the minimum to 0."""
    return f"0D - min({value}) * {min_max_scale(value)}"


def entropy(counts: str) -> str:
    """Aggregate: the entropy -sum(p * ln p) of class ``counts``; null if there are no classes."""
    total = f"sum({counts})"
    return f"if(count({counts}) = 1, 0D, ln({total}) - sum({counts} * ln({counts})) / {total})"


def interpolate(low: str, high: str, weight: str) -> str:
    """Interpolate linearly from ``low`` to ``high``; exact at weight 0 and for equal endpoints."""
    return f"{low} + ({weight}) * ({high} - {low})"


def equal_width_bin(value: str, low: str, high: str, n_bins: str) -> str:
    """Return the 0-based equal-width bin index of ``value`` over ``[low, high]``, inclusive."""
    position = f"try_divide({n_bins} * ({value} - {low}), {high} - {low})"
    return f"int(least({n_bins} - 1, floor(coalesce({position}, 0D))))"


def standard_normal(hash_expr: str) -> str:
    """Draw a standard normal sample from the two halves of a 64-bit hash using Box-Muller."""
    u1 = f"(shiftrightunsigned({hash_expr}, 32) + 0.5D) / {2**32}D"
    u2 = f"({hash_expr} & {2**32 - 1}) / {2**32}D"
    return f"(sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}))"


def student_t_two_sided(t: str, dof: str) -> str:
    """Return the two-sided p-value of Student's ``t`` with ``dof`` degrees of freedom.

    Substituting t = sqrt(dof) * tan(phi) makes the density proportional to cos(phi)^(dof - 1), so
    the p-value is a ratio of two integrals of a smooth function. The cost is independent of dof.
    """
    tail = _cosine_power_integral(f"atan(abs({t}) / sqrt({dof}))", dof)
    return f"least(1D, {tail} / {_cosine_power_integral('0D', dof)})"


def _cosine_power_integral(start: str, dof: str) -> str:
    """Integrate by Gauss-Legendre quadrature from ``start`` until the integrand is negligible."""
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    rule = array(
        f"named_struct('node', {literal((node + 1) / 2)}, 'weight', {literal(weight / 2)})"
        for node, weight in zip(nodes, weights)
    )
    width = f"least(pi() / 2 - {start}, 9 / sqrt({dof}))"
    log_cosine = f"-0.5D * log1p(pow(tan({start} + q.node * {width}), 2))"
    integrand = f"exp(({dof} - 1) * {log_cosine})"
    return (
        f"({width} * aggregate({rule}, 0D, (area, q) -> area + q.weight * {integrand}))"
    )
