"""Expression builders shared by the Spark SQL operators."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_expr: str) -> str:
    """Build an inclusive prefix scan over an array of non-negative numbers.

    ``combine_expr`` is an associative SQL expression in ``own`` and ``earlier``. Each pass doubles
    the lookback distance, so the scan is O(n log n); appending to an array would be O(n^2).
    """
    lookback_expr = "coalesce(get(so_far, i - shiftleft(1, pass)), 0)"
    step_expr = f"zip_with(so_far, transform(so_far, (own, i) -> {lookback_expr}), (own, earlier) -> {combine_expr})"
    passes = "sequence(0, int(log2(size(numbers) + 1)))"
    return let(
        "numbers",
        values,
        f"aggregate({passes}, numbers, (so_far, pass) -> {step_expr})",
    )


def interleave(segments: str, separators: str) -> str:
    """Build an expression that concatenates n + 1 ``segments`` with n ``separators`` between them."""
    pairs = f"zip_with({segments}, {separators}, (gap, filling) -> concat_ws('', gap, filling))"
    return f"array_join({pairs}, '')"
