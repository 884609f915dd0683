"""Discrete Fourier transforms of series, without centring, scaling or padding."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.functions.arrays import array_function, broadcast_keys_to_columns
from panelcast.functions.sql import quote
from panelcast.operators.relational import aggregate, extend, project
from panelcast.series.layout import LongSeries, Series, ShortSeries
from panelcast.sources.scratch import materialize

# Fourier terms up to this fraction of sum(|x|) are treated as floating-point noise and set to 0.
NOISE_FLOOR = 1e-9
# Number of adjacent rows or columns of the FFT grid that are transformed and shuffled together.
STRIPE_WIDTH = 32
_RUN_COLUMNS = ("stripe", "offset", "values")


def compute_leading_terms(series: Series, count: int) -> DataFrame:
    """Return ``re``, ``im`` and ``mass`` for each series and ``term`` below ``count``, up to n/2.

    Each block contributes a partial sum to every term and to ``mass``, the L1 norm sum(|x|).
    Short series have a single block, so they skip the final aggregation.
    """
    partial_sums = series.blocks.withColumn(
        "parts", _block_terms("slice(xs, 1, size)", "start", "n", str(count))
    )
    terms = partial_sums.selectExpr(
        "*", f"explode(sequence(0, int(least({count - 1}, n div 2)))) AS term"
    )
    keys = [*series.ids, "term"]
    exprs = {
        "re": "parts[2 * term + 1]",
        "im": "parts[2 * term + 2]",
        "mass": "parts[0]",
    }
    if isinstance(series, ShortSeries):
        return project(terms, keys, **exprs)
    return aggregate(
        terms, keys, **{name: f"sum({expr})" for name, expr in exprs.items()}
    )


def compute_magnitudes(series: Series) -> Series:
    """Return the magnitude spectrum (terms 0 to n/2) as a new series, with noise set to 0."""
    series = series.with_sum("mass", "abs(x)")
    denoise_expr = f"if(x <= {NOISE_FLOOR} * mass, 0D, x)"
    if isinstance(series, LongSeries):
        terms = project(
            _compute_distributed_magnitudes(series), [*series.ids, "i"], x=denoise_expr
        )
        return LongSeries.from_positions(materialize(terms, "spectrum"), series.ids)
    magnitudes = series.blocks.withColumn("xs", _moduli("xs"))
    return ShortSeries.from_arrays(
        extend(magnitudes, xs=f"transform(xs, x -> {denoise_expr})"), series.ids
    )


def _compute_distributed_magnitudes(series: LongSeries) -> DataFrame:
    """Compute the magnitude ``x`` of each term ``i`` in O(n log n), with O(sqrt(n)) values per group.

    Bluestein's algorithm expresses a DFT of any length as a convolution with a chirp. The
    convolution uses four-step FFTs on a square grid: transform the columns, shuffle, transform
    the rows, multiply, then invert those steps. Each shuffled record holds a contiguous run of
    complex ``values`` and its ``offset`` in a ``stripe`` of grid lines (rows or columns). A
    stripe is ordered by position along the line, then by line.
    """
    grid_size = f"{STRIPE_WIDTH} * bigint(ceil(sqrt(1.5D * n + 1) / {STRIPE_WIDTH}))"
    exprs = {"side": grid_size, "start": "start", "xs": "slice(xs, 1, size)"}
    blocks = project(series.blocks, [*series.ids, "n", "mass"], **exprs)
    key_schema = blocks.drop("start", "xs").schema
    run_schema, term_schema = (
        StructType([*key_schema, *StructType.fromDDL(ddl)])
        for ddl in (
            "stripe bigint, offset bigint, values array<double>",
            "i bigint, x double",
        )
    )
    df = blocks.mapInArrow(_build_signal_and_chirp, run_schema)
    steps = {
        _fft_columns: run_schema,
        _convolve_rows: run_schema,
        _ifft_columns: term_schema,
    }
    for step, schema in steps.items():
        stripes = df.groupBy(*map(quote, key_schema.names), "stripe")
        df = stripes.applyInArrow(_make_stripe_udf(step), schema)
    return df


def _build_signal_and_chirp(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's runs by column stripe, with the chirp grid stacked below the signal grid."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        n, grid_size, start = (
            block[name][0].as_py() for name in ("n", "side", "start")
        )
        x = block["xs"].flatten().to_numpy()
        i = start + np.arange(len(x))
        # Reduce i**2 modulo 2n in integer arithmetic to preserve phase precision in long series.
        squares = (start**2 % (2 * n) + (i - start) * (i + start)) % (2 * n)
        chirp = np.exp(1j * np.pi * squares / n)
        in_first_half = i <= n // 2
        indices = np.concatenate(
            [i, grid_size**2 + i[in_first_half], 2 * grid_size**2 - i[i > 0][::-1]]
        )
        values = np.concatenate(
            [x * chirp.conj(), chirp[in_first_half], chirp[i > 0][::-1]]
        )
        run_starts = np.flatnonzero(
            (np.diff(indices, prepend=indices[0]) != 1) | (indices % STRIPE_WIDTH == 0)
        )
        rows, columns = np.divmod(indices[run_starts], grid_size)
        runs = _pack_runs(
            columns // STRIPE_WIDTH,
            rows * STRIPE_WIDTH + columns % STRIPE_WIDTH,
            values,
            run_starts,
        )
        yield broadcast_keys_to_columns(block.drop_columns(["start", "xs"]), runs)


def _make_stripe_udf(
    step: Callable[[np.ndarray, int, int], dict],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``step(values, stripe, n)`` for ``applyInArrow``.

    The axes of ``values`` are grid (signal or chirp), position along the line, and line.
    """

    def fft_step(runs: pa.Table) -> pa.Table:
        n, grid_size, stripe = (
            runs[name][0].as_py() for name in ("n", "side", "stripe")
        )
        list_array = runs["values"].combine_chunks()
        values = np.zeros(2 * grid_size * STRIPE_WIDTH, complex)
        lengths = list_array.value_lengths().to_numpy() // 2
        flat_values = list_array.flatten().to_numpy()
        shifts = runs["offset"].to_numpy() - (lengths.cumsum() - lengths)
        values[np.arange(lengths.sum()) + shifts.repeat(lengths)] = flat_values.view(
            complex
        )
        columns = step(values.reshape(2, grid_size, STRIPE_WIDTH), stripe, n)
        return broadcast_keys_to_columns(runs.drop_columns(list(_RUN_COLUMNS)), columns)

    return fft_step


def _fft_columns(values: np.ndarray, stripe: int, _: int) -> dict:
    return _transpose_tiles(
        np.fft.fft(values, axis=1) * _compute_twiddle_factors(values.shape[1], stripe),
        stripe,
    )


def _convolve_rows(values: np.ndarray, stripe: int, _: int) -> dict:
    product = np.fft.fft(values, axis=1).prod(axis=0, keepdims=True)
    return _transpose_tiles(
        np.fft.ifft(product, axis=1)
        / _compute_twiddle_factors(values.shape[1], stripe),
        stripe,
    )


def _ifft_columns(values: np.ndarray, stripe: int, n: int) -> dict:
    grid_size = values.shape[1]
    i = (
        np.arange(grid_size)[:, None] * grid_size
        + stripe * STRIPE_WIDTH
        + np.arange(STRIPE_WIDTH)
    )
    return {
        "i": i[i <= n // 2],
        "x": np.abs(np.fft.ifft(values[0], axis=0)[i <= n // 2]),
    }


def _compute_twiddle_factors(grid_size: int, stripe: int) -> np.ndarray:
    line_indices = stripe * STRIPE_WIDTH + np.arange(STRIPE_WIDTH)
    return np.exp(
        -2j * np.pi * np.outer(np.arange(grid_size), line_indices) / grid_size**2
    )


def _transpose_tiles(values: np.ndarray, stripe: int) -> dict:
    """Transpose a stripe's square tiles and pack each as a run for its stripe in the next step."""
    grid_size = values.shape[1]
    tiles = values.reshape(-1, STRIPE_WIDTH, STRIPE_WIDTH).transpose(0, 2, 1)
    grid_indices, target_stripes = np.divmod(
        np.arange(len(tiles)), grid_size // STRIPE_WIDTH
    )
    offsets = (grid_indices * grid_size + stripe * STRIPE_WIDTH) * STRIPE_WIDTH
    return _pack_runs(
        target_stripes, offsets, tiles.ravel(), np.arange(len(tiles)) * STRIPE_WIDTH**2
    )


def _pack_runs(
    stripes: np.ndarray, offsets: np.ndarray, values: np.ndarray, run_starts: np.ndarray
) -> dict:
    list_offsets = 2 * np.append(run_starts, len(values)).astype(np.int32)
    list_array = pa.ListArray.from_arrays(list_offsets, values.view(float))
    return dict(zip(_RUN_COLUMNS, (stripes, offsets, list_array)))


@array_function
def _moduli(values: np.ndarray) -> np.ndarray:
    return np.abs(np.fft.rfft(values))


@array_function
def _block_terms(
    values: np.ndarray, start: np.ndarray, n: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Return each block's sum(|x|), followed by its real and imaginary partial sums per term."""
    terms = np.arange(min(count[0], n.max() // 2 + 1))
    partial_sums = np.empty((len(values), len(terms)), complex)
    for length in np.unique(n):
        mask = n == length
        phase_step = -2j * np.pi / length
        dft_matrix = np.vander(
            np.exp(phase_step * np.arange(values.shape[1])), len(terms), increasing=True
        )
        partial_sums[mask] = (
            values[mask]
            @ dft_matrix
            * np.exp(phase_step * (np.outer(start[mask], terms) % length))
        )
    return np.column_stack([np.abs(values).sum(axis=1), partial_sums.view(float)])
