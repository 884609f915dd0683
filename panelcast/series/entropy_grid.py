"""Approximate template match counts for long series in linear time.

A window of length 2 or 3 is a point in 2D or 3D space, and its matches lie in a box around it.
Windows are binned into grid cells, and each box is centred on the cell instead of the window,
which shifts it by at most 1/50 of its width. The match count is then a sum over neighbouring
cells. The grid is partitioned into tiles, so a task holds at most one tile's cells at a time,
regardless of how many windows they contain. Cells are shuffled as arrays, not as individual rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.functions.arrays import broadcast_keys_to_columns
from panelcast.functions.sql import quote
from panelcast.operators.relational import aggregate, project
from panelcast.series.layout import Series

# Number of cells a box extends on each side of its centre cell.
RADIUS_CELLS = 12
TILE_SIZE = 72
# Tile size including the halo needed by boxes near its edges.
_PADDED_TILE_SIZE = TILE_SIZE + 2 * RADIUS_CELLS
_TILE_AXES = ("tile_0", "tile_1", "tile_2")
_TILE_SCHEMA = """percent int, length int, tile_0 bigint, tile_1 bigint, tile_2 bigint,
    cells array<int>, windows array<int>"""
_BLOCKS_PER_BATCH = 256


def matches_on_grid(series: Series, percents: Sequence[int]) -> DataFrame:
    """Estimate match statistics per series and radius (a ``percent`` of the standard deviation).

    For window lengths 2 and 3, ``pairs_<length>`` is the number of ordered pairs of matching
    windows, and ``phi_<length>`` is the mean log fraction of windows that match each window.
    """
    ids = [*series.ids, "n"]
    group_keys = [*ids, "percent"]
    tile_keys = [*ids, "percent", "length", *_TILE_AXES]

    def bin_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_blocks in _group_consecutive_rows(batches, ids):
            while chunk := list(islice(series_blocks, _BLOCKS_PER_BATCH)):
                mu, sigma = (chunk[0][name][0].as_py() for name in ("mu", "sigma"))
                centred = (
                    np.concatenate(list(map(_build_sliding_windows, chunk)), axis=1)
                    - mu
                )
                for percent, length in product(percents, (2, 3)):
                    # The radius is half the box width. The mean falls on a cell boundary, and a
                    # constant series maps to a single cell.
                    cell_width = (
                        percent / 100 * sigma / (RADIUS_CELLS + 0.5) if sigma else 1.0
                    )
                    key = {"percent": np.int32([percent]), "length": np.int32([length])}
                    tiles = _group_cells_by_tile(
                        np.floor(centred[:length] / cell_width)
                    )
                    yield broadcast_keys_to_columns(
                        broadcast_keys_to_columns(chunk[0].select(ids), key), tiles
                    )

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_PADDED_TILE_SIZE**3, np.int64)
        for tile_rows in _group_consecutive_rows(batches, tile_keys):
            occupied_cells = []
            for row in tile_rows:
                cells, window_counts = (
                    row[name].flatten().to_numpy() for name in ("cells", "windows")
                )
                occupied_cells.append(cells[(counts[cells] == 0) & (window_counts > 0)])
                counts[cells] += window_counts
            cells = np.concatenate(occupied_cells)
            sums, counts[cells] = _compute_tile_sums(cells, counts[cells]), 0
            yield broadcast_keys_to_columns(
                row.select([*group_keys, "length"]), {"sums": [sums]}
            )

    def build_schema(ddl: str) -> StructType:
        return StructType(
            [*project(series.blocks, ids).schema, *StructType.fromDDL(ddl)]
        )

    blocks = project(series.blocks, [*ids, "mu", "sigma", "size", "xs"])
    by_series = blocks.sortWithinPartitions(*map(quote, series.ids))
    binned = by_series.mapInArrow(bin_windows, build_schema(_TILE_SCHEMA))
    by_tile = binned.repartition(*map(quote, tile_keys)).sortWithinPartitions(
        *map(quote, tile_keys)
    )
    sums_schema = build_schema("percent int, length int, sums array<double>")
    agg_exprs = {}
    for length in (2, 3):
        n_windows, n_pairs, log_sum = (
            f"sum(if(length = {length}, sums[{k}], 0))" for k in range(3)
        )
        agg_exprs[f"pairs_{length}"] = n_pairs
        agg_exprs[f"phi_{length}"] = (
            f"try_divide({log_sum}, {n_windows}) - ln({n_windows})"
        )
    return aggregate(
        by_tile.mapInArrow(count_matches, sums_schema), group_keys, **agg_exprs
    )


def _group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by ``keys``, streaming each group as single-row batches."""
    keyed_rows = (
        (key, batch.slice(row, 1))
        for batch in batches
        for row, key in enumerate(batch.select(list(keys)).to_pylist())
    )
    for _, group in groupby(keyed_rows, lambda pair: pair[0]):
        yield (row for _, row in group)


def _build_sliding_windows(block: pa.RecordBatch) -> np.ndarray:
    """Return the length-3 windows that start in a block, NaN-padded past the end of the series."""
    xs = np.append(block["xs"].flatten().to_numpy(), [np.nan] * 2)
    size = block["size"][0].as_py()
    return np.array([xs[offset : offset + size] for offset in range(3)])


def _group_cells_by_tile(coordinates: np.ndarray) -> dict[str, pa.Array]:
    """Count windows per grid cell and group the cells by tile, including each tile's halo."""
    is_complete = ~np.isnan(coordinates).any(axis=0)
    padded = np.pad(
        coordinates[:, is_complete].astype(np.int64),
        ((0, 3 - len(coordinates)), (0, 1)),
    )
    # The zero-weight dummy window keeps series with no complete windows in the result.
    table = pa.table(
        [*padded, np.arange(padded.shape[1]) < is_complete.sum()], [*_TILE_AXES, "real"]
    )
    histogram = table.group_by(_TILE_AXES, use_threads=False).aggregate(
        [("real", "sum")]
    )
    cells = np.array([histogram[name] for name in _TILE_AXES])
    window_counts = np.array(histogram["real_sum"])
    # Offset by half a tile so the dense cells around the mean share one tile.
    tiles, positions = np.divmod(cells + TILE_SIZE // 2, TILE_SIZE)
    for axis in range(3):
        direction = (positions[axis] >= TILE_SIZE - RADIUS_CELLS).astype(int) - (
            positions[axis] < RADIUS_CELLS
        )
        edge_indices = np.flatnonzero(direction)
        shift = np.outer(np.arange(3) == axis, direction[edge_indices])
        tiles = np.hstack([tiles, tiles[:, edge_indices] + shift])
        positions = np.hstack(
            [positions, positions[:, edge_indices] - TILE_SIZE * shift]
        )
        window_counts = np.append(window_counts, window_counts[edge_indices])
    flat_indices = np.ravel_multi_index(
        tuple(positions + RADIUS_CELLS), (_PADDED_TILE_SIZE,) * 3
    )
    columns = {
        "cells": flat_indices.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    groups = pa.table(dict(zip(_TILE_AXES, tiles)) | columns).group_by(
        _TILE_AXES, use_threads=False
    )
    per_tile = groups.aggregate([(name, "list") for name in columns])
    return {
        name.removesuffix("_list"): per_tile[name].combine_chunks()
        for name in per_tile.column_names
    }


def _compute_tile_sums(cells: np.ndarray, window_counts: np.ndarray) -> list[float]:
    """Return the window count, match count and sum of ln(matches) for a tile's non-halo cells.

    Self-matches are excluded from the match count but included in the logarithms.
    """
    coordinates = np.array(np.unravel_index(cells, (_PADDED_TILE_SIZE,) * 3))
    is_interior = (
        (coordinates >= RADIUS_CELLS) & (coordinates < RADIUS_CELLS + TILE_SIZE)
    ).all(axis=0)
    matches = _compute_box_sums(list(coordinates), window_counts, is_interior)
    weights = window_counts[is_interior].astype(float)
    return [weights.sum(), weights @ (matches - 1), weights @ np.log(matches)]


def _compute_box_sums(
    coordinates: list[np.ndarray], window_counts: np.ndarray, is_interior: np.ndarray
) -> np.ndarray:
    """Count the windows in the box around each interior cell using a summed-area table."""
    sums = np.zeros(is_interior.sum())
    if not is_interior.any():
        return sums
    levels, indices = zip(
        *(np.unique(axis, return_inverse=True) for axis in coordinates)
    )
    prefix_sums = np.zeros([len(axis_levels) + 1 for axis_levels in levels], np.int64)
    prefix_sums[tuple(index + 1 for index in indices)] = window_counts
    for axis in range(prefix_sums.ndim):
        prefix_sums.cumsum(axis, out=prefix_sums)
    box_bounds = [
        [
            np.searchsorted(axis_levels, axis[is_interior] + offset)
            for offset in (RADIUS_CELLS + 1, -RADIUS_CELLS)
        ]
        for axis_levels, axis in zip(levels, coordinates)
    ]
    for corner in product((0, 1), repeat=prefix_sums.ndim):
        sums += (-1) ** sum(corner) * prefix_sums[
            tuple(bounds[side] for bounds, side in zip(box_bounds, corner))
        ]
    return sums
