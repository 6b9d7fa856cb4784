"""Iterative grid algorithms that run per tile to avoid a shuffle on every iteration.

Spark partitions cells into square tiles, which bounds task size, and NumPy iterates within each.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.runtime import ScratchStorage

TILE_CELLS = 128
TILE_GROWTH = 16

# Offset that makes all indexes non-negative. Its alternating bits prevent the cells around
# index 0 from falling on a tile boundary at every tile size.
_ORIGIN = 0x2AAAAAAA


def cell_id(y: Column, x: Column) -> Column:
    """Encode a cell as a bigint that sorts by (y, x), for indexes between -2**29 and 2**29."""
    return F.shiftleft(y.cast("bigint") + _ORIGIN, 32) + (x.cast("bigint") + _ORIGIN)


def _tile(cell_col: str, tile_size: int) -> Column:
    """Return the id of the first cell in the cell's tile. `tile_size` must be a power of two."""
    low_bits = min(tile_size, 1 << 31) - 1
    return F.col(cell_col).bitwiseAND(~(low_bits << 32 | low_bits))


def _find_local_components(links: pd.DataFrame) -> pd.DataFrame:
    """Map each cell in one tile's edges to the smallest cell id in its local component."""
    cells, endpoints = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = endpoints.reshape(-1, 2).T
    root = np.arange(len(cells))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_cross_tile = links["crosses"].to_numpy()
    on_border = np.isin(
        np.arange(len(cells)), np.concatenate([a[is_cross_tile], b[is_cross_tile]])
    )
    return pd.DataFrame(
        {
            "tile": links["tile"].iloc[0],
            "cell": cells,
            "root": cells[root],
            "on_border": on_border,
        }
    )


def _iter_contractions(links: DataFrame, tile_size: int) -> Iterator[DataFrame]:
    """Yield a `cell`-to-`root` mapping per tile size. Only boundary edges enter the next pass."""
    scratch = ScratchStorage(links.sparkSession)
    while True:
        endpoint_tiles = [_tile("a", tile_size), _tile("b", tile_size)]
        components = scratch.save(
            links.withColumn("crosses", endpoint_tiles[0] != endpoint_tiles[1])
            .withColumn("tile", F.explode(F.array_distinct(F.array(*endpoint_tiles))))
            .groupBy("tile")
            .applyInPandas(
                _find_local_components,
                "tile bigint, cell bigint, root bigint, on_border boolean",
            )
        )
        yield components.where(_tile("cell", tile_size) == F.col("tile")).select(
            "cell", "root"
        )
        links = components.where("on_border AND cell != root").selectExpr(
            "cell AS a", "root AS b"
        )
        if links.isEmpty():
            return
        tile_size *= TILE_GROWTH


def connected_components(
    cells: DataFrame, links: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Label each `cell` with its `component`, the smallest cell id reachable via edges `a`-`b`.

    Cells are `cell_id` values and `links` holds edges between nearby cells. The number of passes
    is logarithmic in the grid width rather than dependent on path length.
    """
    labelled = cells.withColumn("component", F.col("cell"))
    for roots in _iter_contractions(links.select("a", "b"), tile_cells):
        labelled = (
            labelled.join(
                roots.withColumnRenamed("cell", "component"), "component", "left"
            )
            .withColumn("component", F.coalesce("root", "component"))
            .drop("root")
        )
    return labelled


def find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return edges `a`-`b` between cells (`cell_y`, `cell_x`) that share a side or a corner."""
    y, x = F.col("cell_y"), F.col("cell_x")
    forward_neighbours = [
        cell_id(y + dy, x + dx) for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    candidates = cells.select(
        cell_id(y, x).alias("a"), F.explode(F.array(*forward_neighbours)).alias("b")
    )
    return candidates.join(cells.select(cell_id(y, x).alias("b")), "b", "left_semi")


def _neighbour_sum(values: np.ndarray) -> np.ndarray:
    padded, (height, width) = np.pad(values, 1), values.shape
    offsets = [(dy, dx) for dy in range(3) for dx in range(3) if (dy, dx) != (1, 1)]
    return sum(padded[dy : dy + height, dx : dx + width] for dy, dx in offsets)


def smooth(
    cells: DataFrame, pull: float, sweeps: int, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Add a `smoothed` column to cells with `cell_y`, `cell_x`, `weight` and `value`.

    Each iteration sets a cell to the weighted mean of its own `value` and the mean of its occupied
    neighbours, the latter weighted by `pull`. Values propagate one cell per iteration, so padding
    each tile with a halo of `sweeps` cells gives exact results with a single shuffle.
    """

    def smooth_tile(tile_key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf["cell_y"].to_numpy()
        x = pdf["cell_x"].to_numpy()
        weight = pdf["weight"].to_numpy()
        value = pdf["value"].to_numpy()
        occupied = (y - y.min(), x - x.min())
        grid = np.zeros([index.max() + 1 for index in occupied])
        grid[occupied] = 1
        neighbour_count = _neighbour_sum(grid)[occupied]
        grid[occupied] = value
        for _ in range(sweeps):
            neighbour_mean = _neighbour_sum(grid)[occupied] / np.maximum(
                neighbour_count, 1
            )
            weighted_mean = (weight * value + pull * neighbour_mean) / (weight + pull)
            grid[occupied] = np.where(neighbour_count > 0, weighted_mean, value)
        in_tile = (y // tile_cells == tile_key[0]) & (x // tile_cells == tile_key[1])
        return pdf.assign(smoothed=grid[occupied])[in_tile].drop(
            columns=["tile_y", "tile_x"]
        )

    def explode_overlapping_tiles(index_col: str) -> Column:
        first, last = (
            F.floor((F.col(index_col) + offset) / tile_cells)
            for offset in (-sweeps, sweeps)
        )
        return F.explode(F.sequence(first, last))

    return (
        cells.select("cell_y", "cell_x", "weight", "value")
        .withColumn("tile_y", explode_overlapping_tiles("cell_y"))
        .withColumn("tile_x", explode_overlapping_tiles("cell_x"))
        .groupBy("tile_y", "tile_x")
        .applyInPandas(
            smooth_tile,
            "cell_y int, cell_x int, weight bigint, value double, smoothed double",
        )
    )
