"""Exact proximity searches, implemented as equi-joins on the cells of a global grid.

Positions are structs of `latitude` and `longitude`: `site` on the query side and `other` on the
reference side. To avoid comparing every site in a dense cell, the searches subdivide it, compare
one representative per subcell, and prune the subcells that cannot affect the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.functions.geo import (
    EARTH_RADIUS_M,
    chord_length_m,
    distance_m,
    to_cartesian,
)
from pestlake.operators.tiles import cell_id
from pestlake.runtime import ScratchStorage
from pestlake.schemas import SITE

CELL = ["y", "x"]
_OTHER_CELL = ["other_y", "other_x"]

# A dense cell splits into SPLIT x SPLIT subcells. At MAX_DEPTH they are under a millimetre wide.
SPLIT = 4
MAX_DEPTH = 11
# Floating-point tolerance applied wherever candidates are pruned by distance.
_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class Grid:
    """A global grid of latitude bands, each divided into cells at most `edge_m` wide."""

    edge_m: float

    def diagonal_m(self, depth: int = 0) -> float:
        """Return an upper bound on the distance between two points in a cell at `depth`."""
        return math.sqrt(2) * self.edge_m / SPLIT**depth + _TOLERANCE_M

    def cell(self, position: str, depth: int = 0) -> dict[str, Column]:
        """Return the `y` and `x` columns of the position's cell after `depth` splits."""
        grid_y = F.col(position)["latitude"] / self._step
        grid_x = (
            F.pmod(F.col(position)["longitude"] + 180, 360.0)
            / 360
            * self._columns(F.floor(grid_y))
        )
        return {
            "y": F.floor(grid_y * SPLIT**depth),
            "x": F.floor(grid_x * SPLIT**depth),
        }

    def around(self, points_df: DataFrame, radius_m: float) -> DataFrame:
        """Explode rows to all cells within `radius_m` of `site`, handling poles and the date line."""
        latitude = F.col("site.latitude")
        longitude = F.col("site.longitude")
        angle = (radius_m + _TOLERANCE_M) / EARTH_RADIUS_M
        lat_delta = math.degrees(angle)
        lon_delta = F.degrees(
            F.asin(F.least(math.sin(angle) / F.cos(F.radians(latitude)), F.lit(1.0)))
        )
        lon_delta = F.when(F.abs(latitude) + lat_delta < 90, lon_delta).otherwise(180.0)
        y_bounds = [
            F.floor((latitude + offset) / self._step)
            for offset in (-lat_delta, lat_delta)
        ]
        n_columns = F.col("_columns")
        west, east = (
            F.floor((longitude + 180 + sign * lon_delta) / 360 * n_columns)
            for sign in (-1, 1)
        )
        return (
            points_df.withColumn("y", F.explode(F.sequence(*y_bounds)))
            .withColumn("_columns", self._columns(F.col("y")))
            .withColumn(
                "x", F.explode(F.sequence(west, F.least(east, west + n_columns - 1)))
            )
            .withColumn("x", F.pmod("x", n_columns))
            .drop("_columns")
        )

    @property
    def _step(self) -> float:
        return math.degrees(self.edge_m / EARTH_RADIUS_M)

    def _columns(self, row: Column) -> Column:
        widest_latitude = F.least(F.abs(row), F.abs(row + 1)) * self._step
        return F.greatest(
            F.ceil(F.cos(F.radians(widest_latitude)) * (360 / self._step)), F.lit(1)
        )


def _with_cartesian_coordinates(df: DataFrame, position: str) -> DataFrame:
    axes = enumerate(to_cartesian(F.col(position)))
    return df.withColumns({f"_{position}{index}": axis for index, axis in axes})


def join_within_radius(
    points_df: DataFrame, reference_df: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Join on `keys` and keep the pairs within the radius, adding `distance_m`.

    Pairs are filtered by chord length, which needs no trigonometry. Only those right at the radius
    need the great-circle check.
    """
    chord_sq = F.expr(
        " + ".join(f"(_site{n} - _other{n}) * (_site{n} - _other{n})" for n in range(3))
    )
    within_inner, within_outer = (
        chord_sq <= chord_length_m(radius_m + sign * _TOLERANCE_M) ** 2
        for sign in (-1, 1)
    )
    distance = distance_m(F.col("site"), F.col("other"))
    output_columns = [
        name for name in (*points_df.columns, *reference_df.columns) if name not in keys
    ]
    return (
        _with_cartesian_coordinates(points_df, "site")
        .join(_with_cartesian_coordinates(reference_df, "other"), list(keys))
        .filter(within_outer & (within_inner | (distance <= radius_m)))
        .select(*output_columns, distance.alias("distance_m"))
    )


def neighbours(
    points_df: DataFrame, reference_df: DataFrame, radius_m: float
) -> DataFrame:
    """Join each `site` to every `other` within the radius, adding `distance_m`.

    The cost scales with the output size, so callers should reduce at least one side first.
    """
    grid = Grid(2 * radius_m)
    indexed_df = reference_df.withColumns(grid.cell("other"))
    return join_within_radius(
        grid.around(points_df, radius_m), indexed_df, CELL, radius_m
    )


def _find_dense_cells(indexed_df: DataFrame, threshold: int) -> DataFrame:
    return (
        indexed_df.groupBy(*CELL)
        .count()
        .filter(F.col("count") > threshold)
        .select(*CELL)
    )


def _select_representatives(
    df: DataFrame, position: str, grid: Grid, depth: int
) -> DataFrame:
    """Select one position per subcell, along with its parent cell at `depth`."""
    # Selecting each coordinate separately by the same hash lets Spark aggregate without sorting.
    position_hash = F.xxhash64(position)
    representative = F.struct(
        *[F.min_by(F.col(position)[name], position_hash).alias(name) for name in SITE]
    )
    subcells = df.withColumns(grid.cell(position, depth + 1)).groupBy(*CELL)
    return subcells.agg(representative.alias(position)).withColumns(
        grid.cell(position, depth)
    )


def find_nearest_candidates(
    points_df: DataFrame, reference_df: DataFrame, radius_m: float, crowd: int = 256
) -> DataFrame:
    """Return a small subset of `neighbours` with all nearest neighbours of each distinct `site`.

    Cells are subdivided until they hold at most `crowd` points before pairwise comparison. Both
    inputs are read several times, so they should be materialized.
    """
    grid = Grid(radius_m)
    scratch = ScratchStorage(points_df.sparkSession)
    matches = []
    queries_df = grid.around(points_df, radius_m).withColumn(
        "best_m", F.lit(float(radius_m))
    )
    for depth in range(MAX_DEPTH + 1):
        indexed_df = reference_df.withColumns(grid.cell("other", depth))
        dense_df = scratch.save(_find_dense_cells(indexed_df, crowd))
        if depth == MAX_DEPTH or dense_df.isEmpty():
            matches.append(join_within_radius(queries_df, indexed_df, CELL, radius_m))
            break
        matches.append(
            join_within_radius(
                queries_df, indexed_df.join(dense_df, CELL, "left_anti"), CELL, radius_m
            )
        )
        reference_df = scratch.save(
            indexed_df.join(dense_df, CELL, "left_semi").drop(*CELL)
        )

        subcells_df = _select_representatives(reference_df, "other", grid, depth)
        diagonal_m = grid.diagonal_m(depth + 1)
        min_distance = F.min("distance_m").over(
            Window.partitionBy("site.latitude", "site.longitude")
        )
        queries_df = scratch.save(
            join_within_radius(queries_df, subcells_df, CELL, radius_m + diagonal_m)
            .withColumn("best_m", F.least("best_m", min_distance))
            .filter(F.col("distance_m") - diagonal_m <= F.col("best_m"))
            .withColumns(grid.cell("other", depth + 1))
            .select(*points_df.columns, *CELL, "best_m")
        )
    candidates_df = reduce(DataFrame.unionByName, matches)
    return candidates_df.filter(
        F.col("distance_m") <= F.col("best_m") + _TOLERANCE_M
    ).drop("best_m")


def find_linked_cells(
    sites_df: DataFrame, grid: Grid, radius_m: float, crowd: int = 32
) -> DataFrame:
    """Return the `cell_id` pairs `a` < `b` that are linked by two sites within the radius.

    One matching pair of representatives links two cells, however many sites they hold. Subcells
    are searched only while their cells are unlinked and they are close enough to contain a match.
    """
    scratch = ScratchStorage(sites_df.sparkSession)
    links = []
    unresolved_df = None
    root_cell = cell_id(*grid.cell("site").values())
    for depth in range(MAX_DEPTH + 1):
        indexed_df = sites_df.select("site").withColumns(grid.cell("site", depth))
        if depth == MAX_DEPTH or _find_dense_cells(indexed_df, crowd).isEmpty():
            pairs_df = _find_candidate_pairs(
                indexed_df.withColumn("a", root_cell), unresolved_df, radius_m
            )
            links.append(pairs_df.select("a", "b").distinct())
            break
        points_df = scratch.save(
            _select_representatives(indexed_df, "site", grid, depth).withColumn(
                "a", root_cell
            )
        )
        pairs_df = _find_candidate_pairs(points_df, unresolved_df, radius_m)
        links.append(scratch.save(pairs_df.select("a", "b").distinct()))

        subcell = {
            position: grid.cell(position, depth + 1) for position in ("site", "other")
        }
        unresolved_df = scratch.save(
            _find_candidate_pairs(
                points_df, unresolved_df, radius_m + 2 * grid.diagonal_m(depth + 1)
            )
            .join(links[-1], ["a", "b"], "left_anti")
            .select(*subcell["site"].values(), *subcell["other"].values())
            .toDF(*CELL, *_OTHER_CELL)
        )
        pending_cells_df = (
            unresolved_df.select(*CELL)
            .union(unresolved_df.select(*_OTHER_CELL))
            .distinct()
        )
        sites_df = scratch.save(
            sites_df.withColumns(subcell["site"]).join(
                pending_cells_df, CELL, "left_semi"
            )
        )
    return reduce(DataFrame.union, links)


def _find_candidate_pairs(
    points_df: DataFrame, unresolved_df: DataFrame | None, radius_m: float
) -> DataFrame:
    """Find point pairs within the radius, limited to the subcell pairs in `unresolved_df` if given."""
    reference_df = points_df.select(*CELL, "site", "a").toDF(*_OTHER_CELL, "other", "b")
    if unresolved_df is None:
        pairs_df = neighbours(
            points_df.select("site", "a"), reference_df.select("other", "b"), radius_m
        )
    else:
        pairs_df = join_within_radius(
            unresolved_df.join(points_df, CELL), reference_df, _OTHER_CELL, radius_m
        )
    return pairs_df.filter("a < b")
