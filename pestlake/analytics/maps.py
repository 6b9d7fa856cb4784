"""Heat maps on a latitude-longitude grid, independent of ZIP code boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.functions.geo import is_located, grid_cell_columns
from pestlake.functions.measures import weighted_count
from pestlake.operators.rollup import (
    LAST_DATE,
    SCORE,
    TOTAL,
    count_outcomes,
    roll_up,
    select_measures,
)
from pestlake.operators.tiles import (
    cell_id,
    connected_components,
    smooth,
    find_adjacent_cells,
)
from pestlake.runtime import ScratchStorage
from pestlake.schemas import SITE

GRID_CELL_COLUMNS = ("cell_y", "cell_x")


def _count_by_cell(inspections: DataFrame, cells_per_degree: int) -> DataFrame:
    return count_outcomes(
        inspections.filter(is_located()).withColumns(
            grid_cell_columns(cells_per_degree)
        ),
        GRID_CELL_COLUMNS,
    )


def compute_grid_scores(
    inspections: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Return the site count, outcome counts and infestation score of each inspected grid cell."""
    sites = count_outcomes(inspections.filter(is_located()), SITE).withColumns(
        grid_cell_columns(cells_per_degree)
    )
    cells = roll_up(sites.groupBy(*GRID_CELL_COLUMNS), F.count("*").alias("sites"))
    return select_measures(
        cells, *GRID_CELL_COLUMNS, "sites", TOTAL, "failed", "treated", SCORE, LAST_DATE
    )


def compute_smoothed_grid_scores(
    inspections: DataFrame,
    cells_per_degree: int = 200,
    smoothing_weight: float = 10,
    iterations: int = 20,
) -> DataFrame:
    """Smooth each cell's score towards its neighbours, which count as `smoothing_weight` visits."""
    cells = _count_by_cell(inspections, cells_per_degree).withColumns(
        {"weight": F.col(TOTAL), "value": 100 * weighted_count() / F.col(TOTAL)}
    )
    return smooth(cells, smoothing_weight, iterations).toDF(
        *GRID_CELL_COLUMNS, TOTAL, "raw_score", "smoothed_score"
    )


def find_hotspot_areas(
    inspections: DataFrame, cells_per_degree: int = 1000
) -> DataFrame:
    """Return each cell with a score of at least 100, along with its hotspot area.

    An area is a connected component of adjacent hotspot cells, identified by its smallest cell.
    """
    scratch = ScratchStorage(inspections.sparkSession)
    hotspot_cells = scratch.save(
        _count_by_cell(inspections, cells_per_degree)
        .filter(weighted_count() >= F.col(TOTAL))
        .select(
            *GRID_CELL_COLUMNS,
            TOTAL,
            "failed",
            cell_id(*map(F.col, GRID_CELL_COLUMNS)).alias("cell")
        )
    )
    members = connected_components(hotspot_cells, find_adjacent_cells(hotspot_cells))
    areas = members.groupBy("component").agg(
        F.min_by("cell_y", "cell").alias("area_y"),
        F.min_by("cell_x", "cell").alias("area_x"),
        F.count("*").alias("area_cells"),
        F.sum(TOTAL).alias("area_inspections"),
        F.sum("failed").alias("area_failed"),
    )
    # Materialize the areas so Spark can broadcast them if small, or else split skewed partitions.
    return (
        members.select("component", *GRID_CELL_COLUMNS)
        .join(scratch.save(areas), "component")
        .drop("component")
    )
