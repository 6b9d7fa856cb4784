"""Tests comparing grid searches and tiled algorithms with brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pestlake.analytics.vicinity import cluster_failure_sites, nearby_failures
from pestlake.operators.proximity import (
    Grid,
    find_linked_cells,
    find_nearest_candidates,
    neighbours,
)
from pestlake.operators.tiles import (
    cell_id,
    connected_components,
    smooth,
    find_adjacent_cells,
)
from tests.support import (
    FAILED,
    assert_same_rows,
    day,
    inspections,
    table,
    collect_sorted_tuples,
)

METRES_PER_DEGREE = math.radians(6_371_000)
CELL_COLUMNS = {"cell_y": "int", "cell_x": "int", "weight": "bigint", "value": "double"}


def reference_distance_m(a, b):
    """Compute great-circle distance from chord length, independently of the formula under test."""

    def to_cartesian(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_cartesian(*a), to_cartesian(*b)) / 2))
    )


def random_sites_near(rng, centre, spread_m, count):
    lat_spread = spread_m / METRES_PER_DEGREE
    lon_spread = min(180, lat_spread / math.cos(math.radians(centre[0])))
    return [
        (
            max(-90.0, min(90.0, centre[0] + rng.uniform(-lat_spread, lat_spread))),
            (centre[1] + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def random_global_sites(rng, spread_m, count):
    centres = [(40.7, -73.9), (0, 0), (-30, 180), (89.999, 0), (-90, 0)]
    return [
        site
        for centre in centres
        for site in random_sites_near(rng, centre, spread_m, count)
    ]


def make_blobs(rng, spread_m, count):
    """Generate dense clusters of sites about 100 m apart along a meridian."""
    offsets_m = [0, 101, 208, 312, 420, 523]
    return [
        site
        for offset_m in offsets_m
        for site in random_sites_near(
            rng, (40.7 + offset_m / METRES_PER_DEGREE, -73.9), spread_m, count
        )
    ]


def make_positions_df(spark, sites, column_name):
    columns = {"latitude": "double", "longitude": "double"}
    return table(spark, columns, [dict(zip(columns, site)) for site in sites]).select(
        F.struct("*").alias(column_name)
    )


def reference_components(nodes, get_neighbours):
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += get_neighbours(node)
    return labels


def adjacent_cells(cells, y, x):
    return [
        (y + dy, x + dx)
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
        if (dy or dx) and (y + dy, x + dx) in cells
    ]


def test_neighbours_returns_each_pair_once_across_poles_and_antimeridian(spark):
    sites = random_global_sites(random.Random(0), 300, 60)
    pairs_df = neighbours(
        make_positions_df(spark, sites, "site"),
        make_positions_df(spark, sites, "other"),
        100,
    )
    expected = [
        (*a, *b) for a in sites for b in sites if reference_distance_m(a, b) <= 100
    ]
    assert_same_rows(pairs_df.select("site.*", "other.*").collect(), expected)


def test_finds_nearest_neighbour_with_few_candidates_in_dense_cells(spark):
    rng = random.Random(1)
    other_sites = random_global_sites(rng, 600, 12) + make_blobs(rng, 20, 150)
    sites = random_global_sites(rng, 500, 20) + other_sites[-5:]
    candidates_df = find_nearest_candidates(
        make_positions_df(spark, sites, "site"),
        make_positions_df(spark, other_sites, "other"),
        250,
        crowd=16,
    )

    nearest = {
        site: min(other_sites, key=lambda other: reference_distance_m(site, other))
        for site in sites
    }
    expected = {
        site: reference_distance_m(site, other)
        for site, other in nearest.items()
        if reference_distance_m(site, other) <= 250
    }
    rows = (
        candidates_df.groupBy("site").agg(F.min("distance_m"), F.count("*")).collect()
    )
    assert {tuple(site): distance for site, distance, _ in rows} == pytest.approx(
        expected, abs=1e-6
    )
    assert max(candidate_count for *_, candidate_count in rows) < 150


def test_dense_cells_are_linked_iff_a_site_pair_is_within_radius(spark):
    grid = Grid(70)
    sites_df = make_positions_df(spark, make_blobs(random.Random(2), 3, 40), "site")
    site_cells_df = sites_df.withColumn("cell", cell_id(*grid.cell("site").values()))
    cell_by_site = {tuple(site): cell for site, cell in site_cells_df.collect()}
    expected = {
        (cell_by_site[a], cell_by_site[b])
        for a in cell_by_site
        for b in cell_by_site
        if cell_by_site[a] < cell_by_site[b] and reference_distance_m(a, b) <= 100
    }
    assert collect_sorted_tuples(
        find_linked_cells(sites_df, grid, 100, crowd=8)
    ) == sorted(expected)


def test_density_clusters_match_reference_dbscan(spark):
    rng = random.Random(3)
    sites = set(random_global_sites(rng, 450, 70) + make_blobs(rng, 3, 40))
    rows = [
        {"latitude": latitude, "longitude": longitude, "result": FAILED}
        for latitude, longitude in sites
    ]

    neighbours_by_site = {
        a: [b for b in sites if reference_distance_m(a, b) <= 100] for a in sites
    }
    core_sites = {site for site in sites if len(neighbours_by_site[site]) >= 4}
    core_labels = reference_components(
        core_sites, lambda site: core_sites.intersection(neighbours_by_site[site])
    )
    expected = []
    for site in sites:
        label = min(
            (
                core_labels[other]
                for other in neighbours_by_site[site]
                if other in core_sites
            ),
            default=None,
        )
        role = "core" if site in core_sites else "border" if label else "noise"
        expected.append((*site, role, *(label or (None, None))))
    assert {role for _, _, role, *_ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        cluster_failure_sites(inspections(spark, rows * 2)).collect(), expected
    )


@pytest.mark.parametrize("block_rows", [12, 100, 10_000])
def test_nearby_failure_counts_are_independent_of_block_size(
    spark, tiny_slices, block_rows
):
    rng = random.Random(4)
    sites = random_sites_near(rng, (40.7, -73.9), 120, 40) + random_global_sites(
        rng, 80, 6
    )
    sites.append((math.nextafter(sites[5][0], 90), sites[5][1]))
    visits = [
        (rng.choice(sites + sites[:2] * 10), day(10 * rng.randrange(12)))
        for _ in range(600)
    ]
    rows = [
        {"latitude": y, "longitude": x, "inspection_date": visit_date, "result": FAILED}
        for (y, x), visit_date in visits
    ]

    expected = []
    for site, visit_date in visits:
        failure_sites = [
            other
            for other, other_date in visits
            if other != site
            and reference_distance_m(site, other) <= 100
            and 0 < (visit_date - other_date).days <= 30
        ]
        min_distance_m = min(
            (reference_distance_m(site, other) for other in failure_sites), default=None
        )
        expected.append(
            (
                len(failure_sites),
                len(set(failure_sites)),
                min_distance_m and pytest.approx(min_distance_m, abs=1e-6),
            )
        )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            nearby_failures(inspections(spark, rows), block_rows=block_rows)
        )
    ] == expected


def test_connected_components_span_multiple_tiles(spark):
    rng = random.Random(5)
    serpentine_path = {
        (y, x)
        for y in range(-30, 0)
        for x in range(-40, 40)
        if y % 3 == 0 or x == (39 if y // 3 % 2 else -40)
    }
    cells = serpentine_path | {
        (rng.randrange(5, 45), rng.randrange(-20, 20)) for _ in range(700)
    }
    cells_df = table(
        spark, CELL_COLUMNS, [{"cell_y": y, "cell_x": x} for y, x in cells]
    )
    cells_df = cells_df.withColumn("cell", cell_id(F.col("cell_y"), F.col("cell_x")))

    labelled_rows = connected_components(
        cells_df, find_adjacent_cells(cells_df), tile_cells=4
    ).collect()
    coords_by_id = {row.cell: (row.cell_y, row.cell_x) for row in labelled_rows}
    expected = reference_components(cells, lambda cell: adjacent_cells(cells, *cell))
    assert sorted(
        (coords_by_id[row.cell], coords_by_id[row.component]) for row in labelled_rows
    ) == sorted(expected.items())
    assert len({expected[cell] for cell in serpentine_path}) == 1


def test_tiled_smoothing_matches_full_grid_smoothing(spark):
    rng = random.Random(6)
    cells = {
        (rng.randrange(-15, 15), rng.randrange(-15, 15)): (
            rng.randint(1, 3),
            rng.random(),
        )
        for _ in range(600)
    }
    cells[500, 500] = (1, 0.25)

    values = {cell: value for cell, (_, value) in cells.items()}
    for _ in range(6):
        neighbour_values = defaultdict(
            list,
            {
                cell: [values[other] for other in adjacent_cells(cells, *cell)]
                for cell in cells
            },
        )
        for cell, (weight, value) in cells.items():
            if neighbour_values[cell]:
                values[cell] = (
                    weight * value
                    + 10 * sum(neighbour_values[cell]) / len(neighbour_values[cell])
                ) / (weight + 10)
    cells_df = table(
        spark,
        CELL_COLUMNS,
        [
            dict(zip(CELL_COLUMNS, (*cell, *attributes)))
            for cell, attributes in cells.items()
        ],
    )
    smoothed_df = smooth(cells_df, pull=10, sweeps=6, tile_cells=8).select(
        "cell_y", "cell_x", "smoothed"
    )
    assert_same_rows(
        smoothed_df.collect(), [(*cell, value) for cell, value in values.items()]
    )
