"""Tests that compare sketch estimates and samples against exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pestlake.analytics.audits import draw_stratified_sample
from pestlake.analytics.sketches import approx_busiest_sites, approx_distinct_sites
from pestlake.analytics.timeliness import approx_publication_lag
from pestlake.sources.datasets import read_table
from tests.awkward_data import write_data_folder
from tests.support import FAILED, PASSED, day, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows (a third at one site) with too many sites for exact sketch counts."""
    rng, records = random.Random(0), []
    for index in range(60_000):
        site = rng.choices(
            [0, rng.randrange(1, 40) ** 2 // 30, rng.randrange(10**5)], [33, 5, 62]
        )[0]
        inspected_at = day(rng.randrange(-365, 365))
        records.append(
            {
                "socrata_id": f"r{index:05d}",
                "borough": rng.choice(["Bronx", "Bronx", ""]),
                "result": (
                    FAILED
                    if inspected_at.year == 2024 and rng.random() < 0.3
                    else PASSED
                ),
                "latitude": site / 10**4 or rng.choice([0.0, -0.0]),
                "longitude": 1 / 3,
                "inspection_date": inspected_at,
                "created_at": inspected_at + timedelta(hours=rng.expovariate(0.01)),
            }
        )
    return records


@pytest.fixture(scope="module")
def silver(spark, rows, tmp_path_factory):
    edge_cases = [
        {"socrata_id": "no values"},
        {
            "socrata_id": "no site",
            "borough": "Bronx",
            "latitude": math.nan,
            "longitude": 0.0,
        },
        {
            "socrata_id": "early",
            "borough": "Bronx",
            "inspection_date": day(1),
            "created_at": day(0),
        },
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("estimates"), {"inspections": rows + edge_cases}
    )
    return read_table(spark, data_dir, "inspections").repartition(7)


def test_distinct_sites_are_within_five_percent_in_groups_and_totals(rows, silver):
    groups = defaultdict(list)
    for row in rows:
        for borough in (row["borough"], None):
            for year in (row["inspection_date"].year, None):
                groups[borough, year].append(row)

    estimates = approx_distinct_sites(silver).collect()
    assert Counter((row.borough, row.year) for row in estimates) == Counter(
        groups.keys()
    )
    for estimate in estimates:
        group_rows = groups[estimate.borough, estimate.year]
        failed_sites = {
            row["latitude"] for row in group_rows if row["result"] == FAILED
        }
        assert estimate.total_inspections == len(group_rows)
        assert estimate.sites == pytest.approx(
            len({row["latitude"] for row in group_rows}), rel=0.05
        )
        assert estimate.failed_sites == pytest.approx(len(failed_sites), rel=0.05)


def test_busiest_sites_include_heavy_hitters_and_exclude_infrequent_sites(rows, silver):
    visit_counts = Counter((row["latitude"], row["longitude"]) for row in rows)
    located_count = len(rows)
    estimates = {
        (row.latitude, row.longitude): row
        for row in approx_busiest_sites(silver).collect()
    }

    assert {
        site for site, count in visit_counts.items() if count >= located_count / 1000
    } <= estimates.keys()
    for site, row in estimates.items():
        assert visit_counts[site] >= located_count / 2000
        assert abs(row.visits - visit_counts[site]) <= located_count / 2000
        assert row.located_rows == located_count


def test_lag_percentiles_are_within_rank_error_tolerance(rows, silver):
    lags = defaultdict(list)
    for row in rows:
        lag = (row["created_at"] - row["inspection_date"]).total_seconds() / 3600
        lags[row["borough"], row["inspection_date"].year].append(lag)

    estimates = approx_publication_lag(silver).collect()
    assert len(estimates) == len(lags)
    for row in estimates:
        exact = sorted(lags[row.borough, row.year])
        assert (row.measured, row.max_hours) == (len(exact), exact[-1])
        for quantile, estimate in (
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ):
            assert (exact.index(estimate) + 1) / len(exact) == pytest.approx(
                quantile, abs=0.002
            )


def test_stratified_sample_is_uniform_weighted_and_deterministic(silver):
    sample_df = draw_stratified_sample(silver)
    strata = defaultdict(list)
    for row in sample_df.collect():
        strata[row.borough, row.result].append(row)

    sizes = {
        (borough, result): size
        for borough, result, size in silver.groupBy("borough", "result")
        .count()
        .collect()
    }
    assert strata.keys() == sizes.keys()
    for stratum, sampled in strata.items():
        assert (
            len({row.socrata_id for row in sampled})
            == len(sampled)
            == min(50, sizes[stratum])
        )
        assert sum(row.weight for row in sampled) == pytest.approx(sizes[stratum])
        if len(sampled) == 50:
            assert 12 <= sum(row.socrata_id < "r30000" for row in sampled) <= 38
    assert collect_sorted_tuples(
        draw_stratified_sample(silver.repartition(3))
    ) == collect_sorted_tuples(sample_df)
    assert collect_sorted_tuples(
        draw_stratified_sample(silver, seed=1)
    ) != collect_sorted_tuples(sample_df)
