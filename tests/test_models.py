"""Model tests covering holdout accuracy, recovery of simulated effects and data leakage."""

import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pestlake.functions.outcomes import has_outcome
from pestlake.models.anomalies import find_anomalous_records
from pestlake.models.clusters import assign_crew_zones, segment_sites_by_outcome
from pestlake.models.failure_risk import predict_failure
from pestlake.models.forecast import forecast_zip_failures
from pestlake.models.neighbourhoods import predict_missing_nta
from pestlake.models.treatment import estimate_treatment_effect
from pestlake.sources.datasets import read_table
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    BAITED,
    FAILED,
    PASSED,
    day,
    inspections,
    collect_sorted_tuples,
)

CUTOFF = datetime(2024, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def city(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "inspections")


@pytest.fixture(scope="module")
def awkward_rows():
    return make_edge_case_tables()["inspections"]


def log_loss(labels, probabilities):
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


def sum_squared_deviations(points):
    return ((points - points.mean()) ** 2).to_numpy().sum()


def test_failure_risk_meets_holdout_auc_threshold_and_beats_base_rate(city):
    predictions = predict_failure(city, CUTOFF).toPandas()
    labelled_df = city.where(has_outcome("passed", "failed"))
    train_df = labelled_df.where(F.year("inspection_date") < CUTOFF.year)
    train_count, base_rate = train_df.agg(
        F.count("*"), F.avg(has_outcome("failed").cast("int"))
    ).first()

    failure_count = predictions.label.sum()
    mann_whitney_u = (
        predictions.probability.rank()[predictions.label == 1].sum()
        - failure_count * (failure_count + 1) / 2
    )
    auc = mann_whitney_u / (failure_count * (len(predictions) - failure_count))
    assert (
        len(predictions)
        == labelled_df.where(F.year("inspection_date") >= CUTOFF.year).count()
    )
    assert auc >= (0.66 if train_count >= 50_000 else 0.62)
    assert log_loss(predictions.label, predictions.probability) < log_loss(
        predictions.label, base_rate
    )


def test_failure_risk_has_no_leakage_from_ids_or_concurrent_and_future_results(
    spark, awkward_rows, tiny_slices
):
    flip_start = min(
        row["inspection_date"]
        for row in awkward_rows
        if (row["inspection_date"] or day(-1)) >= day(20)
    )

    def perturb_row(row):
        label_flips = (
            {PASSED: FAILED, FAILED: PASSED}
            if (row["inspection_date"] or CUTOFF) >= flip_start
            else {}
        )
        return row | {
            "socrata_id": row["socrata_id"][::-1],
            "result": label_flips.get(row["result"], row["result"]),
        }

    baseline, perturbed = (
        dict(
            collect_sorted_tuples(
                predict_failure(inspections(spark, rows), CUTOFF),
                "socrata_id",
                "probability",
            )
        )
        for rows in (awkward_rows, map(perturb_row, awkward_rows))
    )
    dates = {row["socrata_id"]: row["inspection_date"] for row in awkward_rows}
    expected = {key: prob for key, prob in baseline.items() if dates[key] <= flip_start}
    assert len(expected) > 20
    assert {key: perturbed[key[::-1]] for key in expected} == pytest.approx(expected)
    assert all(0 < prob < 1 for prob in baseline.values())


def test_failure_risk_defaults_to_half_without_training_data(spark):
    df = inspections(spark, [{"inspection_date": day(1), "result": FAILED}])
    assert collect_sorted_tuples(
        predict_failure(df, CUTOFF), "label", "probability"
    ) == [(1, 0.5)]


def test_forecast_beats_seasonal_naive_baseline_and_uses_only_training_years(city):
    forecast_df = forecast_zip_failures(city, 2024)
    failures_df = city.where(has_outcome("failed"))
    monthly_counts_df = failures_df.groupBy(
        "zip_code", F.year("inspection_date"), F.month("inspection_date")
    ).count()
    counts = Counter({row[:3]: row[3] for row in monthly_counts_df.collect()})

    rows = forecast_df.collect()
    assert all(
        row.actual == counts[row.zip_code, 2024, row.month] and row.forecast >= 0
        for row in rows
    )
    naive_error = sum(
        abs(counts[row.zip_code, 2023, row.month] - row.actual) for row in rows
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < naive_error

    train_df = city.where(F.year("inspection_date").between(2021, 2023))
    columns = ("zip_code", "month", "forecast")
    assert len(rows) == 12 * train_df.select("zip_code").dropna().distinct().count()
    assert collect_sorted_tuples(
        forecast_zip_failures(train_df, 2024), *columns
    ) == collect_sorted_tuples(forecast_df, *columns)


def test_neighbourhood_predictions_meet_holdout_accuracy_threshold(city):
    test_df = predict_missing_nta(city, CUTOFF).where("role = 'test'")
    assert (
        test_df.agg(
            F.avg(F.col("nta").eqNullSafe(F.col("predicted_nta")).cast("int"))
        ).first()[0]
        >= 0.85
    )


def test_unseen_location_is_assigned_neighbourhood_from_training_data(spark):
    known_site = {"latitude": 40.7, "longitude": -73.9}
    unseen_site = {"latitude": -5.0, "longitude": 100.0}
    non_training_rows = [
        unseen_site | {"nta": ""},
        known_site | {"nta": "Undated"},
        {"latitude": math.nan, "longitude": 0.0},
    ]
    predictions_df = predict_missing_nta(
        inspections(
            spark,
            [
                *non_training_rows,
                known_site | {"nta": "North", "inspection_date": day(-1)},
            ],
        ),
        CUTOFF,
    )
    assert collect_sorted_tuples(predictions_df, "role", "predicted_nta") == [
        ("fill", "North"),
        ("test", "North"),
    ]
    assert collect_sorted_tuples(
        predict_missing_nta(inspections(spark, non_training_rows), CUTOFF),
        "predicted_nta",
    ) == [
        (None,),
        (None,),
    ]


def test_segments_explain_most_variance_between_sites(city):
    sites = segment_sites_by_outcome(city).toPandas()
    share_columns = [name for name in sites if name.endswith("_share")]
    assert set(sites.segment) == set(range(5))
    assert sites.groupby(share_columns).segment.nunique().max() == 1
    assert sum(
        sum_squared_deviations(segment[share_columns])
        for _, segment in sites.groupby("segment")
    ) <= 0.3 * sum_squared_deviations(sites[share_columns])


@pytest.mark.parametrize("mixes", [0, 2, 5, 6])
def test_all_segments_are_used_given_enough_distinct_outcome_distributions(
    spark, mixes
):
    rows = [
        {
            "latitude": float(site),
            "longitude": 0.0,
            "result": FAILED if visit < site % mixes else None,
        }
        for site in range(3 * mixes)
        for visit in range(6)
    ]
    sparse_site_rows = [{"latitude": -1.0, "longitude": 0.0}] * 2
    segments = collect_sorted_tuples(
        segment_sites_by_outcome(inspections(spark, rows + sparse_site_rows)), "segment"
    )
    assert (len(segments), len(set(segments))) == (3 * mixes, min(mixes, 5))


def test_failures_are_assigned_to_nearest_of_twenty_compact_zones(city):
    assignments = assign_crew_zones(city).toPandas()
    km_per_degree = np.array([111.2, 84.3])
    points = assignments[["latitude", "longitude"]] * km_per_degree
    centroids = (
        assignments[["zone", "center_latitude", "center_longitude"]]
        .drop_duplicates()
        .set_index("zone")
        * km_per_degree
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert sorted(centroids.index) == list(range(20))
    assert np.allclose(assignments.distance_km, distances.min(axis=1))
    assert (assignments.distance_km**2).sum() <= 0.07 * sum_squared_deviations(points)


def test_injected_anomalies_are_ranked_and_explained(spark):
    def make_normal_row(zip_code, borough, latitude):
        location = {
            "zip_code": zip_code,
            "borough": borough,
            "latitude": latitude,
            "longitude": -73.9,
        }
        return location | {
            "inspection_type": "Routine",
            "result": PASSED,
            "inspection_date": day(0.4),
        }

    bronx = make_normal_row("10001", "Bronx", 40.85)
    queens = make_normal_row("11001", "Queens", 40.65)
    injected_rows = [
        bronx | {"socrata_id": "wrong borough", "borough": "Queens"},
        queens | {"socrata_id": "at night", "inspection_date": day(0.1)},
        {"socrata_id": "nothing known"},
    ]
    ranked_df = find_anomalous_records(
        inspections(spark, [bronx] * 300 + [queens] * 200 + injected_rows)
    )
    assert collect_sorted_tuples(
        ranked_df, "anomaly_rank", "socrata_id", "aspect", "value", "usual_value"
    ) == [
        (1, "wrong borough", "borough_for_zip", "Queens", "Bronx"),
        (2, "at night", "hour", "2", "9"),
    ]


def test_simulated_treatment_effect_is_recovered_despite_confounding(spark):
    rng = random.Random(0)
    rows = [{"result": FAILED}, {"latitude": math.nan, "longitude": 0.0}]
    for site in range(4000):
        is_high_risk = site % 2
        is_treated = rng.random() < (0.85 if is_high_risk else 0.15)
        fails_again = rng.random() < (0.9 if is_high_risk else 0.4) - 0.25 * is_treated
        history = {
            -400: FAILED if is_high_risk else PASSED,
            0: FAILED,
            20: FAILED if fails_again else PASSED,
        }
        history |= {5: BAITED} if is_treated else {}
        location = {"latitude": site / 100, "longitude": 0.0}
        rows += [
            location | {"inspection_date": day(offset), "result": result}
            for offset, result in history.items()
        ]

    (estimate,) = estimate_treatment_effect(inspections(spark, rows)).collect()
    assert estimate.treatment == BAITED
    assert estimate.naive_effect > 0
    assert estimate.effect_low < -0.25 < estimate.effect_high < -0.15
