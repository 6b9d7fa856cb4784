"""Test reports against small boundary-case datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pestlake.analytics import audits, feeds, history, landed, sites, timeliness, trends
from pestlake.operators.validation import count_cleaning_effects
from pestlake.schemas import FEED_CURSORS, FEED_RECORDS, INSPECTION_UPDATES
from pestlake.sources.json_batches import read_elements
from tests.support import (
    BAITED,
    FAILED,
    PASSED,
    make_batch_files,
    day,
    inspections,
    served,
    table,
    collect_sorted_tuples,
)

TICK = timedelta(microseconds=1)
SITE = {"latitude": 40.7, "longitude": -73.9}


def make_monthly_inspections(year, month, *results, zip_code="10001"):
    base_row = {
        "borough": "Bronx",
        "zip_code": zip_code,
        "inspection_date": datetime(year, month, 1),
    }
    return [base_row | {"result": result} for result in results]


def test_trend_changes_compare_calendar_months_and_are_null_across_gaps(spark):
    rows = make_monthly_inspections(
        2023, 1, FAILED, PASSED, PASSED
    ) + make_monthly_inspections(2023, 12, FAILED)
    rows += make_monthly_inspections(2024, 1, FAILED, FAILED, PASSED) + [
        {"borough": "Bronx"}
    ]
    assert collect_sorted_tuples(
        trends.compute_monthly_trend_changes(inspections(spark, rows)).drop("borough")
    ) == [
        (2023, 1, 3, Decimal("33.33"), 3, 3, None, None),
        (2023, 12, 1, 100, 1, 1, None, None),
        (2024, 1, 3, Decimal("66.67"), 2, 0, Decimal("-33.33"), Decimal("33.34")),
    ]


def test_rolling_zip_score_uses_twelve_month_window(spark):
    rows = (
        make_monthly_inspections(2023, 1, FAILED)
        + make_monthly_inspections(2023, 12, BAITED)
        + make_monthly_inspections(2024, 1, PASSED, None)
    )
    scores_df = trends.compute_rolling_zip_scores(inspections(spark, rows)).drop(
        "zip_code", "borough"
    )
    assert collect_sorted_tuples(scores_df) == [
        (2023, 1, 1, 1, 1, 0, 200),
        (2023, 12, 2, 2, 1, 1, 150),
        (2024, 1, 2, 3, 0, 1, Decimal("33.33")),
    ]


def test_hotspot_streak_spans_year_boundary_and_ends_when_zip_equals_city_average(
    spark,
):
    hotspot_months = [
        (2023, 11),
        (2023, 12),
        (2024, 1),
        (2024, 3),
        (2024, 4),
        (2024, 6),
    ]
    rows = make_monthly_inspections(2024, 2, BAITED) + make_monthly_inspections(
        2024, 2, FAILED, PASSED, zip_code="10002"
    )
    for year_month in hotspot_months:
        rows += make_monthly_inspections(
            *year_month, FAILED
        ) + make_monthly_inspections(*year_month, PASSED, zip_code="10002")
    assert collect_sorted_tuples(
        trends.find_persistent_hotspots(inspections(spark, rows))
    ) == [("10001", "Bronx", date(2023, 11, 1), date(2024, 1, 1), 3, 3, 3, 0)]


def test_approval_lag_uses_discrete_percentiles_and_includes_zero_lag(spark):
    lags = [timedelta(hours=hours) for hours in (0, 1, 1, 1, 2, 3, 4, 5, 6.5, 100)] + [
        -TICK
    ]
    rows = [
        {"inspection_date": day(0), "approved_date": day(0) + lag} for lag in lags
    ] + [{}]
    assert collect_sorted_tuples(
        timeliness.compute_approval_lag(inspections(spark, rows))
    ) == [(None, None, 10, 1, 1, 12.35, 2.0, 6.5)]


def test_record_published_at_deadline_is_late(spark):
    publish_times = [day(-5), day(31) - TICK, day(31), day(38), day(31 + 365), None]
    rows = [
        {"inspection_date": day(10), "created_at": created_at}
        for created_at in publish_times
    ]
    report_df = timeliness.compute_monthly_completeness(inspections(spark, rows))
    assert collect_sorted_tuples(
        report_df, "wait_days", "total_inspections", "published_rate"
    ) == [
        (0, 5, 40),
        (7, 5, 60),
        (30, 5, 80),
        (90, 5, 80),
        (365, 5, 80),
    ]


def test_volume_spikes_and_drops_require_more_than_3x_deviation_from_median(spark):
    volumes = [6, 6, 0, 6, 6, 6, 6, 18, 19, 2, 1]
    rows = [
        {"arrival_id": 100 * day_offset + i, "received_at": day(day_offset)}
        for day_offset, volume in enumerate(volumes)
        for i in range(volume)
    ]
    report_df = timeliness.detect_load_volume_anomalies(
        table(spark, INSPECTION_UPDATES, rows * 2)
    )
    expected_flags = [
        "unknown",
        "unknown",
        "silent",
        *["unknown"] * 4,
        "normal",
        "spike",
        "normal",
        "drop",
    ]
    assert [row[1:] for row in collect_sorted_tuples(report_df)] == list(
        zip(volumes, [None] * 7 + [6] * 4, expected_flags)
    )


def test_lookback_window_includes_lower_bound_and_ends_at_cursor(spark):
    cursors = [
        {"feed": feed, "last_created_at": day(10), "last_id": "m"} for feed in "ab"
    ]
    timestamps_by_id = {
        "m": (day(10), day(10)),
        "n": (day(10), day(11)),
        "edge": (day(9), day(11)),
        "beyond": (day(9) - TICK, day(11)),
        "undated": (None, day(11)),
    }
    rows = [
        {
            "socrata_id": socrata_id,
            "feed": "a",
            "created_at": created_at,
            "updated_at": updated_at,
        }
        for socrata_id, (created_at, updated_at) in timestamps_by_id.items()
    ]
    report_df = feeds.compute_lookback_coverage(
        table(spark, FEED_RECORDS, rows), table(spark, FEED_CURSORS, cursors), (1, 7)
    )
    assert collect_sorted_tuples(report_df) == [
        ("a", 1, 2, 2, 1, 50),
        ("a", 7, 3, 2, 2, 100),
        ("b", 1, 0, 0, 0, None),
        ("b", 7, 0, 0, 0, None),
    ]


def test_reconciliation_classifies_each_source_mismatch(spark):
    def make_versions(created_at=day(5), **update_days_by_id):
        return [
            {
                "socrata_id": socrata_id,
                "created_at": created_at,
                "updated_at": update_day and day(update_day),
            }
            for socrata_id, update_day in update_days_by_id.items()
        ]

    source_rows = make_versions(
        equal=1, nulls=None, missing=1, frozen=1, unversioned=None, stale=2, ahead=1
    )
    silver_rows = make_versions(
        equal=1, nulls=None, deleted=1, frozen=None, unversioned=1, stale=1, ahead=2
    )
    silver_rows += make_versions(day(5) - TICK, expired=1) + make_versions(
        None, undated=1
    )
    report_df = feeds.reconcile_feed_with_silver(
        table(spark, FEED_RECORDS, source_rows), inspections(spark, silver_rows)
    )
    statuses = ["ahead", "deleted", "frozen", "missing", "stale", "unversioned"]
    assert collect_sorted_tuples(report_df, "socrata_id", "status") == list(
        zip(statuses, statuses)
    )


def test_as_of_summary_applies_only_updates_received_before_cutoff(spark):
    silver_rows = [
        {"socrata_id": "a", "borough": "Bronx", "result": FAILED, "updated_at": day(1)}
    ]
    updated_row = {
        "socrata_id": "a",
        "borough": "Queens",
        "result": PASSED,
        "updated_at": day(2),
    }
    updates_df = table(
        spark,
        INSPECTION_UPDATES,
        [updated_row | {"arrival_id": 1, "received_at": day(31)}],
    )
    cutoffs = [date(2024, 2, 1), date(2024, 3, 1)]
    assert collect_sorted_tuples(
        history.borough_summary_as_of(
            inspections(spark, silver_rows), updates_df, cutoffs
        )
    ) == [
        (cutoffs[0], "Bronx", 1, 0, 1, 0, 0, 100),
        (cutoffs[1], "Queens", 1, 1, 0, 0, 0, 0),
    ]


def test_duplicate_detection_picks_original_by_earliest_created_at_then_smallest_id(
    spark,
):
    visit = {**SITE, "inspection_date": day(0)}
    created_at_by_id = {"a": None, "b": day(2), "c": day(1), "d": day(1)}
    rows = [
        visit | {"socrata_id": socrata_id, "created_at": created_at}
        for socrata_id, created_at in created_at_by_id.items()
    ]
    rows += [visit | {"result": PASSED}, *[visit | {"latitude": float("nan")}] * 2]
    assert collect_sorted_tuples(
        audits.find_duplicate_inspections(inspections(spark, rows))
    ) == [(socrata_id, "c", 4) for socrata_id in "abd"]


def test_outcome_transition_is_attributed_to_borough_of_earlier_visit(spark):
    visits = [(0, FAILED, "Bronx"), (0, FAILED, "Bronx"), (1.5, FAILED, "Bronx")]
    visits += [(4, "unlisted", None), (5, PASSED, "Queens")]
    rows = [
        {
            **SITE,
            "inspection_date": day(day_offset),
            "result": result,
            "borough": borough,
        }
        for day_offset, result, borough in visits
    ]
    assert collect_sorted_tuples(
        sites.compute_outcome_transitions(inspections(spark, rows))
    ) == [
        (None, "other", "passed", 1, 100, 1.0),
        ("Bronx", "failed", "failed", 2, Decimal("66.67"), 0.75),
        ("Bronx", "failed", "other", 1, Decimal("33.33"), 2.5),
    ]


def test_rejected_record_is_counted_once_per_invalid_field(spark):
    files = {
        "a.json": [served("a"), served("b", borough=1, nta=1), served("c", nta=1)],
        "b.json": [served("d", nta=1), served("e", nta="\0")],
        "empty.json": [],
        "cut.json": "[",
    }
    assert collect_sorted_tuples(
        landed.count_reject_reasons(make_batch_files(spark, files)).drop("landed_month")
    ) == [
        ("DBError", "nta", 1, 1, Decimal("16.67")),
        ("ValidationError", "borough", 1, 1, Decimal("16.67")),
        ("ValidationError", "nta", 3, 2, 50),
        ("ValidationError", "record", 1, 1, Decimal("16.67")),
    ]


def test_cleaning_effects_are_counted_only_for_valid_records(spark):
    records = [
        served(" a", zip_code=" 0 ", latitude="n/a"),
        served("b", zip_code="10001\t", latitude=" 40.7"),
        served("c", zip_code=None),
        served(None, zip_code="0"),
    ]
    effects_df = count_cleaning_effects(
        read_elements(make_batch_files(spark, {"a.json": records}))
    )
    assert collect_sorted_tuples(effects_df.filter("stripped + nulled > 0")) == [
        ("latitude", 3, 1, 0, 1),
        ("socrata_id", 3, 0, 1, 0),
        ("zip_code", 3, 1, 1, 1),
    ]
