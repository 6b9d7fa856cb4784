"""Tests for streaming behaviour across micro-batches and restarts."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pestlake.jobs.silver import load_silver, processed_files, read_silver
from pestlake.schemas import FEED_RECORDS, INSPECTION_UPDATES, INSPECTIONS, ddl
from pestlake.sources import store as store_module
from pestlake.sources.bronze import PartitionedFeedSource
from pestlake.sources.store import Store
from pestlake.streaming import versions, visits
from tests.support import (
    BAITED,
    FAILED,
    PASSED,
    day,
    inspections,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a Parquet source and returns it as a stream."""

    def append_rows(columns, *rows):
        table(spark, columns, rows).write.mode("append").parquet(f"{tmp_path}/arrivals")
        return spark.readStream.schema(ddl(columns)).parquet(f"{tmp_path}/arrivals")

    return append_rows


@pytest.fixture
def state(tmp_path):
    return f"{tmp_path}/state"


@pytest.fixture
def stop_in_batch(monkeypatch):
    """Provide a job runner that injects a failure just before or after a micro-batch commit."""

    def run_with_failure(job, *, committed):
        original_commit = Store.commit

        def commit_with_failure(store):
            if committed or not store.notes:
                original_commit(store)
            if store.notes:
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Store, "commit", commit_with_failure)
            job()

    return run_with_failure


def update(arrival_id, updated_day, **fields):
    return {
        "arrival_id": arrival_id,
        "socrata_id": "a",
        "updated_at": updated_day and day(updated_day),
        **fields,
    }


def make_site_visit(record_id, visit_day, result=PASSED):
    return {
        "socrata_id": record_id,
        "latitude": 40.7,
        "longitude": -73.9,
        "inspection_date": day(visit_day),
        "result": result,
    }


def test_latest_version_uses_arrival_order_not_batch_order(deliver, state):
    def run_batch(*rows):
        return collect_sorted_tuples(
            versions.stream_latest_versions(deliver(INSPECTION_UPDATES, *rows), state),
            "arrival_id",
        )

    assert run_batch(update(9, 2), update(8, 2)) == [(8,)]
    assert run_batch(update(5, None)) == [(5,)]
    assert run_batch(update(1, 1)) == [(8,)]


@pytest.mark.parametrize("committed", [False, True])
def test_replayed_batch_emits_each_record_exactly_once(
    deliver, state, stop_in_batch, committed
):
    record = {"latitude": float("nan"), "result": PASSED}
    stream_df = deliver(
        INSPECTION_UPDATES, update(1, 1, **record), update(2, 1, **record)
    )
    stop_in_batch(
        lambda: versions.stream_drop_redeliveries(stream_df, state), committed=committed
    )

    stream_df = deliver(
        INSPECTION_UPDATES, update(3, 1, **record), update(4, 1, result=FAILED)
    )
    assert collect_sorted_tuples(
        versions.stream_drop_redeliveries(stream_df, state), "result"
    ) == [
        (FAILED,),
        (PASSED,),
    ]


def test_hotspots_retract_superseded_records_and_are_idempotent_on_replay(
    spark, deliver, state, stop_in_batch
):
    silver_df = inspections(
        spark, [update(0, 1, zip_code="old", borough="Bronx", result=FAILED)]
    )

    def run_batch(*rows):
        hotspots_df = versions.stream_zip_hotspots(
            deliver(INSPECTION_UPDATES, *rows), silver_df, state
        )
        return collect_sorted_tuples(
            hotspots_df, "zip_code", "total_inspections", "failed"
        )

    zip_update = update(7, 2, zip_code="new", borough="Bronx", result=PASSED)
    stop_in_batch(lambda: run_batch(zip_update), committed=True)
    assert run_batch(zip_update) == [("new", 1, 0)]
    assert run_batch(
        update(6, 2, zip_code="sent first", borough="Bronx", result=FAILED)
    ) == [("sent first", 1, 1)]


def test_future_event_time_does_not_drop_late_visits(deliver, state):
    location = {"zip_code": "10001", "borough": "Bronx"}
    visits.stream_sliding_zip_scores(
        deliver(
            INSPECTIONS,
            make_site_visit("a", 0) | location,
            make_site_visit("b", 9000) | location,
        ),
        state,
    )
    scores_df = visits.stream_sliding_zip_scores(
        deliver(INSPECTIONS, make_site_visit("c", -1) | location), state
    )
    assert collect_sorted_tuples(scores_df, "window_start", "total_inspections")[
        :5
    ] == [
        (day(-28), 1),
        (day(-21), 2),
        (day(-14), 2),
        (day(-7), 2),
        (day(0), 1),
    ]


def test_late_visit_merges_two_campaigns(deliver, state):
    def run_batch(*rows):
        campaigns_df = visits.stream_site_campaigns(deliver(INSPECTIONS, *rows), state)
        return collect_sorted_tuples(
            campaigns_df, "first_visit", "last_visit", "visits"
        )

    assert run_batch(make_site_visit("a", 0), make_site_visit("b", 90)) == [
        (day(0), day(0), 1),
        (day(90), day(90), 1),
    ]
    assert run_batch(make_site_visit("c", 45), make_site_visit("d", 135.5)) == [
        (day(0), day(90), 3),
        (day(135.5), day(135.5), 1),
    ]


def test_failures_match_treatments_regardless_of_arrival_order(deliver, state):
    def run_batch(*rows):
        matches_df = visits.stream_failure_to_treatment(
            deliver(INSPECTIONS, *rows), state
        )
        return collect_sorted_tuples(matches_df, "failure_id", "treatment_id")

    assert run_batch(
        make_site_visit("late", 30, BAITED), make_site_visit("old", -0.5, FAILED)
    ) == [("old", None)]
    assert run_batch(make_site_visit("new", 0, FAILED)) == [
        ("new", "late"),
        ("old", None),
    ]
    assert run_batch(make_site_visit("at once", 0, BAITED)) == [
        ("new", "at once"),
        ("old", "at once"),
    ]


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (visits.stream_site_campaigns, visits.CAMPAIGNS),
        (visits.stream_failure_to_treatment, visits.FAILURES_AND_TREATMENTS),
        (versions.stream_zip_hotspots, versions.RECOUNTS),
    ],
    ids=["campaigns", "treatments", "hotspots"],
)
def test_single_row_batch_prunes_state_buckets(
    spark, deliver, state, monkeypatch, job, kept
):
    rows = [
        update(n, 1) | make_site_visit(str(n), 0, FAILED) | {"latitude": n / 10}
        for n in range(300)
    ]
    job_args = (
        [inspections(spark, rows), state] if kept is versions.RECOUNTS else [state]
    )
    job(deliver(INSPECTION_UPDATES, *rows), *job_args)

    file_counts = []
    original_only_buckets = store_module.only_buckets

    def prune_and_count_files(scan_df, bucket_ids):
        pruned_df = original_only_buckets(scan_df, bucket_ids)
        pruned_df.collect()
        scan_node = (
            pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        file_counts.append(
            (scan_node.metrics().apply("numFiles").value(), len(scan_df.inputFiles()))
        )
        return pruned_df

    monkeypatch.setattr(store_module, "only_buckets", prune_and_count_files)
    job(deliver(INSPECTION_UPDATES, rows[7] | {"socrata_id": "new"}), *job_args)
    assert file_counts and all(
        0 < files_read <= 3 and total_files == 8
        for files_read, total_files in file_counts
    )
