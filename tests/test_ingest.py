import json
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pestlake.jobs.ingest import ingest, ingest_in_batches, land_backlog, read_cursors
from pestlake.operators import cursors
from pestlake.schemas import FEED_CURSORS, FEED_RECORDS
from pestlake.sources.store import ConcurrentWriteError
from tests.support import day, read_file_tree, table, collect_sorted_tuples


@pytest.fixture
def places(tmp_path):
    """Return the paths of the bronze directory and the cursor table."""
    return str(tmp_path / "bronze"), str(tmp_path / "cursors")


def source(spark, **created_day_by_id):
    rows = [
        {"socrata_id": record_id, "feed": "parks", "created_at": day(offset)}
        for record_id, offset in created_day_by_id.items()
    ]
    return table(spark, FEED_RECORDS, rows)


def read_landed_ids(tmp_path, folder="bronze"):
    bodies = read_file_tree(tmp_path / folder).values()
    return [[record[":id"] for record in json.loads(body)] for body in bodies]


def test_pages_are_json_arrays_partitioned_by_last_record_date(spark, tmp_path, places):
    rows = [
        {
            "socrata_id": "b",
            "feed": "parks",
            "created_at": day(30),
            "remarks": ' "x"\n',
        },
        {
            "socrata_id": "a",
            "feed": "parks",
            "created_at": day(31),
            "updated_at": datetime.max,
        },
    ]
    ingest(table(spark, FEED_RECORDS, rows), *places)

    ((path, body),) = read_file_tree(tmp_path / "bronze").items()
    assert path.startswith("feed=parks/raw/year=2024/month=02/day=01/batch_")
    assert path.endswith(".json")
    assert json.loads(body) == [
        {
            ":id": "b",
            ":created_at": "2024-01-31T00:00:00.000000Z",
            ":updated_at": None,
            "remarks": ' "x"\n',
        },
        {
            ":id": "a",
            ":created_at": "2024-02-01T00:00:00.000000Z",
            ":updated_at": "9999-12-31T23:59:59.999999Z",
        },
    ]


def test_ingest_is_incremental_and_sets_updated_at_only_on_cursor_advance(
    spark, tmp_path, places
):
    def run_ingest(run_day, **created_day_by_id):
        cursors_df = ingest(
            source(spark, **created_day_by_id), *places, page_size=2, now=day(run_day)
        )
        return collect_sorted_tuples(
            cursors_df, "fetched", "last_created_at", "last_id", "status", "updated_at"
        )

    assert run_ingest(10, a=1, b=1, c=1) == [(3, day(1), "c", "COMPLETE", day(10))]
    assert run_ingest(11, a=1, b=1, c=1) == [(0, day(1), "c", "COMPLETE", day(10))]
    assert run_ingest(12, a=1, b=1, c=1, d=1, A=2) == [
        (2, day(2), "A", "COMPLETE", day(12))
    ]
    assert read_landed_ids(tmp_path) == [["a", "b"], ["c"], ["d", "A"]]


def test_restart_before_cursor_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, places
):
    source_df = source(spark, a=1, b=1, c=2)
    land_backlog(source_df, *places, page_size=2)
    before_restart = read_file_tree(tmp_path / "bronze")
    status_df = cursors.get_cursor_status(
        read_cursors(spark, places[1]), source_df.select("feed").distinct()
    )
    assert collect_sorted_tuples(status_df, "status") == [("HISTORICAL_RUNNING",)]

    ingest(source_df, *places, page_size=2)
    assert read_file_tree(tmp_path / "bronze") == before_restart
    assert collect_sorted_tuples(
        read_cursors(spark, places[1]), "last_id", "status"
    ) == [("c", "COMPLETE")]


def test_restarts_create_no_duplicates_when_source_changes(spark, tmp_path, places):
    ingest(source(spark, saved=0), *places, page_size=2)
    land_backlog(source(spark, a=1), *places, page_size=2)
    land_backlog(source(spark, a=1, b=2, c=3, gone=9), *places, page_size=2)
    cursors_df = ingest(source(spark, a=1, b=2, c=3, d=4, e=5), *places, page_size=2)
    assert read_landed_ids(tmp_path) == [["saved"], ["a", "b"], ["c", "d"], ["e"]]
    assert read_landed_ids(tmp_path, "bronze_withdrawn") == [["a"], ["c", "gone"]]
    assert collect_sorted_tuples(cursors_df, "fetched", "last_id") == [(5, "e")]


def test_restart_overwrites_page_file_when_its_records_changed(spark, tmp_path, places):
    source_df = source(spark, a=1, b=1)
    land_backlog(source_df, *places)
    (path,) = read_file_tree(tmp_path / "bronze")
    ingest(source_df.withColumn("result", F.lit("edited")), *places)
    ((rewritten_path, body),) = read_file_tree(tmp_path / "bronze").items()
    assert (rewritten_path, body.count("edited")) == (path, 2)


def test_batches_end_on_page_boundaries_and_resume_skips_completed_batches(
    spark, tmp_path, places
):
    source_df = source(spark, a=1, b=2, c=3, d=100, e=400)
    assert next(ingest_in_batches(source_df, *places, page_size=2)) == date(2024, 1, 1)
    assert collect_sorted_tuples(
        read_cursors(spark, places[1]), "last_id", "status"
    ) == [("b", "HISTORICAL_RUNNING")]
    (first_page,) = (tmp_path / "bronze").rglob("*.json")
    written_at = first_page.stat().st_mtime_ns

    remaining_batches = list(ingest_in_batches(source_df, *places, page_size=2))
    assert remaining_batches == [date(2024, 4, 1), date(2025, 1, 1)]
    assert read_landed_ids(tmp_path) == [["a", "b"], ["c", "d"], ["e"]]
    assert first_page.stat().st_mtime_ns == written_at
    assert collect_sorted_tuples(
        read_cursors(spark, places[1]), "last_id", "status"
    ) == [("e", "COMPLETE")]


def test_concurrent_cursor_update_is_not_overwritten(spark, places):
    stale_run = land_backlog(source(spark, a=1), *places)
    ingest(source(spark, a=1, b=2), *places)
    with pytest.raises(ConcurrentWriteError):
        stale_run.save_cursors()
    assert collect_sorted_tuples(read_cursors(spark, places[1]), "last_id") == [("b",)]


def test_lookback_ingests_late_records_without_rewinding_cursor(
    spark, tmp_path, places
):
    ingest(source(spark, newest=10), *places)
    cursors_df = ingest(source(spark, too_late=2.9, late=3), *places, lookback_days=7)
    assert read_landed_ids(tmp_path) == [["late"], ["newest"]]
    assert collect_sorted_tuples(cursors_df, "last_created_at", "last_id") == [
        (day(10), "newest")
    ]


def test_updated_at_cursor_ingests_updated_records(spark, tmp_path, places):
    for updated_day in (5, 6):
        record = {
            "socrata_id": "a",
            "feed": "parks",
            "created_at": day(1),
            "updated_at": day(updated_day),
        }
        ingest(
            table(spark, FEED_RECORDS, [record]), *places, cursor_column="updated_at"
        )
    assert read_landed_ids(tmp_path) == [["a"], ["a"]]


def test_cursor_filter_is_pushed_down_with_many_cursors(spark, tmp_path, capsys):
    cursor_rows = [
        {"feed": f"f{n}", "last_created_at": day(n), "last_id": "b"} for n in range(200)
    ]
    records = [
        {
            "feed": f"f{n}",
            "socrata_id": record_id,
            "created_at": day(n - (record_id == "old")),
        }
        for n in range(201)
        for record_id in ("old", "b", "c")
    ]
    table(spark, FEED_RECORDS, records).write.parquet(f"{tmp_path}/source")
    backlog_df = cursors.get_backlog(
        spark.read.parquet(f"{tmp_path}/source"),
        table(spark, FEED_CURSORS, cursor_rows),
    )
    backlog_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at", capsys.readouterr().out
    )
    assert collect_sorted_tuples(backlog_df.groupBy("socrata_id").count()) == [
        ("b", 1),
        ("c", 201),
        ("old", 1),
    ]
