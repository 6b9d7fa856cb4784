"""End-to-end tests for the source-to-silver jobs. The invalid dates are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from pestlake.jobs.catch_up import catch_up
from pestlake.jobs.ingest import LandedBacklog, ingest, landed_pages
from pestlake.jobs.silver import SilverBatchLoad, load_silver, read_silver
from pestlake.schemas import FEED_RECORDS
from pestlake.sources import bronze
from tests.support import day, read_file_tree, inspections, table, collect_sorted_tuples


def record(record_id, created_day, updated_day=1, **fields):
    timestamps = {
        "created_at": created_day and day(created_day),
        "updated_at": updated_day and day(updated_day),
    }
    return {"socrata_id": record_id, "feed": "parks", **timestamps, **fields}


def test_catch_up_recovers_from_failure_at_each_step(spark, lake, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    rows = [
        record("a", 1),
        record("a ", 2, 2),
        record("b", 3, approved_date="?"),
        record("c", 100),
    ]
    source_df = table(spark, FEED_RECORDS, rows)
    steps = (
        (LandedBacklog, "save_cursors"),
        (SilverBatchLoad, "store"),
        (SilverBatchLoad, "mark_processed"),
    )
    for step in steps:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(*step, fail)
            catch_up(source_df, lake, page_size=2)

    assert collect_sorted_tuples(
        catch_up(source_df, lake, page_size=2).drop("feed")
    ) == [
        (date(2024, 1, 1), 3, 1, 2, day(2), "a ", 2, 0, 1, 1),
        (date(2024, 4, 1), 4, 1, 2, day(100), "c", 1, 1, 1, 0),
    ]
    assert len(read_file_tree(Path(lake.bronze))) == 2
    silver_df = read_silver(spark, lake.silver)
    assert collect_sorted_tuples(silver_df, "id", "socrata_id", "updated_at") == [
        (1, "a", day(2)),
        (2, "c", day(1)),
    ]


def test_loads_landed_pages_without_directory_listing(spark, lake, monkeypatch):
    ingest(table(spark, FEED_RECORDS, [record("a", 1)]), lake.bronze, lake.cursors)
    with monkeypatch.context() as patch:
        patch.delattr(bronze, "list_files")
        pages = landed_pages(spark, lake.bronze, lake.cursors)
        assert collect_sorted_tuples(
            load_silver(spark, pages, lake.silver, lake.errors), "accepted"
        ) == [(1,)]
    assert load_silver(
        spark, bronze.PartitionedFeedSource(lake.bronze), lake.silver, lake.errors
    ).isEmpty()
