"""Incremental extraction from `feed_records`, starting at `feed_cursors`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.analytics import feeds
from pestlake.jobs.catch_up import catch_up
from pestlake.jobs.ingest import CURSORS, ingest, land_backlog, save_cursors
from pestlake.jobs.silver import create_silver
from pestlake.operators import cursors
from pestlake.plans.workspace import (
    create_lake_with_cursors,
    read_landed_records,
    create_lake,
)
from pestlake.schemas import KEY
from pestlake.sources.bronze import PartitionedFeedSource
from pestlake.sources.datasets import read_table, table_path
from pestlake.sources.store import Store


def _read_source_and_cursors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_records"), read_table(
        spark, data_dir, "feed_cursors"
    )


def cursor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each feed's cursor lags the source, without advancing it."""
    return feeds.compute_feed_backlog(*_read_source_and_cursors(spark, data_dir))


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 1000 records after each feed's cursor."""
    return cursors.next_page(*_read_source_and_cursors(spark, data_dir))


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's backlog and advance its stored cursor to the end of that backlog."""
    store = Store(spark, create_lake_with_cursors(spark, data_dir).cursors)
    backlog_summary = cursors.summarize_backlog(
        read_table(spark, data_dir, "feed_records"), store.read(CURSORS)
    )
    page_count = F.ceil(F.col("fetched") / cursors.PAGE_SIZE).alias("pages")
    return save_cursors(store, backlog_summary).select(
        "feed",
        "previous_status",
        "fetched",
        page_count,
        "last_created_at",
        "last_id",
        "status",
    )


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest and return every record written to bronze."""
    lake = create_lake_with_cursors(spark, data_dir)
    ingest(read_table(spark, data_dir, "feed_records"), lake.bronze, lake.cursors)
    return read_landed_records(spark, lake, "zip_code", "result", "remarks")


def ingest_with_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Ingest with a lookback window; `reread` flags records fetched only by the lookback."""
    lake = create_lake_with_cursors(spark, data_dir)
    source, initial_cursors = _read_source_and_cursors(spark, data_dir)
    ingest(source, lake.bronze, lake.cursors, lookback_days=lookback_days)
    ingested = read_landed_records(spark, lake)
    is_reread = (~cursors.is_after_cursor()).alias("reread")
    return cursors.with_cursor(ingested, initial_cursors).select(
        *ingested.columns, is_reread
    )


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an initial backfill before it commits its cursors, rerun it and list the files."""
    lake = create_lake(spark)
    source = read_table(spark, data_dir, "feed_records")
    land_backlog(source, lake.bronze, lake.cursors)
    ingest(source, lake.bronze, lake.cursors)
    first_record = F.element_at("records", 1)
    last_record = F.element_at("records", -1)
    pages = PartitionedFeedSource(lake.bronze).pages(
        spark, {KEY: "string", "created_at": "timestamp_ntz"}
    )
    return pages.select(
        "feed",
        "page",
        "folder",
        F.array_size("records").cast("bigint").alias("records"),
        first_record[KEY].alias("first_id"),
        last_record[KEY].alias("last_id"),
        last_record["created_at"].alias("last_created_at"),
    )


def ingest_while_source_grows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an ingest before the cursor commit, resume on a later snapshot and read bronze."""
    lake = create_lake_with_cursors(spark, data_dir)
    land_backlog(read_table(spark, data_dir, "feed_records"), lake.bronze, lake.cursors)
    ingest(read_table(spark, data_dir, "feed_records_later"), lake.bronze, lake.cursors)
    return read_landed_records(spark, lake, "zip_code", "result", "remarks")


def catch_up_in_waves(
    spark: SparkSession, data_dir: str, stop_before: date = date(2025, 10, 1)
) -> DataFrame:
    """Backfill silver in quarterly batches with one interruption and return the progress log."""
    lake = create_lake_with_cursors(spark, data_dir)
    source = read_table(spark, data_dir, "feed_records")
    create_silver(spark, lake.silver, table_path(data_dir, "inspections"))
    catch_up(source, lake, stop_before=stop_before)
    return catch_up(source, lake)


def extract_edited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the backlog by last update time, which also captures corrections to old records."""
    edited = feeds.extract_edited_records(*_read_source_and_cursors(spark, data_dir))
    return edited.select(
        KEY,
        "feed",
        "page",
        "pos",
        "created_at",
        "updated_at",
        "result",
        "missed_by_creation",
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookback windows from a day to a year by cost and missed updates recovered."""
    return feeds.compute_lookback_coverage(*_read_source_and_cursors(spark, data_dir))


def reconcile_feed_with_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are missing from silver, differ in version or were deleted upstream."""
    return feeds.reconcile_feed_with_silver(
        read_table(spark, data_dir, "feed_records"),
        read_table(spark, data_dir, "inspections"),
    )
