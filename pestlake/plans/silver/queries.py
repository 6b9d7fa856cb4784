"""Load `bronze_files` and merge `inspection_updates` into `inspections`."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.analytics import history
from pestlake.functions.times import instant
from pestlake.jobs import silver
from pestlake.jobs.incremental import merge_and_restate, record_history
from pestlake.jobs.resync import REMOVED, resync_silver
from pestlake.plans.workspace import (
    create_lake_with_silver,
    merge_updates,
    temporary_inbox,
)
from pestlake.schemas import ARRIVAL, INSPECTIONS, KEY
from pestlake.sources.bronze import restore_files
from pestlake.sources.datasets import read_bronze_files, read_table
from pestlake.sources.store import Store

_MONTH_STARTS = tuple(date(2025, month, 1) for month in range(2, 9))


def _read_inspections_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "inspections"),
        read_table(spark, data_dir, "inspection_updates"),
    )


def upsert_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates and return silver. Only a strictly newer version replaces a row."""
    return merge_updates(spark, data_dir, create_lake_with_silver(spark, data_dir))


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an inbox of bronze files and return the resulting silver table."""
    lake = create_lake_with_silver(spark, data_dir)
    with temporary_inbox(spark, data_dir) as inbox:
        restore_files(read_bronze_files(spark, data_dir), inbox.root)
        silver.load_silver(spark, inbox, lake.silver, lake.errors)
    return silver.read_silver(spark, lake.silver)


def load_silver_resume_after_stop(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Return per-file counts after three loads; the second stops before marking files processed."""
    lake = create_lake_with_silver(spark, data_dir)
    files = read_bronze_files(spark, data_dir)
    in_first_run = F.col("landed_at") < instant(first_run_at)
    with temporary_inbox(spark, data_dir) as inbox:
        restore_files(files.filter(in_first_run), inbox.root)
        silver.load_silver(spark, inbox, lake.silver, lake.errors)

        restore_files(files.filter(~in_first_run), inbox.root)
        new_files = silver.with_is_new(inbox.listing(spark), lake.silver).filter(
            "is_new"
        )
        interrupted_load = silver.SilverBatchLoad(spark, lake.silver, lake.errors)
        interrupted_load.store(new_files, inbox.root)

        silver.load_silver(spark, inbox, lake.silver, lake.errors)
    processed = silver.processed_files(spark, lake.silver)
    return processed.select("source_file", "accepted", "errors", "current_rows")


def resync_silver_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync silver with `feed_records` and return current and removed rows with their `action`."""
    lake = create_lake_with_silver(spark, data_dir)
    actions = resync_silver(
        read_table(spark, data_dir, "feed_records"), lake.silver, lake.errors
    )
    store = Store(spark, lake.silver)
    rows = (
        store.read(silver.SILVER).union(store.read(REMOVED)).join(actions, KEY, "left")
    )
    return rows.select(
        *INSPECTIONS, F.coalesce("action", F.lit("kept")).alias("action")
    )


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the upsert outcome of each incoming record."""
    return history.classify_upsert_outcomes(
        *_read_inspections_and_updates(spark, data_dir)
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net field-level changes produced by the merge."""
    return history.silver_change_feed(*_read_inspections_and_updates(spark, data_dir))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each record with its validity period (SCD Type 2)."""
    updates = read_table(spark, data_dir, "inspection_updates")
    return record_history(updates, create_lake_with_silver(spark, data_dir).silver)


def borough_summary_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = _MONTH_STARTS
) -> DataFrame:
    """Compute point-in-time borough counts at each cutoff, excluding later corrections."""
    return history.borough_summary_as_of(
        *_read_inspections_and_updates(spark, data_dir), cutoffs
    )


def incremental_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the merge incrementally to the stored monthly summary and report restated months."""
    updates = read_table(spark, data_dir, "inspection_updates")
    return merge_and_restate(
        updates, create_lake_with_silver(spark, data_dir).silver, [ARRIVAL]
    )
