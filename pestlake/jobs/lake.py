"""Pipelines that span multiple lake layers under one root folder."""

from dataclasses import dataclass, fields
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.jobs.gold import (
    REBUILT_TABLES,
    REFRESHED_TABLES,
    QualityReport,
    check_gold,
    rebuild_gold,
    refresh_gold,
)
from pestlake.jobs.ingest import CURSORS, ingest, landed_pages
from pestlake.jobs.silver import SILVER, load_silver, processed_files, read_silver
from pestlake.operators.cursors import PAGE_SIZE
from pestlake.sources.bronze import PartitionedFeedSource, LandingFolder
from pestlake.sources.files import list_files
from pestlake.sources.quarantine import read_quarantine
from pestlake.sources.store import Store


@dataclass(frozen=True)
class LakePaths:
    """Storage paths for each layer of a deployment."""

    cursors: str
    bronze: str
    inbox: str
    archive: str
    errors: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build the default layout, with one subfolder of `root` per layer."""
        return cls(*[f"{root.rstrip('/')}/{layer.name}" for layer in fields(cls)])


def create_tables(spark: SparkSession, lake: LakePaths) -> None:
    """Create any missing cursor, silver and gold tables, leaving existing tables unchanged."""
    tables_by_location = {
        lake.cursors: [CURSORS],
        lake.silver: [SILVER],
        lake.gold: [*REFRESHED_TABLES.values(), *REBUILT_TABLES.values()],
    }
    for location, tables in tables_by_location.items():
        store = Store(spark, location)
        if [table for table in tables if store.create(table)]:
            store.commit()


def run_daily(
    spark: SparkSession,
    lake: LakePaths,
    now: datetime | None = None,
    inbox: LandingFolder | PartitionedFeedSource | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Load the inbox into silver and, only if that succeeds, refresh gold.

    Rejected records do not fail the run. Returns the counts per loaded file. A retry skips loaded
    files but still refreshes gold, so it also recovers from a failure between the two stages.
    """
    file_counts = load_silver(
        spark, inbox or lake.inbox, lake.silver, lake.errors, archive
    )
    refresh_gold(read_silver(spark, lake.silver), lake.gold, now)
    return file_counts


def run_end_to_end(
    source: DataFrame, lake: LakePaths, page_size: int = PAGE_SIZE
) -> QualityReport:
    """Run the full pipeline: ingest to bronze, load silver, rebuild gold and run quality checks.

    Missing tables are created, so this handles both a deployment's initial load and later
    incremental runs, which ingest only new source records.
    """
    spark = source.sparkSession
    create_tables(spark, lake)
    ingest(source, lake.bronze, lake.cursors, page_size)
    load_silver(
        spark, landed_pages(spark, lake.bronze, lake.cursors), lake.silver, lake.errors
    )
    rebuild_gold(spark, lake.silver, lake.gold)
    return check_gold(spark, lake.gold)


def build_file_inventory(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """List every inbox and archive file with its load counts, which default to zero.

    The counts are errors in its first load, accepted records in its latest load, quarantined rows
    and current silver rows sourced from the file.
    """
    inbox_files, archived_files = (
        list_files(spark, getattr(lake, location)).select(
            "path", F.lit(location), "size"
        )
        for location in ("inbox", "archive")
    )
    files = inbox_files.union(archived_files).toDF(
        "source_file", "location", "size_bytes"
    )
    rejects = read_quarantine(spark, lake.errors).groupBy("source_file")
    count_columns = ("first_errors", "accepted", "quarantined", "current_rows")
    return (
        files.join(processed_files(spark, lake.silver), "source_file", "left")
        .join(rejects.agg(F.count("*").alias("quarantined")), "source_file", "left")
        .select(
            *files.columns, *[F.zeroifnull(name).alias(name) for name in count_columns]
        )
    )
