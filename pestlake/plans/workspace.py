"""Create lakes for plans to run their jobs against, seeded from the tables in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pestlake.jobs.ingest import seed_cursors
from pestlake.jobs.lake import LakePaths
from pestlake.jobs.silver import create_silver, merge_records, read_silver
from pestlake.runtime import ScratchStorage, work_folder
from pestlake.schemas import ARRIVAL, FEED_RECORDS, KEY
from pestlake.sources.bronze import PartitionedFeedSource, LandingFolder
from pestlake.sources.datasets import read_table, table_path


def create_lake(spark: SparkSession) -> LakePaths:
    """Return the paths of a new, empty lake in the shared working directory."""
    return LakePaths.under(work_folder(spark, "lake"))


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> LakePaths:
    """Create a lake with its silver table seeded from `inspections`."""
    lake = create_lake(spark)
    create_silver(spark, lake.silver, table_path(data_dir, "inspections"))
    return lake


def create_lake_with_cursors(spark: SparkSession, data_dir: str) -> LakePaths:
    """Create a lake with its cursors seeded from `feed_cursors`."""
    lake = create_lake(spark)
    seed_cursors(spark, lake.cursors, table_path(data_dir, "feed_cursors"))
    return lake


@contextmanager
def temporary_inbox(spark: SparkSession, data_dir: str) -> Iterator[LandingFolder]:
    """Yield an empty folder for restoring `bronze_files`, using that table's landing times."""
    with ScratchStorage(spark) as scratch:
        yield LandingFolder(
            scratch.new_folder(),
            landing_log=read_table(spark, data_dir, "bronze_files"),
        )


def merge_updates(spark: SparkSession, data_dir: str, lake: LakePaths) -> DataFrame:
    """Merge `inspection_updates` into the lake's silver table and return that table."""
    merge_records(
        read_table(spark, data_dir, "inspection_updates"), lake.silver, [ARRIVAL]
    )
    return read_silver(spark, lake.silver)


def read_landed_records(
    spark: SparkSession, lake: LakePaths, *extra_fields: str
) -> DataFrame:
    """Read the ID, file location, timestamps and `extra_fields` of each bronze record."""
    output_fields = ("created_at", "updated_at", *extra_fields)
    columns = {name: FEED_RECORDS[name] for name in (KEY, *output_fields)}
    records_df = PartitionedFeedSource(lake.bronze).records(spark, columns)
    return records_df.select(KEY, "feed", "folder", "page", "pos", *output_fields)
