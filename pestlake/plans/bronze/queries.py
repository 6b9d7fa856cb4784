"""Plans over `bronze_files`. The table is unpacked to files for jobs that read a directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pestlake.analytics import landed
from pestlake.jobs import compaction, recovery
from pestlake.operators import validation
from pestlake.plans.workspace import (
    create_lake_with_silver,
    create_lake,
    temporary_inbox,
)
from pestlake.schemas import RECORD
from pestlake.sources import json_batches
from pestlake.sources.bronze import LandingFolder, restore_files
from pestlake.sources.datasets import read_bronze_files
from pestlake.sources.files import read_files
from pestlake.sources.json_batches import (
    is_element,
    is_first_row_of_file,
    read_elements,
)


def read_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of bronze files into one row per JSON array element."""
    inbox = LandingFolder(create_lake(spark).inbox)
    restore_files(read_bronze_files(spark, data_dir), inbox.root)
    return json_batches.read_json_batches(read_files(inbox.listing(spark), inbox.root))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze object's four timestamps to UTC and list those that fail to parse."""
    return validation.parse_timestamps(
        read_elements(read_bronze_files(spark, data_dir))
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and all failed fields for each bronze record."""
    elements = read_elements(read_bronze_files(spark, data_dir)).filter(is_element())
    return validation.validate_records(elements).select(
        "source_file", "pos", "error_type", "failed_fields"
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 typed fields of each accepted record."""
    return landed.clean_records(read_bronze_files(spark, data_dir)).select(
        "source_file", "pos", *RECORD
    )


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often cleaning silently strips or nulls each field of the accepted records."""
    return validation.count_cleaning_effects(
        read_elements(read_bronze_files(spark, data_dir))
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected records per file."""
    elements = read_elements(read_bronze_files(spark, data_dir))
    return validation.compute_load_metrics(validation.validate_records(elements))


def replay_bronze_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 9, 25),
    last_day: date = date(2025, 12, 5),
) -> DataFrame:
    """Build a silver table from a range of daily partitions, with lineage for each row."""
    with temporary_inbox(spark, data_dir) as inbox:
        restore_files(read_bronze_files(spark, data_dir), inbox.root, by_day=True)
        partitions = replace(inbox, days=(first_day, last_day))
        replayed = recovery.replay_bronze_days(
            spark, partitions, create_lake(spark).silver
        )
    return replayed.select(*RECORD, "source_file", "pos")


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each day's files into full pages and map every element to its new location."""
    with temporary_inbox(spark, data_dir) as inbox:
        restore_files(read_bronze_files(spark, data_dir), inbox.root, by_day=True)
        all_partitions = replace(inbox, days=(date.min, date.max))
        return compaction.compact_bronze(
            spark, all_partitions, create_lake(spark).bronze
        )


def bronze_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in bronze records by frequency and first occurrence."""
    return landed.profile_bronze_keys(read_bronze_files(spark, data_dir))


def bronze_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record versions in bronze and report whether their contents match."""
    return landed.find_bronze_duplicates(read_bronze_files(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by failed field and month."""
    return landed.count_reject_reasons(read_bronze_files(spark, data_dir))
