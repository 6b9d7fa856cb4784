"""Queries that replay tables through streaming jobs in micro-batches, restarting after each."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.jobs.silver import read_silver
from pestlake.plans.workspace import (
    create_lake_with_cursors,
    create_lake_with_silver,
    read_landed_records,
    temporary_inbox,
)
from pestlake.runtime import ScratchStorage, work_folder
from pestlake.sources.bronze import restore_files
from pestlake.sources.datasets import read_bronze_files, read_table
from pestlake.streaming import versions, visits

NUM_MICRO_BATCHES = 2

StreamJob = Callable[[DataFrame, str], DataFrame]


def replay_as_stream(
    df: DataFrame, job: StreamJob, num_batches: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay `df` through `job(stream_df, state_dir)` and return the job's final result.

    Rows are assigned to micro-batches by a hash of the first column, so they arrive out of order.
    The job restarts for each micro-batch, so only its persisted state carries over between runs.
    """
    spark = df.sparkSession
    state_dir = work_folder(spark, "stream")
    batch_col = F.pmod(F.xxhash64(df.columns[0]), num_batches)
    with ScratchStorage(spark) as scratch:
        input_dir = scratch.new_folder()
        for batch_id in range(num_batches):
            df.filter(batch_col == batch_id).write.mode("append").parquet(input_dir)
            result_df = job(
                spark.readStream.schema(df.schema).parquet(input_dir), state_dir
            )
    return result_df


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record from an out-of-order stream."""
    return replay_as_stream(
        read_table(spark, data_dir, "inspection_updates"),
        versions.stream_latest_versions,
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the records of an at-least-once stream."""
    return replay_as_stream(
        read_table(spark, data_dir, "inspection_updates"),
        versions.stream_drop_redeliveries,
    )


def stream_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ZIP hotspot table as streaming updates replace records."""
    silver_df = read_table(spark, data_dir, "inspections")
    return replay_as_stream(
        read_table(spark, data_dir, "inspection_updates"),
        lambda stream_df, state_dir: versions.stream_zip_hotspots(
            stream_df, silver_df, state_dir
        ),
    )


def stream_sliding_zip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ZIP code over four-week windows that slide weekly, including late visits."""
    return replay_as_stream(
        read_table(spark, data_dir, "inspections"), visits.stream_sliding_zip_scores
    )


def stream_site_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's visits into campaigns using a 45-day inactivity gap."""
    return replay_as_stream(
        read_table(spark, data_dir, "inspections"), visits.stream_site_campaigns
    )


def stream_failure_to_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed inspection to its follow-up treatment within 30 days, if any."""
    return replay_as_stream(
        read_table(spark, data_dir, "inspections"), visits.stream_failure_to_treatment
    )
