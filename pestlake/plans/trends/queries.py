"""Trend and timeliness queries over `inspections` and `inspection_updates`."""

from pyspark.sql import DataFrame, SparkSession

from pestlake.analytics import timeliness, trends
from pestlake.sources.datasets import read_table


def monthly_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's visits and failure rate month over month and year over year."""
    return trends.compute_monthly_trend_changes(
        read_table(spark, data_dir, "inspections")
    )


def rolling_zip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month infestation score for each ZIP code."""
    return trends.compute_rolling_zip_scores(read_table(spark, data_dir, "inspections"))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIP codes that exceed the citywide score for at least three consecutive months."""
    return trends.find_persistent_hotspots(read_table(spark, data_dir, "inspections"))


def approval_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval lag of inspection results, with exact percentiles."""
    return timeliness.compute_approval_lag(read_table(spark, data_dir, "inspections"))


def approx_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the lag from visit to publication."""
    return timeliness.approx_publication_lag(read_table(spark, data_dir, "inspections"))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon after month end each month's visits are published."""
    return timeliness.compute_monthly_completeness(
        read_table(spark, data_dir, "inspections")
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with abnormally low or high load volume."""
    return timeliness.detect_load_volume_anomalies(
        read_table(spark, data_dir, "inspection_updates")
    )
