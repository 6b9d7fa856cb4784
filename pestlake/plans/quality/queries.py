"""Data quality checks and audits of `inspections` and `inspection_updates`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.analytics import audits
from pestlake.functions.outcomes import RESULTS
from pestlake.jobs.silver import audit_silver_keys
from pestlake.operators import checks
from pestlake.schemas import BOROUGHS, KEY, VERSION
from pestlake.sources.datasets import read_table


def implausible_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that pass schema validation but contain implausible values."""
    return audits.find_implausible_inspections(
        read_table(spark, data_dir, "inspections")
    )


def duplicate_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate inspections recorded under different ids."""
    return audits.find_duplicate_inspections(read_table(spark, data_dir, "inspections"))


def zip_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIP codes recorded under more than one borough."""
    return audits.find_zip_borough_conflicts(read_table(spark, data_dir, "inspections"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of up to 50 inspections per borough and result for manual review."""
    return audits.draw_stratified_sample(read_table(spark, data_dir, "inspections"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every silver column."""
    return checks.check_not_null(read_table(spark, data_dir, "inspections"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the incoming updates, with their delivery and version counts."""
    return checks.check_unique(
        read_table(spark, data_dir, "inspection_updates"),
        KEY,
        F.count_distinct("arrival_id").alias("deliveries"),
        F.count_distinct(VERSION).alias("versions"),
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boroughs and results outside the accepted values, each with an example record."""
    return checks.check_accepted_values(
        read_table(spark, data_dir, "inspections"),
        {"borough": BOROUGHS, "result": RESULTS},
        F.min(KEY).alias("example_id"),
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check `inspections` against the two key constraints required of a silver table."""
    return audit_silver_keys(read_table(spark, data_dir, "inspections"))
