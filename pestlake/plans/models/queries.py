"""Models trained on `inspections`. Predictive models are evaluated on holdout data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pestlake.models import (
    anomalies,
    clusters,
    failure_risk,
    forecast,
    neighbourhoods,
    treatment,
)
from pestlake.sources.datasets import read_table

HOLDOUT_YEAR = 2024


def predict_failure(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the failure probability of inspections from `year` on, training on earlier ones."""
    inspections = read_table(spark, data_dir, "inspections")
    return failure_risk.predict_failure(inspections, datetime(year, 1, 1))


def forecast_zip_failures(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast monthly failures per ZIP code for `year` from the previous three years."""
    return forecast.forecast_zip_failures(
        read_table(spark, data_dir, "inspections"), year
    )


def predict_missing_nta(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the neighbourhood of unlabelled and holdout rows, training on data before `year`."""
    inspections = read_table(spark, data_dir, "inspections")
    return neighbourhoods.predict_missing_nta(inspections, datetime(year, 1, 1))


def site_outcome_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repeatedly inspected sites into five segments by outcome distribution."""
    return clusters.segment_sites_by_outcome(read_table(spark, data_dir, "inspections"))


def crew_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed inspection locations into twenty compact crew zones."""
    return clusters.assign_crew_zones(read_table(spark, data_dir, "inspections"))


def anomalous_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid records that look like data entry errors, most anomalous first, with reasons."""
    return anomalies.find_anomalous_records(read_table(spark, data_dir, "inspections"))


def treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each treatment reduces repeat failures versus similar untreated sites."""
    return treatment.estimate_treatment_effect(
        read_table(spark, data_dir, "inspections")
    )
