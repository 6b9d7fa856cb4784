"""Site histories, heat maps and proximity searches over `inspections`."""

from pyspark.sql import DataFrame, SparkSession

from pestlake.analytics import maps, sites, sketches, vicinity
from pestlake.sources.datasets import read_table


def unresolved_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sites that failed an inspection and have not passed since."""
    return sites.unresolved_sites(read_table(spark, data_dir, "inspections"))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each interval from a failed inspection to the site's next pass."""
    return sites.find_failure_episodes(read_table(spark, data_dir, "inspections"))


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and elapsed time of transitions between outcomes at a site."""
    return sites.compute_outcome_transitions(read_table(spark, data_dir, "inspections"))


def treatment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow-up inspection pass rate for each treatment type."""
    return sites.summarize_treatment_outcomes(
        read_table(spark, data_dir, "inspections")
    )


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of infestation scores on a 0.005-degree grid."""
    return maps.compute_grid_scores(read_table(spark, data_dir, "inspections"))


def smoothed_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the heat map by shrinking sparsely inspected cells' scores toward their neighbours."""
    return maps.compute_smoothed_grid_scores(read_table(spark, data_dir, "inspections"))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high-scoring cells."""
    return maps.find_hotspot_areas(read_table(spark, data_dir, "inspections"))


def nearby_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failure, find other failures within 100 m in the preceding 30 days."""
    return vicinity.nearby_failures(read_table(spark, data_dir, "inspections"))


def fill_missing_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ZIP codes from the nearest inspection within 250 m."""
    return vicinity.fill_missing_zip(read_table(spark, data_dir, "inspections"))


def failure_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failing sites by density, treating isolated failures as noise."""
    return vicinity.cluster_failure_sites(read_table(spark, data_dir, "inspections"))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of inspected and failing sites per borough and year."""
    return sketches.approx_distinct_sites(read_table(spark, data_dir, "inspections"))


def approx_busiest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sites that account for at least 0.1% of all inspections."""
    return sketches.approx_busiest_sites(read_table(spark, data_dir, "inspections"))
