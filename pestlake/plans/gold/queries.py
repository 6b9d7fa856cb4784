"""Summaries of `inspections`, and the jobs that publish them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.analytics import audits, summaries
from pestlake.jobs import gold
from pestlake.jobs.lake import LakePaths, run_daily, run_end_to_end
from pestlake.jobs.silver import read_silver
from pestlake.operators.rollup import LAST_DATE, SCORE, TOTAL
from pestlake.plans.workspace import (
    create_lake_with_silver,
    merge_updates,
    create_lake,
    temporary_inbox,
)
from pestlake.sources.bronze import restore_files
from pestlake.sources.datasets import read_bronze_files, read_table
from pestlake.sources.store import Table

# Fixed run times keep `refreshed_at` reproducible.
FIRST_REFRESH = datetime(2025, 1, 20)
SECOND_REFRESH = datetime(2025, 7, 20)
DAILY_RUN = datetime(2026, 1, 8)

_COLUMN_ORDER = (
    "gold_table",
    "borough",
    *gold.REFRESHED_COLUMN_RENAMES,
    *gold.REFRESHED_COLUMN_RENAMES.values(),
    "zip_code",
    *summaries.BY_MONTH.measures,
    SCORE,
    LAST_DATE,
    "id",
    "refreshed_at",
)


def _union_gold_tables(
    spark: SparkSession, lake: LakePaths, tables: Mapping[str, Table]
) -> DataFrame:
    combined = gold.union_gold_tables(gold.read_gold(spark, lake.gold, tables))
    return combined.select(*sorted(combined.columns, key=_COLUMN_ORDER.index))


def _create_refreshed_lake(spark: SparkSession, data_dir: str) -> LakePaths:
    lake = create_lake_with_silver(spark, data_dir)
    gold.refresh_gold(read_silver(spark, lake.silver), lake.gold, FIRST_REFRESH)
    return lake


def _create_rebuilt_lake(spark: SparkSession, data_dir: str) -> LakePaths:
    lake = create_lake_with_silver(spark, data_dir)
    gold.rebuild_gold(spark, lake.silver, lake.gold)
    return lake


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, outcome rates and the latest inspection date per borough."""
    return summaries.build_borough_summary(read_table(spark, data_dir, "inspections"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and outcome rates per month and borough, newest first."""
    return summaries.monthly_trends(read_table(spark, data_dir, "inspections"))


def zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure and treatment rates and the infestation score per ZIP code and borough."""
    return summaries.zip_hotspots(read_table(spark, data_dir, "inspections"))


def top_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ZIP code hotspots in each borough."""
    return summaries.find_top_zip_hotspots(read_table(spark, data_dir, "inspections"))


def neighborhood_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcomes at every level from neighbourhood to citywide."""
    return summaries.build_neighborhood_rollup(
        read_table(spark, data_dir, "inspections")
    )


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold before and after merging updates, then return it. Stale groups are retained."""
    lake = _create_refreshed_lake(spark, data_dir)
    gold.refresh_gold(merge_updates(spark, data_dir, lake), lake.gold, SECOND_REFRESH)
    return _union_gold_tables(spark, lake, gold.REFRESHED_TABLES)


def refresh_gold_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a second refresh that includes undated inspections and report results per table."""
    lake = _create_refreshed_lake(spark, data_dir)
    merged = merge_updates(spark, data_dir, lake)
    try:
        key_audits = gold.refresh_gold(
            merged, lake.gold, SECOND_REFRESH, drop_undated=False
        )
        published = True
    except gold.ConstraintViolationError as exc:
        key_audits, published = exc.audits, False
    gold_tables = gold.read_gold(spark, lake.gold, gold.REFRESHED_TABLES)

    def build_table_report(audit: gold.KeyAudit) -> DataFrame:
        return gold_tables[audit.gold_table].agg(
            F.lit(audit.candidate_rows).cast("bigint").alias("candidate_rows"),
            F.lit(audit.violations).cast("bigint").alias("violations"),
            F.lit(published).alias("published"),
            F.count("*").alias("stored_rows"),
            F.zeroifnull(F.sum(TOTAL)).alias("stored_inspections"),
            F.max("refreshed_at").alias("last_refreshed_at"),
        )

    return gold.union_gold_tables(
        {audit.gold_table: build_table_report(audit) for audit in key_audits}
    )


def rebuild_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold before and after merging updates, then return it. Stale groups are dropped."""
    lake = _create_rebuilt_lake(spark, data_dir)
    merge_updates(spark, data_dir, lake)
    gold.rebuild_gold(spark, lake.silver, lake.gold)
    return _union_gold_tables(spark, lake, gold.REBUILT_TABLES)


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and run the 33 declared data quality checks on the stored tables."""
    return gold.check_gold(spark, _create_rebuilt_lake(spark, data_dir).gold).checks


def reconcile_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and reconcile each table's totals with silver."""
    lake = _create_rebuilt_lake(spark, data_dir)
    gold_tables = gold.read_gold(spark, lake.gold, gold.REBUILT_TABLES)
    return audits.reconcile_gold_totals(read_silver(spark, lake.silver), gold_tables)


def daily_silver_then_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on an inbox of bronze files and return the gold tables."""
    lake = _create_refreshed_lake(spark, data_dir)
    with temporary_inbox(spark, data_dir) as inbox:
        restore_files(read_bronze_files(spark, data_dir), inbox.root)
        run_daily(spark, lake, DAILY_RUN, inbox)
    return _union_gold_tables(spark, lake, gold.REFRESHED_TABLES)


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process `feed_records` end to end in an empty lake and return the gold tables."""
    lake = create_lake(spark)
    run_end_to_end(read_table(spark, data_dir, "feed_records"), lake)
    return _union_gold_tables(spark, lake, gold.REBUILT_TABLES)
