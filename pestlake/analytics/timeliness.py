"""Reports on approval lag, publication lag and load volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.measures import rate
from pestlake.functions.times import hours_between, seconds_between
from pestlake.operators.percentiles import exact_percentiles, value_bin
from pestlake.operators.rollup import TOTAL, with_month
from pestlake.runtime import ScratchStorage

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 2_000


def compute_approval_lag(inspections: DataFrame) -> DataFrame:
    """Return mean, exact median and p90 approval lag in hours per borough and inspection type.

    Lags that are `negative` or `unknown` (missing a date) are counted but excluded from `measured`.
    """
    lag_seconds = seconds_between(F.col("inspection_date"), F.col("approved_date"))
    group_key = F.struct("borough", "inspection_type").alias("group")
    lag, row_count = F.col("value"), F.col("count")
    lags = inspections.withColumn("value", lag_seconds)
    bins = ScratchStorage(inspections.sparkSession).save(
        lags.groupBy(
            "borough", "inspection_type", value_bin(), (lag >= 0).alias("is_measured")
        )
        .agg(F.count("*").alias("count"), F.sum(lag).alias("seconds"))
        .select(group_key, "bin", "is_measured", "count", "seconds")
    )
    percentiles = exact_percentiles(
        lags.select(group_key, lag), bins, {"median": 50, "p90": 90}
    )

    is_measured = F.col("is_measured")
    categories = {
        "measured": is_measured,
        "negative": ~is_measured,
        "unknown": is_measured.isNull(),
    }
    totals = bins.groupBy("group").agg(
        *[
            F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in categories.items()
        ],
        F.sum(F.when(is_measured, F.col("seconds"))).alias("seconds"),
    )

    def to_hours(name: str) -> Column:
        return F.col(name).cast("double") / 3600

    return totals.join(percentiles, "group", "left").select(
        "group.*",
        *categories,
        (to_hours("seconds") / F.col("measured")).alias("mean_hours"),
        to_hours("median").alias("median_hours"),
        to_hours("p90").alias("p90_hours"),
    )


def approx_publication_lag(inspections: DataFrame) -> DataFrame:
    """Estimate percentiles of the hours from inspection to publication, per borough and year.

    Runs in a single pass with mergeable sketches, so only the sketches are shuffled.
    """
    inspected_at = F.col("inspection_date")
    published_at = F.col("created_at")
    lag = hours_between(inspected_at, published_at)
    percents = (50, 90, 99)
    percentiles = F.percentile_approx(
        lag, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        with_month(
            inspections.filter(
                F.col("borough").isNotNull() & (published_at >= inspected_at)
            )
        )
        .groupBy("borough", "year")
        .agg(
            F.count("*").alias("measured"),
            *[
                percentiles[index].alias(f"p{percent}_hours")
                for index, percent in enumerate(percents)
            ],
            F.max(lag).alias("max_hours"),
        )
    )


def compute_monthly_completeness(
    inspections: DataFrame, wait_days: Sequence[int] = (0, 7, 30, 90, 365)
) -> DataFrame:
    """Return the share of each month's inspections published within `wait_days` of month end."""
    month_end = F.last_day(F.col("inspection_date").cast("date"))
    lag_days = F.datediff(F.col("created_at").cast("date"), month_end)
    published_counts = [
        F.struct(
            F.lit(days).alias("wait_days"),
            F.count_if(lag_days <= days).alias("published"),
        )
        for days in wait_days
    ]
    return (
        with_month(
            inspections.filter("inspection_date IS NOT NULL AND created_at IS NOT NULL")
        )
        .groupBy("year", "month")
        .agg(F.count("*").alias(TOTAL), F.array(*published_counts).alias("waits"))
        .select("year", "month", TOTAL, F.inline("waits"))
        .withColumn("published_rate", rate(F.col("published"), F.col(TOTAL)))
        .select("year", "month", "wait_days", TOTAL, "published", "published_rate")
    )


def detect_load_volume_anomalies(
    deliveries: DataFrame, baseline_days: int = 28, min_days: int = 7, factor: int = 3
) -> DataFrame:
    """Flag each day as 'silent', 'spike', 'drop' or 'normal' against the median of preceding days.

    Days without deliveries count as zero and are 'silent'. Other days are 'unknown' until there
    are `min_days` of history.
    """
    day = F.col("load_day")
    count = F.col("deliveries")
    baseline = F.col("baseline")
    daily_counts = deliveries.groupBy(
        F.col("received_at").cast("date").alias("load_day")
    ).agg(F.count_distinct("arrival_id").alias("deliveries"))
    date_spine = daily_counts.agg(
        F.explode(F.sequence(F.min(day), F.max(day))).alias("load_day")
    )
    day_offset = F.col("days_ahead")
    prior_count = F.when(day_offset > 0, count)
    # Build the rolling window by exploding each count to its own day and the next `baseline_days`.
    with_baseline = (
        date_spine.join(daily_counts, "load_day", "left")
        .fillna({"deliveries": 0})
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add(day, day_offset).alias("load_day"))
        .agg(
            F.max(F.when(day_offset == 0, count)).alias("deliveries"),
            F.when(F.count(prior_count) >= min_days, F.median(prior_count)).alias(
                "baseline"
            ),
        )
    )
    flag = (
        F.when(count == 0, "silent")
        .when(baseline.isNull(), "unknown")
        .when(count > factor * baseline, "spike")
        .when(factor * count < baseline, "drop")
        .otherwise("normal")
    )
    return with_baseline.filter(count.isNotNull()).withColumn("flag", flag)
