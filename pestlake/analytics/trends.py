"""Monthly trends in inspection outcomes.

Every report first aggregates visits to monthly counts. Window functions run over those counts,
so window size depends on the number of months and locations, not on the number of visits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.functions.measures import PERCENT, weighted_count
from pestlake.operators.rollup import (
    SCORE,
    TOTAL,
    count_outcomes,
    select_measures,
    with_month,
)

_LOCATION_COLUMNS = ("zip_code", "borough")
_SCORE_COUNT_COLUMNS = (TOTAL, "failed", "treated")


def _count_by_month(
    inspections: DataFrame, location_columns: Sequence[str]
) -> DataFrame:
    """Count outcomes per non-null location and month. `month_no` is continuous across years."""
    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in (*location_columns, "inspection_date")
    )
    counts = count_outcomes(
        with_month(inspections.filter(not_null)), [*location_columns, "year", "month"]
    )
    return counts.withColumn("month_no", F.col("year") * 12 + F.col("month"))


def compute_monthly_trend_changes(inspections: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes in visits and failure rate per borough.

    A missing month counts as 0 visits with a null rate; there is no fallback to an older month.
    """
    base_columns = ("borough", "year", "month", TOTAL, "fail_rate")
    monthly = select_measures(
        _count_by_month(inspections, ["borough"]), *base_columns, "month_no"
    )
    borough_window = Window.partitionBy("borough").orderBy("month_no")

    def lag_months(name: str, months_back: int) -> Column:
        return F.max(name).over(borough_window.rangeBetween(-months_back, -months_back))

    return monthly.select(
        *base_columns,
        (F.col(TOTAL) - F.zeroifnull(lag_months(TOTAL, 1))).alias("month_total_change"),
        (F.col(TOTAL) - F.zeroifnull(lag_months(TOTAL, 12))).alias("year_total_change"),
        (F.col("fail_rate") - lag_months("fail_rate", 1))
        .cast(PERCENT)
        .alias("month_rate_change"),
        (F.col("fail_rate") - lag_months("fail_rate", 12))
        .cast(PERCENT)
        .alias("year_rate_change"),
    )


def compute_rolling_zip_scores(inspections: DataFrame, months: int = 12) -> DataFrame:
    """Compute each ZIP code's score over the trailing `months`, for every month with visits."""
    rolling_window = (
        Window.partitionBy(*_LOCATION_COLUMNS)
        .orderBy("month_no")
        .rangeBetween(1 - months, 0)
    )
    rolling_counts = _count_by_month(inspections, _LOCATION_COLUMNS).select(
        *_LOCATION_COLUMNS,
        "year",
        "month",
        F.count("*").over(rolling_window).cast("int").alias("active_months"),
        *[
            F.sum(name).over(rolling_window).alias(name)
            for name in _SCORE_COUNT_COLUMNS
        ],
    )
    return select_measures(rolling_counts, *rolling_counts.columns, SCORE)


def find_persistent_hotspots(inspections: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` months where a ZIP code exceeds the citywide score."""
    city_window = Window.partitionBy("month_no")
    # Scores are compared as fractions by cross-multiplying, in a type that cannot overflow.
    weight = weighted_count().cast("decimal(19,0)")
    visits = F.col(TOTAL).cast("decimal(19,0)")
    exceeds_city_score = (
        weight * F.sum(visits).over(city_window)
        > F.sum(weight).over(city_window) * visits
    )
    # Gaps and islands: `month_no` minus the row number is constant across consecutive months.
    streak_id = F.col("month_no") - F.row_number().over(
        Window.partitionBy(*_LOCATION_COLUMNS).orderBy("month_no")
    )
    month_start = F.make_date("year", "month", F.lit(1))
    return (
        _count_by_month(inspections, _LOCATION_COLUMNS)
        .withColumn("hot", exceeds_city_score)
        .filter("hot")
        .withColumn("run", streak_id)
        .groupBy(*_LOCATION_COLUMNS, "run")
        .agg(
            F.min(month_start).alias("first_month"),
            F.max(month_start).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            *[F.sum(name).alias(name) for name in _SCORE_COUNT_COLUMNS],
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )
