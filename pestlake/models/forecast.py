"""Forecast next year's failures by ZIP code and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.functions.outcomes import has_outcome
from pestlake.operators.rollup import with_month
from pestlake.runtime import ScratchStorage

_MONTHS = range(1, 13)


def forecast_zip_failures(
    inspections: DataFrame, year: int, training_years: int = 3
) -> DataFrame:
    """Return the `forecast` and `actual` failure counts for each ZIP code and month of `year`.

    A single ZIP code has too few failures to estimate seasonality, so its annual average over the
    preceding `training_years` is allocated to months using citywide seasonal weights.
    """
    failed = has_outcome("failed")
    month = F.col("month")
    is_training = F.col("year") < year
    counts = ScratchStorage(inspections.sparkSession).save(
        with_month(inspections)
        .filter(
            F.col("zip_code").isNotNull()
            & F.col("year").between(year - training_years, year)
        )
        .groupBy("zip_code", "month")
        .agg(
            F.some(is_training).alias("visited"),
            F.count_if(is_training & failed).alias("past"),
            F.count_if(~is_training & failed).alias("actual"),
        )
    )
    # Apply add-one (Laplace) smoothing so that no month gets a zero weight.
    monthly_shares = [
        (F.sum(F.when(month == month_number, F.col("past")).otherwise(0)) + 1)
        / (F.sum("past") + len(_MONTHS))
        for month_number in _MONTHS
    ]
    seasonal_weights = counts.agg(F.array(*monthly_shares)).scalar()
    return (
        counts.filter("visited")
        .groupBy("zip_code")
        .agg((F.sum("past") / training_years).alias("yearly"))
        .withColumn("month", F.explode(F.lit(list(_MONTHS))))
        .join(
            counts.select("zip_code", "month", "actual"), ["zip_code", "month"], "left"
        )
        .select(
            "zip_code",
            "month",
            F.zeroifnull("actual").alias("actual"),
            (F.col("yearly") * F.element_at(seasonal_weights, month)).alias("forecast"),
        )
    )
