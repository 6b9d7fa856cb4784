"""Aggregate outcome counts per group and derive rates and scores from them.

Counts are additive, so a coarse summary can be rolled up from a finer one and a stored summary can
be updated incrementally with deltas. Spark prunes any counts that a report does not select.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pestlake.functions.measures import rate, weighted_score
from pestlake.functions.outcomes import BUCKETS, has_outcome

TOTAL = "total_inspections"
COUNTS = (TOTAL, *BUCKETS)
LAST_DATE = "last_inspection_date"
SCORE = "infestation_score"
RATES = {
    "pass_rate": "passed",
    "fail_rate": "failed",
    "treated_rate": "treated",
    "monitoring_rate": "monitoring",
}


def with_month(inspections: DataFrame) -> DataFrame:
    """Add `year` and `month` columns derived from `inspection_date`."""
    inspection_date = F.col("inspection_date")
    return inspections.withColumns(
        {"year": F.year(inspection_date), "month": F.month(inspection_date)}
    )


@cache
def outcome_counts() -> tuple[Column, ...]:
    """Return total and per-bucket count aggregates. Other results count only toward the total."""
    bucket_counts = [
        F.count_if(has_outcome(bucket)).alias(bucket) for bucket in BUCKETS
    ]
    return F.count("*").alias(TOTAL), *bucket_counts


@cache
def summed_counts() -> tuple[Column, ...]:
    """Return aggregates that sum the columns produced by `outcome_counts`."""
    return tuple(F.sum(name).alias(name) for name in COUNTS)


def max_inspection_date(column: str = LAST_DATE) -> Column:
    """Return the aggregate for the latest inspection date. Implausible dates are not excluded."""
    return F.max(column).alias(LAST_DATE)


def count_outcomes(
    inspections: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Compute outcome counts and the latest inspection date per group in a single pass."""
    return inspections.groupBy(*group_cols).agg(
        *outcome_counts(), max_inspection_date("inspection_date")
    )


def roll_up(grouped_counts: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Re-aggregate grouped `count_outcomes` rows, along with any `extra_aggs`."""
    return grouped_counts.agg(*summed_counts(), max_inspection_date(), *extra_aggs)


def to_signed_rows(changes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each change into a `before` row with `sign` -1 and an `after` row with `sign` 1.

    Only fields common to both structs are kept. A null `before` produces no row.
    """
    before_fields, after_fields = (
        changes.schema[side].dataType.names for side in ("before", "after")
    )
    common_fields = [name for name in before_fields if name in after_fields]

    def build_signed_struct(side: str, sign: int) -> Column:
        values = [F.col(side)[name].alias(name) for name in common_fields]
        return F.when(
            F.col(side).isNotNull(), F.struct(F.lit(sign).alias("sign"), *values)
        )

    exploded = F.inline(
        F.array(build_signed_struct("before", -1), build_signed_struct("after", 1))
    )
    return changes.select(*passthrough_cols, exploded).filter(F.col("sign").isNotNull())


def compute_count_deltas(
    signed_rows: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the net change in each outcome count per group from `to_signed_rows` output."""
    sign = F.col("sign")
    bucket_deltas = [
        F.sum(F.when(has_outcome(name), sign).otherwise(0)).alias(name)
        for name in BUCKETS
    ]
    return signed_rows.groupBy(*group_cols).agg(
        F.sum(sign).alias(TOTAL), *bucket_deltas
    )


@cache
def _measure(name: str) -> Column:
    if name in RATES:
        return rate(F.col(RATES[name]), F.col(TOTAL)).alias(name)
    return weighted_score(F.col(TOTAL)).alias(name) if name == SCORE else F.col(name)


def select_measures(counts: DataFrame, *names: str) -> DataFrame:
    """Select columns by name, deriving any requested rates or score from the counts."""
    return counts.select(*map(_measure, names))
