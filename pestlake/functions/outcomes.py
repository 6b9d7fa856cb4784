"""Classify inspection results into outcome buckets."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact `result` values in each bucket. The truncated spellings come from the source data.
BUCKETS = {
    "passed": ("Passed",),
    "failed": ("Failed for Rat Act", "Failed for Other R"),
    "treated": ("Bait applied", "Stoppage done", "Cleanup done"),
    "monitoring": ("Monitoring visit", "Rat Activity"),
}

RESULTS = tuple(result for results in BUCKETS.values() for result in results)


@cache
def has_outcome(*buckets: str) -> Column:
    """Return whether `result` is in any of the given buckets; null for a null result."""
    return F.col("result").isin(
        [result for bucket in buckets for result in BUCKETS[bucket]]
    )


def outcome() -> Column:
    """Map `result` to its bucket name, defaulting to 'other'."""
    return F.coalesce(
        *[F.when(has_outcome(bucket), bucket) for bucket in BUCKETS], F.lit("other")
    )
