"""Percentages and scores, exact to two decimal places."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT = "decimal(5,2)"

# Per-visit weight of each outcome bucket in the infestation score.
INFESTATION_WEIGHTS = {"treated": 1, "failed": 2}


def rate(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half up; null if `denominator` is 0.

    Rounding uses integer arithmetic. In floating point 23 of 160 would give 14.37, not 14.38.
    """
    basis_points = F.call_function(
        "div", 20_000 * numerator + denominator, F.nullifzero(2 * denominator)
    )
    return (basis_points.cast("decimal(7,0)") / 100).cast(PERCENT)


def weighted_count(weights: Mapping[str, int] = INFESTATION_WEIGHTS) -> Column:
    """Return the weighted sum of the count columns named in `weights`."""
    first_term, *other_terms = [
        F.col(name) * weight for name, weight in weights.items()
    ]
    return sum(other_terms, first_term)


def weighted_score(
    total: Column, weights: Mapping[str, int] = INFESTATION_WEIGHTS
) -> Column:
    """Return the weighted count per 100 of `total`, rounded once. The default range is 0 to 200."""
    return rate(weighted_count(weights), total)
