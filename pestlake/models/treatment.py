"""Estimate the effect of each treatment type on the probability that a failed site fails again."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.analytics.sites import with_site_running_aggregates, filter_site_visits
from pestlake.functions.outcomes import has_outcome
from pestlake.functions.times import days
from pestlake.operators.ordered import nearest_non_null, total
from pestlake.schemas import INSPECTION_DATE

_Z_95 = 1.959964


def _find_follow_ups(inspections: DataFrame, within_days: int) -> DataFrame:
    """Return the `stratum`, `treatment` and outcome of failures reinspected within `within_days`.

    The treatment is the first one between the failure and its follow-up, or null if there was none.
    The stratum uses only covariates known at the time of the failure, to avoid post-treatment bias.
    """
    failed, passed, treated = (
        has_outcome(name) for name in ("failed", "passed", "treated")
    )
    visits = with_site_running_aggregates(
        filter_site_visits(inspections).filter(failed | passed | treated),
        last_at_ties=treated,
        failures=total(failed.cast("int"), "before"),
        passes=total(passed.cast("int"), "before"),
        next_visit=nearest_non_null(
            F.struct(F.when(treated, F.col("result")).alias("treatment")), "after"
        ),
        next_check=nearest_non_null(
            F.when(~treated, F.struct(INSPECTION_DATE, failed.alias("failed"))), "after"
        ),
    )
    inspection_date = F.col(INSPECTION_DATE)
    follow_up_date = F.col("next_check")[INSPECTION_DATE]
    failure_rate_bucket = F.round(
        5 * (F.col("failures") + 1) / (F.col("failures") + F.col("passes") + 2)
    )
    stratum = F.struct(
        "result",
        failure_rate_bucket,
        F.least("failures", F.lit(2)),
        F.quarter(inspection_date),
    )
    in_window = (follow_up_date > inspection_date) & (
        follow_up_date <= inspection_date + days(within_days)
    )
    return visits.filter(failed & in_window).select(
        stratum.alias("stratum"),
        "next_visit.treatment",
        F.col("next_check.failed").alias("failed_again"),
    )


def estimate_treatment_effect(
    inspections: DataFrame, within_days: int = 90
) -> DataFrame:
    """Estimate each treatment's effect on the follow-up failure rate. Negative means it helps.

    `naive_effect` is confounded because worse sites are treated more often. `adjusted_effect`
    compares treated failures with untreated controls in the same stratum (failure type, season and
    site history) and averages over the `compared` treated failures that have controls. Unobserved
    confounders can still bias it.
    """
    size = F.col("size")
    risk = F.col("again") / F.col("size")
    untreated = F.isnull("treatment")
    # Add a pseudocount of 0.5 to each outcome to avoid zero variance estimates in small strata.
    smoothed_risk = (F.col("again") + 0.5) / (size + 1)
    stratum_stats = (
        _find_follow_ups(inspections, within_days)
        .groupBy("stratum", "treatment")
        .agg(F.count("*").alias("size"), F.count_if("failed_again").alias("again"))
        .withColumns(
            {"risk": risk, "variance": smoothed_risk * (1 - smoothed_risk) / size}
        )
    )
    control_stats = F.max(
        F.when(untreated, F.struct("size", "again", "risk", "variance"))
    )
    weight = F.when(F.col("peers").isNotNull(), size).cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    treated_rate = F.sum("again") / F.sum(size)
    untreated_rate = F.sum("peers.again") / F.sum("peers.size")
    effect = weighted_mean(F.col("risk") - F.col("peers.risk"))
    std_error = F.sqrt(
        weighted_mean(weight * (F.col("variance") + F.col("peers.variance")))
        / F.sum(weight)
    )
    return (
        stratum_stats.withColumn(
            "peers", control_stats.over(Window.partitionBy("stratum"))
        )
        .filter(~untreated)
        .groupBy("treatment")
        .agg(
            F.sum(size).alias("treated_failures"),
            F.zeroifnull(F.sum(weight)).cast("bigint").alias("compared"),
            treated_rate.alias("repeat_rate"),
            weighted_mean(F.col("peers.risk")).alias("expected_repeat_rate"),
            (treated_rate - untreated_rate).alias("naive_effect"),
            effect.alias("adjusted_effect"),
            std_error.alias("std_error"),
            (effect - _Z_95 * std_error).alias("effect_low"),
            (effect + _Z_95 * std_error).alias("effect_high"),
        )
    )
