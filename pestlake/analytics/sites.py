"""Site history reports: unresolved failures, failure durations and outcome transitions.

A site's visits are ordered by date, then id. All reports use a `SlicedWindow` to handle skew,
because a large property or a default location can account for a large share of all visits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.functions.geo import is_located
from pestlake.functions.measures import rate
from pestlake.functions.outcomes import has_outcome, outcome
from pestlake.functions.times import days, seconds_between
from pestlake.operators.ordered import (
    RunningAggregate,
    SlicedWindow,
    nearest_non_null,
    total,
)
from pestlake.schemas import KEY, SITE, INSPECTION_DATE


def filter_site_visits(inspections: DataFrame) -> DataFrame:
    """Return the inspections that have both a site and a date."""
    return inspections.filter(is_located() & F.col(INSPECTION_DATE).isNotNull())


def with_site_running_aggregates(
    visits: DataFrame,
    *,
    last_at_ties: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each site's visits in chronological order.

    Among visits with the same timestamp, those where `last_at_ties` is true sort last.
    """
    if last_at_ties is None:
        return SlicedWindow.fit(visits, SITE, [INSPECTION_DATE, KEY]).add(
            visits, **aggregates
        )
    flagged = visits.withColumn("_tie", last_at_ties)
    return (
        SlicedWindow.fit(flagged, SITE, [INSPECTION_DATE, "_tie", KEY])
        .add(flagged, **aggregates)
        .drop("_tie")
    )


def unresolved_sites(inspections: DataFrame) -> DataFrame:
    """Return sites that have failed and not passed since, with a summary of later activity."""
    visits = with_site_running_aggregates(
        filter_site_visits(inspections),
        later_passes=total(has_outcome("passed").cast("int"), "after"),
        later_treatments=total(has_outcome("treated").cast("int"), "after"),
    )
    is_unresolved = has_outcome("failed") & (F.col("later_passes") == 0)
    latest_visit = F.max(F.struct(INSPECTION_DATE, KEY, "result", "zip_code"))
    return (
        visits.groupBy(*SITE)
        .agg(
            latest_visit["zip_code"].alias("zip_code"),
            F.count("*").alias("visits"),
            F.count_if(has_outcome("failed")).alias("failures"),
            F.count_if(is_unresolved).alias("open_failures"),
            F.min(F.when(is_unresolved, F.col(INSPECTION_DATE))).alias("open_since"),
            F.max(F.when(is_unresolved, F.col("later_treatments"))).alias(
                "treatments_since"
            ),
            latest_visit[INSPECTION_DATE].alias("last_inspection_date"),
            latest_visit["result"].alias("last_result"),
        )
        .filter("open_failures > 0")
    )


def find_failure_episodes(inspections: DataFrame) -> DataFrame:
    """Sessionize visits into episodes that run from a failure to the site's next pass, if any."""
    failed = has_outcome("failed")
    passed = has_outcome("passed")
    visits = with_site_running_aggregates(
        filter_site_visits(inspections),
        last_check_failed=nearest_non_null(F.when(passed | failed, failed), "before"),
        earlier_passes=total(passed.cast("int"), "before"),
    )
    first_visit = F.min(F.struct(INSPECTION_DATE, KEY))
    closed_at = F.max(F.when(passed, F.col(INSPECTION_DATE)))
    # Only a pass ends an episode, so the count of earlier passes identifies it within a site.
    episodes = (
        visits.filter(failed | F.col("last_check_failed"))
        .groupBy(*SITE, "earlier_passes")
        .agg(
            first_visit[KEY].alias("opened_id"),
            first_visit[INSPECTION_DATE].alias("opened_at"),
            closed_at.alias("closed_at"),
            F.datediff(
                closed_at.cast("date"), first_visit[INSPECTION_DATE].cast("date")
            ).alias("days_open"),
            F.count("*").alias("visits"),
            F.count_if(failed).alias("failures"),
            F.count_if(has_outcome("treated")).alias("treatments"),
        )
    )
    return episodes.select(
        "opened_id",
        *SITE,
        "opened_at",
        "closed_at",
        "days_open",
        "visits",
        "failures",
        "treatments",
    )


def compute_outcome_transitions(inspections: DataFrame) -> DataFrame:
    """Return the frequency and mean gap of outcome transitions between consecutive site visits.

    Each transition is attributed to the borough of the earlier visit.
    """
    visits = filter_site_visits(inspections).withColumn("bucket", outcome())
    visit_pairs = with_site_running_aggregates(
        visits,
        earlier=nearest_non_null(
            F.struct("borough", "bucket", INSPECTION_DATE), "before"
        ),
    )
    gap_seconds = seconds_between(
        F.col("earlier")[INSPECTION_DATE], F.col(INSPECTION_DATE)
    )
    group_columns = ("borough", "from_bucket", "to_bucket")
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("borough", "from_bucket")
    )
    return (
        visit_pairs.filter("earlier IS NOT NULL")
        .select("earlier.borough", "earlier.bucket", "bucket", gap_seconds)
        .toDF(*group_columns, "gap")
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("transitions"),
            F.sum("gap").cast("double").alias("seconds"),
        )
        .withColumn("leaving", outgoing_total)
        .select(
            *group_columns,
            "transitions",
            rate(F.col("transitions"), F.col("leaving")).alias("share"),
            (F.col("seconds") / 86_400 / F.col("transitions")).alias("mean_gap_days"),
        )
    )


def summarize_treatment_outcomes(
    inspections: DataFrame, within_days: int = 90
) -> DataFrame:
    """Return the pass rate of the next inspection after treatment, by borough and treatment."""
    treated = has_outcome("treated")
    check_result = F.when(
        ~treated, F.struct(INSPECTION_DATE, has_outcome("passed").alias("passed"))
    )
    visits = with_site_running_aggregates(
        filter_site_visits(inspections).filter(
            has_outcome("treated", "passed", "failed")
        ),
        last_at_ties=treated,
        check=nearest_non_null(check_result, "after"),
    )
    in_window = F.col("check")[INSPECTION_DATE] <= F.col(INSPECTION_DATE) + days(
        within_days
    )
    checked_count = F.count_if(in_window)
    passed_count = F.count_if(in_window & F.col("check.passed"))
    return (
        visits.filter(treated)
        .groupBy("borough", F.col("result").alias("treatment"))
        .agg(
            F.count("*").alias("treatments"),
            checked_count.alias("checked"),
            passed_count.alias("passed"),
            rate(passed_count, checked_count).alias("pass_rate"),
        )
    )


def with_next_treatment(visits: DataFrame, within_days: int) -> DataFrame:
    """Return each failed visit with the site's earliest treatment at or after its timestamp.

    `next_treatment` holds the treatment's date, id and result, or null if there is none within
    `within_days`.
    """
    treated = has_outcome("treated")
    matched = with_site_running_aggregates(
        visits.filter(has_outcome("failed", "treated")),
        last_at_ties=treated,
        next_treatment=nearest_non_null(
            F.when(treated, F.struct(INSPECTION_DATE, KEY, "result")), "after"
        ),
    )
    next_treatment = F.col("next_treatment")
    in_window = next_treatment[INSPECTION_DATE] <= F.col(INSPECTION_DATE) + days(
        within_days
    )
    return matched.filter(~treated).withColumn(
        "next_treatment", F.when(in_window, next_treatment)
    )
