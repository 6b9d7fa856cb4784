"""Streaming jobs over site visits, using inspection time as event time.

There is no watermark: records are published up to years late, and one mistyped future date would
make a watermark drop all subsequent rows. Spark's session windows and stream-stream outer joins
require one, so campaigns and matches are stored in tables instead. These are bucketed by site: each
batch reads only the buckets for its own sites and writes only its changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pestlake.analytics.sites import filter_site_visits, with_next_treatment
from pestlake.functions.measures import PERCENT
from pestlake.functions.outcomes import has_outcome
from pestlake.functions.times import days, period_number
from pestlake.operators.rollup import SCORE, TOTAL, outcome_counts, select_measures
from pestlake.runtime import ScratchStorage
from pestlake.schemas import KEY, RECORD, SITE, INSPECTION_DATE, ddl
from pestlake.sources.store import Store, Table
from pestlake.streaming.sinks import stream_to_store, upsert_stream_aggregates

_SITE_COLUMNS = {name: RECORD[name] for name in SITE}
_VISIT_COLUMNS = {name: RECORD[name] for name in (INSPECTION_DATE, KEY, "result")}

SLIDING_SCORES = Table(
    "sliding_scores",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "zip_code": "string",
        "borough": "string",
        TOTAL: "bigint",
        "failed": "bigint",
        "treated": "bigint",
        SCORE: PERCENT,
    },
    key=["window_start", "zip_code", "borough"],
)
CAMPAIGNS = Table(
    "campaigns",
    {
        **_SITE_COLUMNS,
        "first_visit": "timestamp_ntz",
        "last_visit": "timestamp_ntz",
        "visits": "bigint",
        "failed": "bigint",
        "treated": "bigint",
    },
    key=SITE,
    bucket_by=SITE,
)
FAILURES_AND_TREATMENTS = Table(
    "failures_and_treatments",
    {
        **_SITE_COLUMNS,
        "period": "bigint",
        **_VISIT_COLUMNS,
        "match": f"struct<{ddl(_VISIT_COLUMNS)}>",
    },
    key=[*SITE, "period", KEY],
    bucket_by=[*SITE, "period"],
)


def stream_sliding_zip_scores(
    inspections: DataFrame, state: str, weeks: int = 4
) -> DataFrame:
    """Maintain ZIP code scores over sliding windows of `weeks` weeks, starting every Monday."""
    # Windows are aligned to 1970-01-01, a Thursday.
    window = F.window(
        INSPECTION_DATE, f"{7 * weeks} days", "7 days", startTime="4 days"
    )
    counts_df = (
        inspections.filter("zip_code IS NOT NULL AND borough IS NOT NULL")
        .groupBy(window, "zip_code", "borough")
        .agg(*outcome_counts())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return upsert_stream_aggregates(
        select_measures(counts_df, *SLIDING_SCORES.columns), state, SLIDING_SCORES
    )


def stream_site_campaigns(
    inspections: DataFrame, state: str, quiet_days: int = 45
) -> DataFrame:
    """Sessionize each site's visits into campaigns, with a maximum gap of `quiet_days`.

    A late visit can extend a campaign or merge two. Visits in the same `quiet_days` period always
    share a campaign and are pre-aggregated before the shuffle, so even the busiest site has at most
    two rows per period when its campaigns are merged.
    """

    def update_campaigns(batch_df: DataFrame, store: Store) -> None:
        visits_df = filter_site_visits(batch_df)
        spans_df = (
            visits_df.groupBy(*SITE, period_number(F.col(INSPECTION_DATE), quiet_days))
            .agg(
                F.min(INSPECTION_DATE).alias("first_visit"),
                F.max(INSPECTION_DATE).alias("last_visit"),
                F.count("*").alias("visits"),
                *outcome_counts(),
            )
            .select(*CAMPAIGNS.columns)
        )
        existing_df = store.matching(CAMPAIGNS, visits_df)
        store.append(
            CAMPAIGNS, _merge_spans(spans_df.unionByName(existing_df), quiet_days)
        )

    input_df = inspections.select(*SITE, INSPECTION_DATE, "result")
    return stream_to_store(input_df, state, update_campaigns).read(CAMPAIGNS)


def _merge_spans(spans_df: DataFrame, quiet_days: int) -> DataFrame:
    site_window = Window.partitionBy(*SITE).orderBy("first_visit")
    previous_end = F.max("last_visit").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_lull", F.col("first_visit") > previous_end + days(quiet_days)
        )
        .withColumn("campaign", F.count_if("after_lull").over(site_window))
        .groupBy(*SITE, "campaign")
        .agg(
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
            *[F.sum(name).alias(name) for name in ("visits", "failed", "treated")],
        )
    )


def stream_failure_to_treatment(
    inspections: DataFrame, state: str, within_days: int = 30
) -> DataFrame:
    """Match each failure to the first treatment at the same site within `within_days`, if any.

    The two may arrive in either order. Each batch reads only stored visits for its own sites in the
    same or adjacent periods, and writes its new visits and any updated matches.
    """
    period = period_number(F.col(INSPECTION_DATE), within_days)

    def update_matches(batch_df: DataFrame, store: Store) -> None:
        keys_df = batch_df.select(
            *SITE, F.explode(F.sequence(period - 1, period + 1)).alias("period")
        )
        existing_df = store.matching(FAILURES_AND_TREATMENTS, keys_df)
        with ScratchStorage(store.spark) as scratch:
            incoming_df = batch_df.withColumns(
                {"period": period, "is_new": F.lit(True)}
            )
            visits_df = scratch.save(
                existing_df.unionByName(incoming_df, allowMissingColumns=True)
            )
            earliest_match = F.least("match", "next_treatment")
            failures_df = (
                with_next_treatment(visits_df, within_days)
                .filter(F.col("is_new") | ~earliest_match.eqNullSafe(F.col("match")))
                .withColumn("match", earliest_match)
            )
            treatments_df = visits_df.filter(F.col("is_new") & has_outcome("treated"))
            store.append(
                FAILURES_AND_TREATMENTS,
                treatments_df.unionByName(failures_df.select(*visits_df.columns)),
            )

    input_df = (
        filter_site_visits(inspections)
        .filter(has_outcome("failed", "treated"))
        .select(*SITE, *_VISIT_COLUMNS)
    )
    visits_df = stream_to_store(input_df, state, update_matches).read(
        FAILURES_AND_TREATMENTS
    )
    return visits_df.filter(has_outcome("failed")).select(
        F.col(KEY).alias("failure_id"),
        F.col(INSPECTION_DATE).alias("failed_at"),
        F.col("match")[KEY].alias("treatment_id"),
        F.col("match")[INSPECTION_DATE].alias("treated_at"),
        F.col("match.result").alias("treatment"),
    )
