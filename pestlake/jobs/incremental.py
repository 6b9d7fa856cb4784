"""Incrementally maintain the monthly summary and version history tables in the silver store."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.analytics.history import version_history
from pestlake.analytics.summaries import BY_MONTH
from pestlake.jobs.silver import SILVER, find_changes, stage_changes
from pestlake.operators.merge import attach_matching_row, filter_by_keys
from pestlake.operators.rollup import (
    COUNTS,
    TOTAL,
    compute_count_deltas,
    select_measures,
    to_signed_rows,
    summed_counts,
    with_month,
)
from pestlake.runtime import ScratchStorage, run_concurrently
from pestlake.schemas import ARRIVAL, KEY, RECORD
from pestlake.sources.store import Store, Table

MONTHLY = Table("monthly_trends", BY_MONTH.columns)
RESTATED = Table(
    "restated_months",
    {**BY_MONTH.key, "change": "string", "old_total": "bigint", **BY_MONTH.measures},
)

HISTORY = Table(
    "version_history",
    {
        **RECORD,
        "version_no": "int",
        ARRIVAL: "bigint",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=[KEY, "version_no"],
)

# Metadata key for the silver parts that the stored summary reflects.
_MONTHLY_SOURCE_NOTE = "monthly_trends_describe"


def merge_and_restate(
    records: DataFrame, silver: str, order: Sequence[str]
) -> DataFrame:
    """Merge `records` into silver, update the monthly summary and return the restated groups.

    Both tables are committed atomically, so a load is never double-counted or partially counted.
    The summary is fully recomputed only on the first run or after another job writes to silver.
    """
    store = Store(records.sparkSession, silver)
    if store.notes.get(_MONTHLY_SOURCE_NOTE) != store.parts(SILVER):
        store.replace(MONTHLY, BY_MONTH.of(store.read(SILVER)))

    def update_summary() -> None:
        restated = store.replace(
            RESTATED, restated_months(store.read(MONTHLY), changes)
        )
        store.replace(MONTHLY, _apply_restatements(store.read(MONTHLY), restated))

    with ScratchStorage(store.spark) as scratch:
        summary_input_columns = ["borough", "inspection_date", "result"]
        changes = find_changes(store, records, order, scratch, summary_input_columns)
        run_concurrently(
            store.spark, update_summary, lambda: stage_changes(store, changes)
        )
    store.notes[_MONTHLY_SOURCE_NOTE] = store.parts(SILVER)
    store.commit()
    return store.read(RESTATED)


def restated_months(monthly: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the new measures and `old_total` of groups whose counts are affected by `changes`."""
    group_columns = list(BY_MONTH.key)
    deltas = (
        compute_count_deltas(
            with_month(to_signed_rows(changes)).filter("borough IS NOT NULL"),
            group_columns,
        )
        .filter(reduce(or_, [F.col(name) != 0 for name in COUNTS]))
        .withColumn("moved", F.lit(True))
    )
    before = monthly.select(*group_columns, *COUNTS, F.col(TOTAL).alias("old_total"))
    after = (
        before.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            *summed_counts(),
            F.zeroifnull(F.sum("old_total")).alias("old_total"),
            F.some("moved").alias("moved"),
        )
        .filter("moved")
    )
    change_type = (
        F.when(F.col("old_total") == 0, "added")
        .when(F.col(TOTAL) == 0, "removed")
        .otherwise("changed")
    )
    return select_measures(after.withColumn("change", change_type), *RESTATED.columns)


def _apply_restatements(monthly: DataFrame, restated: DataFrame) -> DataFrame:
    join_condition = [monthly[name].eqNullSafe(restated[name]) for name in BY_MONTH.key]
    non_empty_groups = restated.filter(F.col(TOTAL) > 0).select(*monthly.columns)
    return monthly.join(restated, join_condition, "left_anti").union(non_empty_groups)


def record_history(records: DataFrame, silver: str) -> DataFrame:
    """Add new versions from `records` to the history table and return that table.

    The first call seeds the history from silver, so call this before merging the same records.
    Later calls write only the affected records. The operation is idempotent.
    """
    store = Store(records.sparkSession, silver)
    if store.has(HISTORY):
        store.append(HISTORY, _build_history_updates(store.read(HISTORY), records))
    else:
        store.replace(HISTORY, version_history(store.read(SILVER), records))
    store.commit()
    return store.read(HISTORY)


def _build_history_updates(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return the current and new versions of `records`, continuing the history's numbering."""
    current = filter_by_keys(history.filter("is_current"), records)
    versions = version_history(current, records)
    joined = attach_matching_row(
        versions, current.select(KEY, "version_no", ARRIVAL), "last"
    )
    return joined.withColumns(
        {
            "version_no": F.col("version_no")
            + F.zeroifnull(F.col("last.version_no") - 1),
            ARRIVAL: F.coalesce(ARRIVAL, F.col("last")[ARRIVAL]),
        }
    )
