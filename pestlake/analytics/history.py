"""Upsert outcomes, version history, change feed and point-in-time summaries for silver.

`silver` is the table before the merge. `deliveries` are validated records ordered by `arrival_id`;
rows with the same `arrival_id` are duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.operators.merge import filter_by_keys, compute_pending_changes
from pestlake.operators.ordered import (
    SlicedWindow,
    largest,
    nearest_non_null,
    running_min,
    total,
)
from pestlake.operators.rollup import (
    COUNTS,
    TOTAL,
    count_outcomes,
    compute_count_deltas,
    select_measures,
    to_signed_rows,
    summed_counts,
)
from pestlake.schemas import ARRIVAL, KEY, RECORD, VERSION


def _replay_upserts(
    silver: DataFrame, deliveries: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, SlicedWindow]:
    """Replay each delivered key's silver row and deliveries in order, adding the upsert `outcome`.

    The silver row has a null arrival id, so it sorts first. The current version is the running
    maximum, unless the key's first row has a null version, in which case it always stays null.
    """
    key_window = SlicedWindow.fit(deliveries, [KEY], [ARRIVAL])
    deduplicated = deliveries.select(*fields, ARRIVAL).distinct()
    matched = filter_by_keys(silver.select(*fields), deliveries)
    version = F.col(VERSION)
    current_version = F.col("previous_updated_at")
    windowed = key_window.add(
        key_window.stored(deduplicated.unionByName(matched, allowMissingColumns=True)),
        first=running_min(F.struct(ARRIVAL, VERSION), "before"),
        highest=largest(version, "before"),
    )
    outcome = (
        F.when(F.isnull("first"), "inserted")
        .when(current_version.isNull(), "frozen")
        .when(version.isNull(), "unversioned")
        .when(version > current_version, "replaced")
        .when(version == current_version, "same_version")
        .otherwise("older")
    )
    previous_version = F.when(F.col("first")[VERSION].isNotNull(), F.col("highest"))
    replayed = windowed.withColumn("previous_updated_at", previous_version).withColumn(
        "outcome", outcome
    )
    return replayed, key_window


def classify_upsert_outcomes(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's upsert outcome and the version it was compared against.

    Only 'inserted' and 'replaced' change silver. 'same_version' and 'older' are harmless no-ops;
    'frozen' and 'unversioned' are updates blocked by a missing version.
    """
    replayed, _ = _replay_upserts(silver, deliveries, [KEY, VERSION])
    delivered = replayed.filter(F.col(ARRIVAL).isNotNull())
    return delivered.select(ARRIVAL, KEY, VERSION, "previous_updated_at", "outcome")


def version_history(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return every version of each record (SCD Type 2), valid from `updated_at` to `valid_to`."""
    replayed, key_window = _replay_upserts(silver, deliveries, list(RECORD))
    applied = replayed.filter(F.col("outcome").isin("inserted", "replaced"))
    versions = key_window.add(
        key_window.stored(applied.select(*RECORD, ARRIVAL)),
        earlier_versions=total(F.lit(1), "before"),
        valid_to=nearest_non_null(F.col(VERSION), "after"),
    )
    unmatched = silver.select(*RECORD).join(
        deliveries.select(KEY).distinct(), KEY, "left_anti"
    )
    return versions.unionByName(unmatched, allowMissingColumns=True).select(
        *RECORD,
        (F.zeroifnull("earlier_versions") + 1).cast("int").alias("version_no"),
        ARRIVAL,
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def silver_change_feed(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the merge's net inserts and updates, listing the fields each update changes."""
    matched = filter_by_keys(silver.select(*RECORD), deliveries)
    changes = compute_pending_changes(
        matched, deliveries.select(*RECORD, ARRIVAL), [ARRIVAL]
    )
    before, after = F.col("before"), F.col("after")
    data_fields = sorted(set(RECORD) - {KEY, VERSION})
    changed_fields = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in data_fields
    ]
    return changes.select(
        KEY,
        F.when(before.isNull(), "insert").otherwise("update").alias("change"),
        F.when(before.isNotNull(), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        before["result"].alias("old_result"),
        after["result"].alias("new_result"),
        before[VERSION].alias("old_updated_at"),
        after[VERSION].alias("new_updated_at"),
    )


def borough_summary_as_of(
    silver: DataFrame, deliveries: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return point-in-time borough counts, based on the data received before each cutoff.

    Silver is aggregated once. Only the deliveries are merged per cutoff, producing signed deltas.
    """
    fields = [KEY, VERSION, "borough", "result"]
    group_columns = ["as_of", "borough"]
    as_of = F.explode(F.lit(sorted(set(cutoffs))))
    received = deliveries.withColumn("as_of", as_of).filter(
        F.col("received_at").cast("date") < F.col("as_of")
    )
    changes = compute_pending_changes(
        filter_by_keys(silver.select(*fields), deliveries),
        received.select(*fields, ARRIVAL, "as_of"),
        [ARRIVAL],
        within=["as_of"],
    )
    counts = (
        count_outcomes(silver, ["borough"])
        .select(as_of.alias("as_of"), "borough", *COUNTS)
        .unionByName(
            compute_count_deltas(to_signed_rows(changes, "as_of"), group_columns)
        )
        .groupBy(*group_columns)
        .agg(*summed_counts())
        .filter(F.col("borough").isNotNull() & (F.col(TOTAL) > 0))
    )
    return select_measures(counts, *group_columns, *COUNTS, "fail_rate")
