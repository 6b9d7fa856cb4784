"""Streaming jobs over deliveries. Arrival order is defined by `arrival_id`, not by micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.analytics.summaries import BY_ZIP
from pestlake.operators.merge import (
    select_merge_candidates,
    attach_matching_row,
    resolve_replacement,
)
from pestlake.operators.rollup import TOTAL, compute_count_deltas, to_signed_rows
from pestlake.runtime import ScratchStorage
from pestlake.schemas import ARRIVAL, KEY, RECORD, VERSION, ddl
from pestlake.sources.store import Store, Table
from pestlake.streaming.sinks import stream_to_store, upsert_stream_aggregates

_COUNTED_COLUMNS = {
    name: RECORD[name] for name in (VERSION, "zip_code", "borough", "result")
}

LATEST_VERSIONS = Table("latest_versions", {ARRIVAL: "bigint", **RECORD}, key=[KEY])
DISTINCT_RECORDS = Table("distinct_records", RECORD)
ZIP_HOTSPOTS = Table("zip_hotspots", BY_ZIP.columns)
# Each record's `stored` row and the values counted `before` and `after` its most recent batch.
RECOUNTS = Table(
    "recounts",
    {
        KEY: "string",
        **dict.fromkeys(
            ("stored", "before", "after"), f"struct<{ddl(_COUNTED_COLUMNS)}>"
        ),
    },
    key=[KEY],
    bucket_by=[KEY],
)


def stream_latest_versions(deliveries: DataFrame, state: str) -> DataFrame:
    """Maintain the latest version of each record. State holds at most two deliveries per record."""
    latest_df = select_merge_candidates(
        deliveries.select(ARRIVAL, *RECORD), [ARRIVAL]
    ).select(KEY, "if_new.*")
    return upsert_stream_aggregates(latest_df, state, LATEST_VERSIONS)


def stream_drop_redeliveries(deliveries: DataFrame, state: str) -> DataFrame:
    """Append each distinct record to a table once, no matter how late its duplicates arrive.

    `dropDuplicates` would send all duplicates of a record to one task. An aggregation combines them
    before the shuffle; a record is new if its only batch timestamp is the current one.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated_df = (
        deliveries.withColumn("batch_time", F.current_timestamp())
        .groupBy(*RECORD)
        .agg(is_new.alias("is_new"))
    )

    def append_new_records(batch_df: DataFrame, store: Store) -> None:
        store.append(DISTINCT_RECORDS, batch_df.filter("is_new"))

    return stream_to_store(deduplicated_df, state, append_new_records, "update").read(
        DISTINCT_RECORDS
    )


def stream_zip_hotspots(
    deliveries: DataFrame, silver: DataFrame, state: str
) -> DataFrame:
    """Incrementally maintain the ZIP hotspot table over `silver` merged with the deliveries.

    `silver` is read only on the first run. After that, each batch retracts its records' previous
    contributions and adds the new ones, reading only the buckets that contain those records.
    """
    group_cols = list(BY_ZIP.key)
    count_cols = [TOTAL, "failed", "treated"]
    initial_store = Store(silver.sparkSession, state)
    if not initial_store.has(ZIP_HOTSPOTS):
        initial_cols = {
            "stored": F.struct(*_COUNTED_COLUMNS),
            "before": F.lit(None),
            "after": F.lit(None),
        }
        initial_store.replace(RECOUNTS, silver.withColumns(initial_cols))
        initial_store.replace(ZIP_HOTSPOTS, BY_ZIP.of(silver))
        initial_store.commit()

    def update_counts(batch_df: DataFrame, store: Store) -> None:
        with ScratchStorage(store.spark) as scratch:
            updates_df = scratch.save(batch_df)
            stored = F.col("known.stored")
            joined_df = attach_matching_row(
                updates_df, store.matching(RECOUNTS, updates_df), "known"
            )
            before = F.coalesce("known.after", stored).alias("before")
            after = F.coalesce(
                resolve_replacement(stored).dropFields(ARRIVAL), stored
            ).alias("after")
            changes_df = store.append(
                RECOUNTS, joined_df.select(KEY, stored, before, after)
            )
        totals_df = (
            compute_count_deltas(to_signed_rows(changes_df), group_cols)
            .select(*group_cols, *count_cols)
            .union(store.read(ZIP_HOTSPOTS).select(*group_cols, *count_cols))
            .groupBy(*group_cols)
            .agg(*[F.sum(name).alias(name) for name in count_cols])
        )
        store.replace(
            ZIP_HOTSPOTS, BY_ZIP.from_counts(totals_df.filter(F.col(TOTAL) > 0))
        )

    candidates_df = select_merge_candidates(
        deliveries.select(KEY, *_COUNTED_COLUMNS, ARRIVAL), [ARRIVAL]
    )
    return stream_to_store(candidates_df, state, update_counts, "update").read(
        ZIP_HOTSPOTS
    )
