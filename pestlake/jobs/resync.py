"""Reconcile silver against a full snapshot of the source.

Cursors miss late-arriving records, updates to old records and deletes, and a regular merge never
replaces a row with a null version. This job handles all four cases without advancing any cursor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.jobs.silver import SILVER, find_changes, stage_changes
from pestlake.operators.cursors import paginate
from pestlake.operators.validation import is_accepted, is_rejected, validate_records
from pestlake.runtime import ScratchStorage, run_concurrently
from pestlake.schemas import KEY, RECORD
from pestlake.sources.bronze import to_source_fields, to_source_json
from pestlake.sources.files import list_files
from pestlake.sources.json_batches import SUFFIX, is_batch_file
from pestlake.sources.quarantine import write_quarantine
from pestlake.sources.store import Store, Table

# The last stored values of every row that a resync has removed.
REMOVED = Table("removed_inspections", SILVER.columns)
# The action applied to each row changed by the latest resync.
ACTIONS = Table("resync_actions", {KEY: "string", "action": "string"})

_REJECTS_FOLDER = "resync"


def resync_silver(source: DataFrame, silver: str, error_folder: str) -> DataFrame:
    """Reconcile silver with `source` in one commit and return the `action` per changed record.

    Accepted records are upserted ('inserted' or 'replaced') as in a regular load, except that any
    version replaces a null one. Rejected records leave their rows unchanged. A row is 'removed' if
    its key is missing from the source and the source still has records at least as old, so an empty
    source removes nothing.
    """
    store = Store(source.sparkSession, silver)
    with ScratchStorage(store.spark) as scratch:
        validated = scratch.save(_validate_source(source))
        accepted = validated.filter(is_accepted()).drop("pos")
        in_retention_window = (
            F.col("created_at") >= validated.agg(F.min("served_at")).scalar()
        )
        deleted = (
            store.read(SILVER)
            .filter(in_retention_window)
            .join(validated, KEY, "left_anti")
        )
        changes, removed, _ = run_concurrently(
            store.spark,
            lambda: find_changes(store, accepted, ["served_id"], scratch, thaw=True),
            lambda: store.append(REMOVED, deleted),
            lambda: _quarantine_rejects(validated.filter(is_rejected()), error_folder),
        )
        if not removed.isEmpty():
            store.replace(SILVER, store.read(SILVER).join(removed, KEY, "left_anti"))
        stage_changes(store, changes)
        upsert_actions = changes.select(
            KEY, F.when(F.isnull("before"), "inserted").otherwise("replaced")
        )
        actions = upsert_actions.union(removed.select(KEY, F.lit("removed"))).toDF(
            *ACTIONS.columns
        )
        actions = store.replace(ACTIONS, actions)
    store.commit()
    return actions


def _validate_source(source: DataFrame) -> DataFrame:
    records = source.select(
        "feed",
        F.col(KEY).alias("served_id"),
        F.col("created_at").alias("served_at"),
        F.struct(*source.drop("feed").columns).alias("served"),
        F.lit(0).alias("pos"),
        to_source_fields(list(RECORD)).alias("fields"),
    )
    return validate_records(records).withColumn(
        "served", F.when(is_rejected(), F.col("served"))
    )


def _quarantine_rejects(rejects: DataFrame, error_folder: str) -> None:
    """Quarantine rejects in pages per feed, replacing all rejects from the previous resync."""
    source_columns = rejects.select("served.*").columns
    paged = paginate(rejects.select("feed", "error_type", "error", "served.*"))
    page_path = F.format_string(
        f"{_REJECTS_FOLDER}/feed=%s/%012d{SUFFIX}", F.url_encode("feed"), "page"
    )
    pages = paged.withColumns(
        {"source_file": page_path, "raw": to_source_json(source_columns)}
    )
    previous_files = list_files(
        rejects.sparkSession, error_folder, [_REJECTS_FOLDER], recursive=True
    )
    previous_files = previous_files.select(F.col("path").alias("source_file")).filter(
        is_batch_file()
    )
    write_quarantine(
        pages.unionByName(previous_files, allowMissingColumns=True), error_folder
    )
