"""Bronze to silver: validate landed files, quarantine the rejects and merge the rest by key.

A load writes only changed rows. Files are marked as processed last and merges are idempotent, so a
load that fails at any point can safely be rerun.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.functions.measures import PERCENT
from pestlake.operators.checks import check_constraints
from pestlake.operators.merge import build_upsert_rows, compute_pending_changes
from pestlake.operators.ordered import SlicedWindow, total
from pestlake.operators.validation import (
    is_accepted,
    is_rejected,
    validate_records,
    validation_counts,
)
from pestlake.runtime import (
    ScratchStorage,
    run_concurrently,
    default_settings,
    parallelism,
)
from pestlake.schemas import INSPECTIONS, KEY, RECORD, VERSION
from pestlake.sources.bronze import PartitionedFeedSource, LandingFolder
from pestlake.sources.files import FINGERPRINT_COLUMNS, move_files, read_files
from pestlake.sources.json_batches import is_first_row_of_file, read_elements
from pestlake.sources.quarantine import write_quarantine
from pestlake.sources.store import Store, Table

# Approximate input bytes per task between commits.
BATCH_BYTES_PER_TASK = 1 << 30

# Bronze file and position of a row's current values; null for rows not loaded from bronze.
LINEAGE = {"source_file": "string", "pos": "int"}

SILVER = Table("inspections", {**INSPECTIONS, **LINEAGE}, key=[KEY], bucket_by=[KEY])
# One row per file per load. `source_file` is the path relative to the inbox.
PROCESSED_FILES = Table(
    "processed_files",
    {
        "source_file": "string",
        "accepted": "bigint",
        "errors": "bigint",
        "validation_errors": "bigint",
        "db_errors": "bigint",
        "error_rate": PERCENT,
        **FINGERPRINT_COLUMNS,
        "load_no": "bigint",
    },
)

_FILE_IDENTITY_COLUMNS = ["source_file", *FINGERPRINT_COLUMNS]
# Metadata key for the id high-water mark. Ids are never reused, even after their rows are deleted.
_MAX_ID_NOTE = "highest_id"
# Whole-stage codegen would fuse all validation into one method too large for the JVM to JIT-compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


def audit_silver_keys(df: DataFrame) -> DataFrame:
    """Count NOT NULL and UNIQUE violations for each silver key, `id` and `socrata_id`."""
    id_audit, key_audit = (
        check_constraints(df, [name]).select(F.lit(name).alias("key_column"), "*")
        for name in ("id", KEY)
    )
    return id_audit.union(key_audit).withColumn(
        "passed", F.col("not_null") + F.col("unique") == 0
    )


def create_silver(
    spark: SparkSession, silver: str, existing: str | None = None
) -> None:
    """Create the silver table if missing, either empty or backed by `existing` Parquet data.

    That data must pass `audit_silver_keys`. It is never modified; the first load copies it.
    """
    store = Store(spark, silver)
    if store.create(SILVER, existing):
        store.commit()


def read_silver(
    spark: SparkSession, silver: str, *, lineage: bool = False
) -> DataFrame:
    """Read the current version of every record. The result is empty if nothing has been loaded."""
    df = Store(spark, silver).read(SILVER)
    return df if lineage else df.drop(*LINEAGE)


def compact_silver(spark: SparkSession, silver: str) -> None:
    """Compact silver into one part, rebucketed for its size. Loads also compact periodically."""
    store = Store(spark, silver)
    store.replace(SILVER, store.read(SILVER))
    store.commit()


def _select_merge_columns(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the columns needed to merge into silver, filling missing lineage columns with null."""
    missing_lineage = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LINEAGE.items()
        if name not in records.columns
    }
    return records.withColumns(missing_lineage).select(
        *dict.fromkeys([*RECORD, *LINEAGE, *order])
    )


def find_changes(
    store: Store,
    records: DataFrame,
    order: Sequence[str],
    scratch: ScratchStorage,
    extra_columns: Sequence[str] = (),
    *,
    thaw: bool = False,
) -> DataFrame:
    """Materialize `compute_pending_changes` for `records`, adding `extra_columns` to `before`."""
    existing = store.matching(SILVER, records).select(
        "id", KEY, VERSION, *extra_columns
    )
    changes = compute_pending_changes(
        existing, _select_merge_columns(records, order), order, thaw=thaw
    )

    def init_max_id() -> None:
        if _MAX_ID_NOTE not in store.notes:
            store.notes[_MAX_ID_NOTE] = (
                store.read(SILVER).agg(F.max("id")).first()[0] or 0
            )

    # The first merge into a table created from existing data also records its max id and buckets it.
    init_tasks = init_max_id, lambda: store.ensure_buckets(SILVER)
    return run_concurrently(store.spark, lambda: scratch.save(changes), *init_tasks)[0]


def stage_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Stage the output of `find_changes` and return the written rows. The caller must commit."""
    upsert_rows = build_upsert_rows(changes, store.notes[_MAX_ID_NOTE])
    written, insert_count = run_concurrently(
        store.spark,
        lambda: store.append(SILVER, upsert_rows),
        changes.filter("before IS NULL").count,
    )
    store.notes[_MAX_ID_NOTE] += insert_count
    return written


def stage_merge(store: Store, records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stage an upsert of `records` and return the changed rows. The caller must commit."""
    with ScratchStorage(store.spark) as scratch:
        return stage_changes(store, find_changes(store, records, order, scratch))


def merge_records(records: DataFrame, silver: str, order: Sequence[str]) -> DataFrame:
    """Merge validated records, sequenced by `order`, into silver and return the changed rows."""
    store = Store(records.sparkSession, silver)
    changed = stage_merge(store, records, order)
    store.commit()
    return changed


def _ledger(spark: SparkSession, silver: str) -> Store:
    return Store(spark, f"{silver}/ledger")


def with_is_new(listing: DataFrame, silver: str) -> DataFrame:
    """Add an `is_new` flag for files not yet loaded with this path, size and modification time."""
    processed = (
        _ledger(listing.sparkSession, silver)
        .read(PROCESSED_FILES)
        .select(*_FILE_IDENTITY_COLUMNS, "load_no")
    )
    files = listing.withColumn("source_file", F.col("path")).join(
        processed, _FILE_IDENTITY_COLUMNS, "left"
    )
    return files.withColumn("is_new", F.isnull("load_no")).drop("load_no")


class SilverBatchLoad:
    """Loads one batch of files in two steps: `store`, then `mark_processed`."""

    def __init__(self, spark: SparkSession, silver: str, error_folder: str):
        self._spark = spark
        self._error_folder = error_folder
        self._silver = Store(spark, silver)
        self._ledger = _ledger(spark, silver)

    def store(
        self,
        listing: DataFrame,
        root: str,
        report_callback: Callable[[Store, DataFrame], object] | None = None,
    ) -> Self:
        """Parse the listed files once, quarantine the rejects and merge the accepted records.

        `report_callback` receives the pre-merge silver store and the validated rows. Anything it
        stages is included in the same commit.
        """
        files = read_files(listing.withColumn("source_file", F.col("path")), root)
        elements = read_elements(
            files.select(*_FILE_IDENTITY_COLUMNS, "arrival", "body"), with_raw=True
        )
        checked = validate_records(elements).withColumn(
            "raw", F.when(is_rejected(), F.col("raw"))
        )
        with ScratchStorage(self._spark) as scratch:
            with default_settings(checked.sparkSession, _CODEGEN_CONF):
                validated = scratch.save(checked)
            if report_callback:
                report_callback(self._silver, validated)
            load_no = F.lit(self._ledger.version + 1).alias("load_no")
            counts = validated.groupBy(_FILE_IDENTITY_COLUMNS).agg(
                *validation_counts(), load_no
            )
            rejects = validated.filter(is_rejected() | is_first_row_of_file())
            accepted = validated.filter(is_accepted())
            run_concurrently(
                self._spark,
                lambda: stage_merge(self._silver, accepted, ["arrival", "pos"]),
                lambda: write_quarantine(rejects, self._error_folder),
                lambda: self._ledger.append(PROCESSED_FILES, counts),
            )
        self._silver.commit()
        return self

    def mark_processed(self) -> None:
        """Commit the ledger to mark the loaded files as processed."""
        self._ledger.commit()


def load_silver(
    spark: SparkSession,
    inbox: str | LandingFolder | PartitionedFeedSource,
    silver: str,
    error_folder: str,
    archive: str | None = None,
    *,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Load an inbox's new and changed files into silver; return accepted and error counts per file.

    Unchanged files are never opened. A large backlog is committed in arrival order, in batches of
    about `wave_bytes`, so a failure loses at most one batch of work. If `archive` is set, loaded
    files are then moved there, overwriting earlier versions. It must be on the same file system.
    """
    inbox = LandingFolder(inbox) if isinstance(inbox, str) else inbox
    wave_bytes = wave_bytes or BATCH_BYTES_PER_TASK * parallelism(spark)
    last_load_no = _ledger(spark, silver).version
    with ScratchStorage(spark) as scratch:
        # Add one byte per file so that empty files still trigger a load.
        listing, new_bytes = scratch.save_counted(
            with_is_new(inbox.listing(spark), silver),
            F.when(F.col("is_new"), F.col("size") + 1),
        )
        if new_bytes:
            new_files = listing.filter("is_new")
            for batch in (
                [new_files]
                if new_bytes <= wave_bytes
                else _batch_files(new_files, wave_bytes, scratch)
            ):
                SilverBatchLoad(spark, silver, error_folder).store(
                    batch, inbox.root
                ).mark_processed()
        if archive:
            move_files(listing, inbox.root, archive)
    return (
        _ledger(spark, silver)
        .read(PROCESSED_FILES)
        .filter(F.col("load_no") > last_load_no)
    )


def _batch_files(
    files: DataFrame, wave_bytes: int, scratch: ScratchStorage
) -> Iterator[DataFrame]:
    """Yield the files in arrival order, in batches of about `wave_bytes`."""
    window = SlicedWindow.fit(files, ["is_new"], ["arrival", "path"])
    with_offsets = window.add(files, earlier=total(F.col("size"), "before"))
    batched = scratch.save(
        with_offsets.withColumn("wave", F.expr(f"earlier div {wave_bytes}"))
    )
    for (batch_id,) in sorted(batched.select("wave").distinct().collect()):
        yield batched.filter(F.col("wave") == batch_id)


def processed_files(spark: SparkSession, silver: str) -> DataFrame:
    """Return every processed file with its latest load's counts and its first load's error count.

    `current_rows` is the number of current silver rows sourced from the file.
    """
    latest_load = F.max_by(F.struct(*PROCESSED_FILES.columns), "load_no").alias("last")
    first_errors = F.min_by("errors", "load_no").alias("first_errors")
    files = (
        _ledger(spark, silver)
        .read(PROCESSED_FILES)
        .groupBy("source_file")
        .agg(latest_load, first_errors)
    )
    row_counts = read_silver(spark, silver, lineage=True).groupBy("source_file").count()
    return files.join(row_counts, "source_file", "left").select(
        "last.*", "first_errors", F.zeroifnull("count").alias("current_rows")
    )
