"""Source to bronze: land all records after each feed's cursor, then advance the cursors.

A run that fails between these steps leaves the cursors unchanged. The retry reuses its run number,
so identical pages overwrite their existing files. If the source has changed and page boundaries
differ, the superseded pages are moved out of bronze. No record is lost or landed twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.functions.times import instant
from pestlake.operators.cursors import (
    DUE,
    PAGE_SIZE,
    advance_cursors,
    get_backlog,
    cursor_position,
    mark_backlog,
    summarize_marked_backlog,
    paginate,
)
from pestlake.operators.lookups import lookup_join
from pestlake.runtime import ScratchStorage
from pestlake.schemas import FEED_CURSORS, KEY
from pestlake.sources.bronze import PartitionedFeedSource, write_bronze
from pestlake.sources.files import FINGERPRINT_COLUMNS, move_files
from pestlake.sources.store import Store, Table

# Each feed's cursor, along with the results of the latest run.
CURSORS = Table(
    "cursors", {**FEED_CURSORS, "previous_status": "string", "fetched": "bigint"}
)
# Manifest of all pages covered by the saved cursors.
LANDED = Table(
    "landed",
    {
        "feed": "string",
        "path": "string",
        "records": "bigint",
        "last": "struct<time: timestamp_ntz, id: string>",
        **FINGERPRINT_COLUMNS,
    },
)
# Feeds seen in the latest run, with or without a backlog.
_FEEDS = Table("feeds", {"feed": "string", "fetched": "bigint"})

# Metadata keys for the numbers of the last run to start writing and the last to save its cursors.
_STARTED, _SAVED = "started_run", "saved_run"


def seed_cursors(spark: SparkSession, cursor_table: str, existing: str) -> None:
    """Initialize the cursor table from existing Parquet data, unless the table already exists."""
    store = Store(spark, cursor_table)
    if store.create(CURSORS, existing):
        store.commit()


def read_cursors(spark: SparkSession, cursor_table: str) -> DataFrame:
    """Read the stored cursors. The result is empty until they are seeded or a run completes."""
    return Store(spark, cursor_table).read(CURSORS)


def landed_pages(
    spark: SparkSession, bronze: str, cursor_table: str
) -> PartitionedFeedSource:
    """Return a source for the pages covered by the saved cursors, avoiding directory listings."""
    return PartitionedFeedSource(bronze, Store(spark, cursor_table).read(LANDED))


def get_superseded_folder(bronze: str) -> str:
    """Return the folder for pages of interrupted runs that a retry has superseded."""
    return f"{bronze.rstrip('/')}_withdrawn"


def save_cursors(
    store: Store, feed_progress: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Advance the cursors in the snapshot held by `store`, commit and return the saved cursors.

    Raises `ConcurrentWriteError`, changing nothing, if they were written after `store` was opened.
    """
    saved = store.replace(
        CURSORS, advance_cursors(store.read(CURSORS), feed_progress, now)
    )
    store.commit()
    return saved


def summarize_landed_files(files: DataFrame) -> DataFrame:
    """Return the landed record count and last cursor position for each feed."""
    return files.groupBy("feed").agg(
        F.sum("records").alias("fetched"), F.max("last").alias("last")
    )


@dataclass(frozen=True)
class LandedBacklog:
    """A run whose pages are in bronze and whose cursors are not yet saved."""

    store: Store
    files: DataFrame
    feeds: DataFrame

    def save_cursors(self, now: datetime | None = None) -> DataFrame:
        """Advance the cursors to the last landed records, regardless of later source changes."""
        self.store.notes[_SAVED] = self.store.notes[_STARTED]
        feed_progress = summarize_landed_files(self.files).join(
            self.feeds, "feed", "full"
        )
        return save_cursors(self.store, feed_progress, now)


def _write_bronze_pages(
    store: Store,
    backlog: DataFrame,
    bronze: str,
    page_size: int,
    row_count: int,
    cursor_column: str = "created_at",
) -> DataFrame:
    """Write the next run's pages and move stale pages from a failed attempt out of bronze."""
    run_number = store.notes.get(_SAVED, 0) + 1
    is_retry, store.notes[_STARTED] = (
        store.notes.get(_STARTED) == run_number,
        run_number,
    )
    store.commit()
    pages = write_bronze(
        backlog,
        bronze,
        page_size,
        cursor_column=cursor_column,
        run=run_number,
        row_count=row_count,
    )
    files = store.append(LANDED, pages)
    if is_retry:
        run_files = (
            PartitionedFeedSource(bronze)
            .listing(store.spark)
            .filter(F.col("run") == run_number)
        )
        move_files(
            run_files.join(files, "path", "left_anti"),
            bronze,
            get_superseded_folder(bronze),
        )
    return files


def land_backlog(
    source: DataFrame,
    bronze: str,
    cursor_table: str,
    page_size: int = PAGE_SIZE,
    *,
    lookback_days: int = 0,
    cursor_column: str = "created_at",
) -> LandedBacklog:
    """Write the backlog to bronze without advancing the cursors (the first step of `ingest`)."""
    store = Store(source.sparkSession, cursor_table)
    marked = mark_backlog(source, store.read(CURSORS), cursor_column, lookback_days)
    feeds = store.replace(_FEEDS, summarize_marked_backlog(marked, cursor_column))
    row_count = feeds.agg(F.sum("fetched")).first()[0] or 0
    files = _write_bronze_pages(
        store, marked.filter(DUE).drop(DUE), bronze, page_size, row_count, cursor_column
    )
    return LandedBacklog(store, files, feeds.select("feed"))


def ingest(
    source: DataFrame,
    bronze: str,
    cursor_table: str,
    page_size: int = PAGE_SIZE,
    *,
    lookback_days: int = 0,
    cursor_column: str = "created_at",
    now: datetime | None = None,
) -> DataFrame:
    """Land each feed's backlog as JSON pages, advance the cursors and return them.

    `source` requires `feed`, `socrata_id`, `created_at` and `updated_at`; other columns pass
    through unchanged. `lookback_days` re-ingests that many days before each cursor to capture
    late-arriving and updated records. Set `cursor_column` to 'updated_at' to track updates instead
    of inserts. Each bronze location must be used with a single cursor table.
    """
    landed = land_backlog(
        source,
        bronze,
        cursor_table,
        page_size,
        lookback_days=lookback_days,
        cursor_column=cursor_column,
    )
    return landed.save_cursors(now)


def page_period_start(last_position: Column, period: str) -> Column:
    """Return the first day of the 'week', 'month', 'quarter' or 'year' in which a page ends."""
    return F.trunc(last_position["time"].cast("date"), period).alias("wave")


def ingest_in_batches(
    source: DataFrame,
    bronze: str,
    cursor_table: str,
    page_size: int = PAGE_SIZE,
    *,
    period: str = "quarter",
    stop_before: date | None = None,
) -> Iterator[date]:
    """Ingest one batch per `period`, yielding each period's start date after saving its cursors.

    Batches end on page boundaries, so resuming after an interruption produces the same pages. If
    the source is stored in time order, each batch scans only its own time range.
    """
    spark = source.sparkSession
    with ScratchStorage(spark) as scratch:
        marked = mark_backlog(source, read_cursors(spark, cursor_table))
        batch_ends = scratch.save(_compute_batch_ends(marked, page_size, period))
        totals = (
            batch_ends.dropna()
            .groupBy("wave")
            .agg(F.sum("records"), F.max("_end.time"))
        )
        for period_start, row_count, end_time in sorted(totals.collect()):
            if stop_before and period_start >= stop_before:
                return
            store = Store(spark, cursor_table)
            bounded_source = source.filter(F.col("created_at") <= instant(end_time))
            feed_ends = batch_ends.filter(F.col("wave") == period_start).select(
                "feed", "_end"
            )
            backlog = lookup_join(
                get_backlog(bounded_source, store.read(CURSORS)),
                feed_ends,
                ["feed"],
                KEY,
            )
            backlog = backlog.filter(cursor_position() <= F.col("_end")).select(
                source.columns
            )
            feeds = batch_ends.groupBy("feed").agg(
                (F.max("wave") > period_start).alias("has_more")
            )
            files = _write_bronze_pages(store, backlog, bronze, page_size, row_count)
            LandedBacklog(store, files, feeds).save_cursors()
            yield period_start


def _compute_batch_ends(marked: DataFrame, page_size: int, period: str) -> DataFrame:
    """Return the record count and end position per feed and batch (`wave`).

    Every feed also gets a row with these columns null, so feeds without a backlog are included.
    """
    paged = paginate(marked.filter(DUE).select("feed", "created_at", KEY), page_size)
    pages = paged.groupBy("feed", "page").agg(
        F.count("*").alias("records"), F.max(cursor_position()).alias("last")
    )
    batch_ends = pages.groupBy("feed", page_period_start(F.col("last"), period)).agg(
        F.sum("records").alias("records"), F.max("last").alias("_end")
    )
    return batch_ends.unionByName(
        marked.select("feed").distinct(), allowMissingColumns=True
    )
