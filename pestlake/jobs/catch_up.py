"""Backfill silver from the source in batches, so that an interruption loses at most one batch."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.analytics.history import classify_upsert_outcomes
from pestlake.jobs.ingest import ingest_in_batches, landed_pages, page_period_start
from pestlake.jobs.lake import LakePaths
from pestlake.jobs.silver import SILVER, SilverBatchLoad, with_is_new
from pestlake.operators.cursors import PAGE_SIZE
from pestlake.operators.validation import is_accepted, compute_load_metrics
from pestlake.schemas import ARRIVAL
from pestlake.sources.store import Store, Table

_CHANGE_OUTCOMES = ("inserted", "replaced")
PROGRESS = Table(
    "catch_up_progress",
    {
        "feed": "string",
        "wave": "date",
        "run_no": "int",
        "pages": "bigint",
        "records": "bigint",
        "last_created_at": "timestamp_ntz",
        "last_id": "string",
        **dict.fromkeys(("accepted", "errors", *_CHANGE_OUTCOMES), "bigint"),
    },
)

# Metadata keys for the number of `catch_up` calls and the last ingest run in the progress log.
_STARTS = "catch_up_starts"
_LOGGED = "catch_up_logged_run"


def catch_up(
    source: DataFrame,
    lake: LakePaths,
    page_size: int = PAGE_SIZE,
    *,
    period: str = "quarter",
    stop_before: date | None = None,
) -> DataFrame:
    """Ingest and load the whole backlog one `period` at a time, oldest first, and log progress.

    Returns the progress log, with one row per feed and batch (`wave`): the call that completed it,
    its page and record counts, the resulting cursor, and its validation and upsert counts. The log
    is committed together with silver. If this call fails or reaches `stop_before`, a later call
    resumes after the last completed batch.
    """
    spark = source.sparkSession
    silver = Store(spark, lake.silver)
    silver.notes[_STARTS] = silver.notes.get(_STARTS, 0) + 1
    silver.commit()

    _load_landed_pages(spark, lake, period)
    for _ in ingest_in_batches(
        source,
        lake.bronze,
        lake.cursors,
        page_size,
        period=period,
        stop_before=stop_before,
    ):
        _load_landed_pages(spark, lake, period)
    return Store(spark, lake.silver).read(PROGRESS)


def _load_landed_pages(spark: SparkSession, lake: LakePaths, period: str) -> None:
    """Load pages covered by the cursors but not yet in silver, one ingest run at a time."""
    pages = landed_pages(spark, lake.bronze, lake.cursors)
    pending_files = with_is_new(pages.listing(spark), lake.silver).filter("is_new")
    for (run,) in sorted(pending_files.select("run").distinct().collect()):
        progress_callback = partial(_log_progress, pages.landed, run, period)
        batch_load = SilverBatchLoad(spark, lake.silver, lake.errors)
        batch_load.store(
            pending_files.filter(F.col("run") == run), lake.bronze, progress_callback
        ).mark_processed()


def _log_progress(
    landed: DataFrame, run: int, period: str, silver: Store, validated: DataFrame
) -> None:
    # The batch is already logged if the job stopped between storing it and marking files processed.
    if run <= silver.notes.get(_LOGGED, 0):
        return
    arrival_order = F.struct("arrival", "pos", "source_file")
    accepted = validated.filter(is_accepted()).withColumn(ARRIVAL, arrival_order)
    upsert_counts = (
        classify_upsert_outcomes(silver.matching(SILVER, accepted), accepted)
        .groupBy(F.col(ARRIVAL)["source_file"].alias("source_file"))
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in _CHANGE_OUTCOMES
            ]
        )
    )
    sums = [
        F.zeroifnull(F.sum(n)).alias(n)
        for n in ("records", "accepted", "errors", *_CHANGE_OUTCOMES)
    ]
    progress = (
        landed.withColumnRenamed("path", "source_file")
        .join(compute_load_metrics(validated), "source_file")
        .join(upsert_counts, "source_file", "left")
        .groupBy("feed", page_period_start(F.col("last"), period))
        .agg(
            F.lit(silver.notes[_STARTS]).alias("run_no"),
            F.count("*").alias("pages"),
            F.max("last")["time"].alias("last_created_at"),
            F.max("last")["id"].alias("last_id"),
            *sums,
        )
    )
    silver.append(PROGRESS, progress)
    silver.notes[_LOGGED] = run
