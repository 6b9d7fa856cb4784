"""Reports on cursor lag, missed updates and drift between silver and the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.functions.measures import rate
from pestlake.functions.times import hours_between
from pestlake.operators.cursors import (
    PAGE_SIZE,
    get_backlog,
    summarize_backlog,
    get_cursor_status,
    is_in_lookback,
    is_after_cursor,
    paginate,
    with_cursor,
)
from pestlake.schemas import KEY, VERSION


def compute_feed_backlog(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return each feed's cursor position and its lag behind the source in records and hours."""
    lag_hours = hours_between(F.col("last_created_at"), F.col("last.time"))
    return get_cursor_status(cursors, summarize_backlog(records, cursors)).select(
        "feed",
        "status",
        "last_created_at",
        "last_id",
        F.zeroifnull("fetched").alias("waiting"),
        F.zeroifnull(lag_hours).alias("hours_behind"),
    )


def extract_edited_records(
    records: DataFrame,
    cursors: DataFrame,
    cursor_column: str = VERSION,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate the backlog by `cursor_column`, flagging rows a `created_at` cursor would miss."""
    backlog = with_cursor(
        get_backlog(records, cursors, cursor_column=cursor_column), cursors
    )
    flagged = backlog.select(
        *records.columns, (~is_after_cursor("created_at")).alias("missed_by_creation")
    )
    return paginate(flagged, page_size, cursor_column=cursor_column)


def compute_lookback_coverage(
    records: DataFrame,
    cursors: DataFrame,
    lookbacks: Sequence[int] = (1, 7, 30, 90, 365),
) -> DataFrame:
    """Count the records each lookback window would re-read and edits it would capture, per feed."""
    is_edited = F.col(VERSION) > F.col("last_created_at")
    window_filters = [is_in_lookback(days) for days in lookbacks]
    counts = (
        with_cursor(records.filter("created_at IS NOT NULL"), cursors)
        .filter(~is_after_cursor())
        .groupBy("feed")
        .agg(
            F.count_if(is_edited).alias("edits"),
            F.array(*[F.count_if(in_window) for in_window in window_filters]).alias(
                "reread"
            ),
            F.array(
                *[F.count_if(in_window & is_edited) for in_window in window_filters]
            ).alias("caught"),
        )
    )
    feed_lookbacks = cursors.select(
        "feed", F.posexplode(F.lit(list(lookbacks))).alias("option", "lookback_days")
    )
    edits = F.zeroifnull("edits")
    captured_edits = F.zeroifnull(F.get("caught", "option"))
    return feed_lookbacks.join(counts, "feed", "left").select(
        "feed",
        "lookback_days",
        F.zeroifnull(F.get("reread", "option")).alias("reread"),
        edits.alias("edits"),
        captured_edits.alias("edits_caught"),
        rate(captured_edits, edits).alias("caught_rate"),
    )


def reconcile_feed_with_silver(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare source and silver by version and return the mismatched ids.

    The `status` is 'missing' from silver, 'deleted' at the source, 'frozen' (a null silver version
    blocks all updates), 'unversioned' at the source, 'stale' or 'ahead'. The source purges old
    records, so a row that predates the oldest source record is not reported as deleted.
    """
    source_version = F.col("source_updated_at")
    silver_version = F.col("silver_updated_at")
    source_rows = records.select(
        KEY, F.col(VERSION).alias("source_updated_at"), F.lit(True).alias("served")
    )
    silver_rows = silver.select(
        KEY,
        "created_at",
        F.col(VERSION).alias("silver_updated_at"),
        F.lit(True).alias("stored"),
    )
    in_retention = F.col("created_at") >= records.agg(F.min("created_at")).scalar()
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("served"), F.when(in_retention, "deleted"))
        .when(silver_version.eqNullSafe(source_version), None)
        .when(silver_version.isNull(), "frozen")
        .when(source_version.isNull(), "unversioned")
        .when(silver_version < source_version, "stale")
        .otherwise("ahead")
    )
    compared = source_rows.join(silver_rows, KEY, "full").select(
        KEY, status.alias("status"), source_version, silver_version
    )
    return compared.filter("status IS NOT NULL")
