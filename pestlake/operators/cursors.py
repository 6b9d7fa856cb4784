"""Cursor-based incremental extraction: backlog selection, pagination and cursor updates.

A cursor is the timestamp and id of the last record fetched. The id is a tiebreaker: the source
publishes many records with the same timestamp, so a page can end in the middle of them.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.times import EPOCH, days, instant
from pestlake.operators.lookups import MAX_BROADCAST_ROWS, lookup_join
from pestlake.operators.ordered import add_row_numbers, top_k
from pestlake.schemas import FEED_CURSORS, KEY

PAGE_SIZE = 1000
DUE = "_due"

# Limit on cursor predicates in the scan filter. Feeds with similar cursor times share a predicate.
_MAX_PUSHDOWN_PREDICATES = 16

# Feed statuses before and after the initial backfill completes.
BACKFILLING = "HISTORICAL_RUNNING"
CAUGHT_UP = "COMPLETE"


def with_cursor(df: DataFrame, cursors_df: DataFrame) -> DataFrame:
    """Add the feed's `last_created_at` and `last_id`. Feeds without a cursor start at the epoch."""
    joined_df = lookup_join(
        df, cursors_df.select("feed", "last_created_at", "last_id"), ["feed"], KEY
    )
    return joined_df.withColumn(
        "last_created_at", F.coalesce("last_created_at", instant(EPOCH))
    )


def is_after_cursor(cursor_column: str = "created_at") -> Column:
    """Check whether a `with_cursor` row is after its cursor. False if its timestamp is null."""
    time = F.col(cursor_column)
    last_time = F.col("last_created_at")
    last_id = F.col("last_id")
    has_later_id = (last_id != "") & (F.col(KEY) > last_id)
    return F.coalesce(
        (time > last_time) | ((time == last_time) & has_later_id), F.lit(False)
    )


def is_in_lookback(lookback_days: int, cursor_column: str = "created_at") -> Column:
    """Check whether a `with_cursor` row is at most `lookback_days` older than its cursor."""
    return F.col(cursor_column) >= F.col("last_created_at") - days(lookback_days)


def prefilter_by_cursor(
    df: DataFrame,
    cursors_df: DataFrame,
    cursor_column: str = "created_at",
    lookback_days: int = 0,
) -> DataFrame:
    """Drop rows older than their feed's cursor, using a filter that supports predicate pushdown.

    The filter is built from literals and may keep already fetched rows when there are many feeds.
    `get_backlog` applies the exact filter with a join.
    """
    time = F.col(cursor_column)
    feed = F.col("feed")
    lookback = days(max(lookback_days, 0))
    cutoffs = dict(
        cursors_df.select("feed", "last_created_at").take(MAX_BROADCAST_ROWS)
    )
    if not cutoffs:
        return df
    batches = batched(
        sorted(cutoffs, key=cutoffs.get), len(cutoffs) // _MAX_PUSHDOWN_PREDICATES + 1
    )
    predicates = [
        feed.isin(*batch) & (time >= instant(cutoffs[batch[0]]) - lookback)
        for batch in batches
    ]
    return df.filter(reduce(or_, predicates, ~feed.isin(*cutoffs)))


def mark_backlog(
    df: DataFrame,
    cursors_df: DataFrame,
    cursor_column: str = "created_at",
    lookback_days: int = 0,
) -> DataFrame:
    """Apply `prefilter_by_cursor` and add a `DUE` flag marking the rows to fetch."""
    has_lookback = lookback_days > 0
    is_due = (
        is_in_lookback(lookback_days, cursor_column)
        if has_lookback
        else is_after_cursor(cursor_column)
    )
    recent_df = prefilter_by_cursor(df, cursors_df, cursor_column, lookback_days)
    return with_cursor(recent_df, cursors_df).select(*df.columns, is_due.alias(DUE))


def get_backlog(
    df: DataFrame,
    cursors_df: DataFrame,
    cursor_column: str = "created_at",
    lookback_days: int = 0,
) -> DataFrame:
    """Return each feed's backlog. A positive lookback starts that many days before the cursor."""
    return (
        mark_backlog(df, cursors_df, cursor_column, lookback_days).filter(DUE).drop(DUE)
    )


def next_page(
    df: DataFrame, cursors_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of each feed's backlog, with a zero-based `pos`."""
    page_df = top_k(
        get_backlog(df, cursors_df), ["feed"], ["created_at", KEY], page_size, "pos"
    )
    other_columns = [name for name in df.columns if name not in (KEY, "feed")]
    return page_df.select(KEY, "feed", (F.col("pos") - 1).alias("pos"), *other_columns)


def get_page_position(index: Column, page_size: int) -> tuple[Column, Column]:
    """Convert a zero-based row `index` to a page number and a position within that page."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one record, not {page_size}")
    page = F.call_function("div", index, F.lit(page_size))
    return page.alias("page"), (index % page_size).cast("int")


def paginate(
    backlog_df: DataFrame,
    page_size: int = PAGE_SIZE,
    *,
    cursor_column: str = "created_at",
    group: Sequence[str] = ("feed",),
    row_count: int | None = None,
) -> DataFrame:
    """Add zero-based `page` and `pos` columns, matching sequential fetches in cursor order."""
    page, pos = get_page_position(F.col("_index"), page_size)
    numbered_df = add_row_numbers(
        backlog_df, group, [cursor_column, KEY], "_index", row_count
    )
    return numbered_df.withColumns({"page": page, "pos": pos}).drop("_index")


def cursor_position(cursor_column: str = "created_at") -> Column:
    """Return a (`time`, `id`) struct that sorts in cursor order."""
    return F.struct(F.col(cursor_column).alias("time"), F.col(KEY).alias("id"))


def summarize_backlog(df: DataFrame, cursors_df: DataFrame) -> DataFrame:
    """Return each backlog's size (`fetched`) and `last` position. Empty backlogs may be omitted."""
    return summarize_marked_backlog(mark_backlog(df, cursors_df))


def summarize_marked_backlog(
    marked_df: DataFrame, cursor_column: str = "created_at"
) -> DataFrame:
    """Aggregate `mark_backlog` output into each feed's `fetched` count and `last` position."""
    last = F.max(F.when(F.col(DUE), cursor_position(cursor_column)))
    return marked_df.groupBy("feed").agg(
        F.count_if(DUE).alias("fetched"), last.alias("last")
    )


def get_cursor_status(cursors_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return one row per feed in either table, with cold-start defaults for missing cursors."""
    defaults = {
        "last_created_at": F.coalesce("last_created_at", instant(EPOCH)),
        "status": F.coalesce("status", F.lit(BACKFILLING)),
    }
    return (
        cursors_df.select(*FEED_CURSORS)
        .join(feeds_df, "feed", "full")
        .withColumns(defaults)
    )


def advance_cursors(
    cursors_df: DataFrame, summary_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the updated cursor table after a fetch, plus `previous_status` and `fetched`.

    `summary_df` has the `summarize_backlog` schema, with an optional `has_more` flag for partially
    fetched feeds. Cursors never move backwards, and only changed ones get `updated_at` set to `now`.
    """
    last = F.col("last")
    last_time = F.col("last_created_at")
    last_id = F.col("last_id")
    # A cursor without an id sorts after every record with the same timestamp.
    has_later_id = (
        (last["time"] == last_time) & (last_id != "") & (last["id"] > last_id)
    )
    should_advance = (last["time"] > last_time) | has_later_id
    ends_backfill = F.col("status") == BACKFILLING
    if "has_more" in summary_df.columns:
        ends_backfill &= ~F.col("has_more").eqNullSafe(True)
    return get_cursor_status(cursors_df, summary_df).select(
        "feed",
        F.col("status").alias("previous_status"),
        F.zeroifnull("fetched").alias("fetched"),
        F.when(should_advance, last["time"])
        .otherwise(last_time)
        .alias("last_created_at"),
        F.when(should_advance, last["id"]).otherwise(last_id).alias("last_id"),
        F.when(ends_backfill, CAUGHT_UP).otherwise(F.col("status")).alias("status"),
        F.when(should_advance | ends_backfill, instant(now))
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
    )
