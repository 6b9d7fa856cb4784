"""Set-based keyed merges, equivalent to upserting the rows one at a time.

A record replaces the current one only if its version is strictly later. So ties keep the earlier
arrival, a null version never replaces anything, and a current null version is never replaced. Only
two source records per key can therefore end up in the target: the earliest one with the highest
version, and the first to arrive if it has no version and the key is new.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.functions.times import EPOCH, instant
from pestlake.runtime import parallelism
from pestlake.schemas import KEY, VERSION


def select_merge_candidates(
    source_df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Select each key's insert candidate (`if_new`) and update candidate (`if_known`).

    `order_by` defines arrival order. Each `within` group is merged separately. This is a single
    aggregation with a map-side combine, so hot keys do not cause skew, and it also runs as a
    streaming aggregation.
    """
    record = F.struct(
        *[name for name in source_df.columns if name not in (KEY, *within)]
    )
    arrival_order = F.struct(*order_by)
    is_unversioned = F.col(VERSION).isNull()
    age = (instant(EPOCH) - F.col(VERSION)).alias("age")
    summary_df = source_df.groupBy(KEY, *within).agg(
        F.min_by(is_unversioned, arrival_order).alias("starts_unversioned"),
        F.min_by(record, F.when(is_unversioned, arrival_order)).alias(
            "first_unversioned"
        ),
        F.min_by(record, F.when(~is_unversioned, F.struct(age, arrival_order))).alias(
            "if_known"
        ),
    )
    if_new = F.when(F.col("starts_unversioned"), F.col("first_unversioned"))
    return summary_df.select(
        KEY, *within, F.coalesce(if_new, "if_known").alias("if_new"), "if_known"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key occurs in `keys_df`.

    If Spark estimates that the key set is small, it broadcasts it, and `df` is filtered during the
    scan instead of being shuffled.
    """
    return df.join(keys_df.select(KEY).distinct(), KEY, "left_semi")


def attach_matching_row(df: DataFrame, lookup_df: DataFrame, name: str) -> DataFrame:
    """Add each key's row from `lookup_df` as the struct `name`, or null if there is no match."""
    row = F.struct(*[column for column in lookup_df.columns if column != KEY]).alias(
        name
    )
    return df.join(lookup_df.select(KEY, row), KEY, "left")


def resolve_replacement(current: Column, *, thaw: bool = False) -> Column:
    """Return the `select_merge_candidates` record that replaces `current`, or null if none does.

    With `thaw`, any non-null version replaces a null one.
    """
    if_new = F.col("if_new")
    if_known = F.col("if_known")
    is_update = current[VERSION] < if_known[VERSION]
    if thaw:
        if_new = F.coalesce(if_known, if_new)
        is_update = is_update | current[VERSION].isNull()
    return F.when(current.isNull(), if_new).when(is_update, if_known)


def compute_pending_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    *,
    thaw: bool = False,
) -> DataFrame:
    """Return a merge's net changes: the `before` (null for inserts) and `after` row per changed key.

    `target_df` only needs to contain the rows whose keys occur in `source_df`.
    """
    joined_df = attach_matching_row(
        select_merge_candidates(source_df, order_by, within), target_df, "before"
    )
    after = resolve_replacement(F.col("before"), thaw=thaw).alias("after")
    return joined_df.select(KEY, *within, "before", after).filter(
        F.col("after").isNotNull()
    )


def build_upsert_rows(changes_df: DataFrame, max_id: int) -> DataFrame:
    """Build the rows to upsert from materialized `compute_pending_changes` output.

    Updates keep their id, and inserts get consecutive ids after `max_id`. New keys are hashed into
    buckets and numbered within each, offset by the row count of the preceding buckets.
    """
    key = F.coalesce(KEY, F.raise_error(f"{KEY} must not be null")).alias(KEY)
    bucket = F.pmod(F.xxhash64(KEY), F.lit(parallelism(changes_df.sparkSession)))
    new_df = changes_df.filter("before IS NULL").withColumn("lane", bucket)
    # This unpartitioned window and the broadcast only handle one row per bucket.
    offset = F.sum("count").over(Window.orderBy("lane")) - F.col("count")
    offsets_df = new_df.groupBy("lane").count().select("lane", offset.alias("earlier"))
    row_number = F.row_number().over(Window.partitionBy("lane").orderBy(KEY))
    inserts_df = new_df.join(F.broadcast(offsets_df), "lane").select(
        (max_id + F.col("earlier") + row_number).alias("id"), key, "after.*"
    )
    return inserts_df.union(
        changes_df.filter("before IS NOT NULL").select("before.id", key, "after.*")
    )


def upsert_summary(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert rows by key, preserving existing ids. Unmatched target rows are left unchanged.

    New ids leave gaps and depend on partitioning, so write the result before relying on them.
    """
    keys = list(keys)
    max_id = target_df.agg(F.zeroifnull(F.max("id"))).scalar()
    row_id = F.coalesce("id", max_id + 1 + F.monotonically_increasing_id())
    upserts_df = source_df.join(target_df.select(*keys, "id"), keys, "left").withColumn(
        "id", row_id
    )
    return upserts_df.unionByName(target_df.join(source_df, keys, "left_anti"))
