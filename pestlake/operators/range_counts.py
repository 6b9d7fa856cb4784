"""Spatiotemporal range counts that avoid enumerating all pairs in dense areas.

Queries are joined to spans by grid cell and period. Areas with few spans use a plain join. Dense
areas are partitioned into blocks of bounded size, where a k-d tree counts whole nodes of spans at
once, so a query costs little more than it does in a sparse area.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pestlake.functions.geo import chord_length_m, distance_m, to_cartesian
from pestlake.functions.times import epoch_micros, period_number
from pestlake.operators.proximity import CELL, Grid, join_within_radius
from pestlake.runtime import ScratchStorage
from pestlake.schemas import KEY, SITE, ddl

# Maximum spans per area for pairwise comparison, and the target rows per side of a block.
SKEW_THRESHOLD = 1_000
BLOCK_ROWS = 100_000

_AREA_KEYS = [*CELL, "period"]
_AXES = ["axis_0", "axis_1", "axis_2"]


def count_active_spans(
    queries_df: DataFrame,
    spans_df: DataFrame,
    end_columns: Sequence[str],
    radius_m: float,
    max_days: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Count the spans active at each query's time at other sites within the radius.

    A query has an id, a `site` and a `time`. A span has a `span_id`, its site as `other` and a
    `start`, and is active over (start, end], which lasts at most `max_days`. Each of `end_columns`
    produces a count with the same name. The first must be the latest end, and also determines
    `distance_m` to the nearest span. An id can have any number of output rows; sum their counts.
    """
    grid = Grid(2 * radius_m)
    start_period = period_number(F.col("start"), max_days)
    queries_df = queries_df.withColumn("period", period_number(F.col("time"), max_days))
    queries_df = grid.around(queries_df, radius_m)
    spans_df = spans_df.withColumns(grid.cell("other"))
    spans_df = spans_df.withColumn(
        "period", F.explode(F.array(start_period, start_period + 1))
    )
    sizes_df = spans_df.groupBy(*_AREA_KEYS).agg(F.count("*").alias("spans"))
    dense_df = ScratchStorage(spans_df.sparkSession).save(
        sizes_df.where(F.col("spans") > min(SKEW_THRESHOLD, block_rows))
    )

    time = F.col("time")
    sparse_spans_df = spans_df.join(dense_df, _AREA_KEYS, "left_anti")
    counts = [(time <= F.col(end)).cast("bigint").alias(end) for end in end_columns]
    pairs_df = (
        join_within_radius(queries_df, sparse_spans_df, _AREA_KEYS, radius_m)
        .where((F.col("start") < time) & (time <= F.col(end_columns[0])))
        .where("site != other")
        .select(KEY, *counts, "distance_m")
    )
    if dense_df.isEmpty():
        return pairs_df
    blocks = _partition_into_blocks(queries_df, spans_df, dense_df, block_rows)
    return pairs_df.union(_count_in_blocks(*blocks, list(end_columns), radius_m))


def _partition_into_blocks(
    queries_df: DataFrame, spans_df: DataFrame, dense_df: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Partition dense areas into blocks so that each query-span pair occurs in exactly one.

    Each side is hashed into buckets of about `block_rows`, and each pair of query and span buckets
    forms a block. The columns `questions` and `spans` hold the bucket numbers.
    """
    grouped_queries = queries_df.join(dense_df, _AREA_KEYS).groupBy(
        *_AREA_KEYS, "spans"
    )
    sizes_df = ScratchStorage(spans_df.sparkSession).save(
        grouped_queries.agg(F.count("*").alias("questions"))
    )

    def assign_blocks(
        df: DataFrame, id_column: str, this_side: str, other_side: str
    ) -> DataFrame:
        n_buckets, n_other_buckets = (
            F.ceil(F.col(side) / block_rows) for side in (this_side, other_side)
        )
        return (
            df.join(sizes_df, _AREA_KEYS)
            .withColumn(this_side, F.pmod(F.xxhash64(id_column), n_buckets))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), n_other_buckets - 1))
            )
        )

    return assign_blocks(queries_df, KEY, "questions", "spans"), assign_blocks(
        spans_df, "span_id", "spans", "questions"
    )


def _count_in_blocks(
    queries_df: DataFrame, spans_df: DataFrame, end_columns: list[str], radius_m: float
) -> DataFrame:
    """Return the counts and nearest-span distance for each block and query that has a match."""
    block_keys = [*_AREA_KEYS, "questions", "spans"]
    radius = chord_length_m(radius_m)
    nearest_columns = [f"near_{name}" for name in SITE]

    def group_by_block(
        df: DataFrame, position: str, time_columns: list[str], *extra_columns: str
    ) -> GroupedData:
        axes = [
            axis.alias(name)
            for name, axis in zip(_AXES, to_cartesian(F.col(position)), strict=True)
        ]
        micros = [epoch_micros(F.col(name)).alias(name) for name in time_columns]
        return df.select(
            *block_keys, *extra_columns, f"{position}.*", *axes, *micros
        ).groupBy(*block_keys)

    def count_block(queries_pdf: pd.DataFrame, spans_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or spans_pdf.empty:
            return pd.DataFrame()
        sites_pdf = pd.concat(
            [pdf[[*SITE, *_AXES]] for pdf in (queries_pdf, spans_pdf)]
        )
        # A tiny fourth coordinate keeps distinct sites from rounding to the same point.
        positions = np.array(
            [
                *sites_pdf[_AXES].to_numpy().T,
                1e-30 * sites_pdf.groupby(list(SITE)).ngroup(),
            ]
        )
        query_points, span_points = np.split(positions, [len(queries_pdf)], axis=1)
        unique_times, query_times = np.unique(queries_pdf["time"], return_inverse=True)
        span_times = np.searchsorted(
            unique_times, spans_pdf[["start", *end_columns]].to_numpy().T, side="right"
        )
        counts, nearest = _search_kd_tree(
            query_points, query_times, span_points, span_times, radius
        )
        results = zip(
            [*end_columns, *nearest_columns],
            [*counts, *spans_pdf[list(SITE)].to_numpy()[nearest].T],
        )
        return queries_pdf[[KEY, *SITE]].assign(**dict(results))[counts[0] > 0]

    output_schema = (
        {KEY: "string"}
        | dict.fromkeys([*SITE, *nearest_columns], "double")
        | dict.fromkeys(end_columns, "bigint")
    )
    nearest = F.struct(*[F.col(f"near_{name}").alias(name) for name in SITE])
    return (
        group_by_block(queries_df, "site", ["time"], KEY)
        .cogroup(group_by_block(spans_df, "other", ["start", *end_columns]))
        .applyInPandas(count_block, ddl(output_schema))
        .select(
            KEY, *end_columns, distance_m(F.struct(*SITE), nearest).alias("distance_m")
        )
    )


def _search_kd_tree(
    query_points: np.ndarray,
    query_times: np.ndarray,
    span_points: np.ndarray,
    span_times: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse a k-d tree of `span_points` for all queries at once, building it level by level.

    Arrays have one column per query or span. Span j is active for query i, under end e, if
    span_times[0, j] <= query_times[i] < span_times[e, j]. Returns the counts per end and the index
    of the nearest span.
    """
    n_queries = query_points.shape[1]
    n_spans = span_points.shape[1]
    n_times = query_times.max() + 2
    counts = np.zeros((len(span_times) - 1, n_queries), np.int64)
    best_dist_sq = np.full(n_queries, radius**2)
    nearest = np.zeros(n_queries, np.int64)
    # Each search frontier entry has a query, a node, and whether an ancestor was already counted.
    query_idx = np.argsort(query_times)
    node_idx = nearest.copy()
    is_counted = np.zeros(n_queries, bool)
    # A node is a contiguous range of `node_size` spans in `order`.
    order = np.arange(n_spans)
    node_size = 1 << (n_spans - 1).bit_length()
    while len(query_idx):
        node_starts, span_nodes = (
            np.arange(0, n_spans, node_size),
            np.arange(n_spans) // node_size,
        )
        sorted_points, frontier_points = span_points.take(
            order, axis=1
        ), query_points.take(query_idx, axis=1)
        bbox_min, bbox_max = (
            ufunc.reduceat(sorted_points, node_starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        below = bbox_min.take(node_idx, axis=1) - frontier_points
        above = frontier_points - bbox_max.take(node_idx, axis=1)
        min_dist_sq = (np.maximum(below, above).clip(0) ** 2).sum(axis=0)
        max_dist_sq = (np.minimum(below, above) ** 2).sum(axis=0)

        search_keys = node_idx * n_times + query_times[query_idx]
        timelines = np.sort(span_nodes * n_times + span_times.take(order, axis=1))
        n_started, *ended_counts = (
            np.searchsorted(timeline, search_keys, side="right")
            for timeline in timelines
        )
        is_candidate = (
            (min_dist_sq <= radius**2)
            & (max_dist_sq > 0)
            & (n_started > ended_counts[0])
        )
        excludes_self = is_candidate & (min_dist_sq > 0)

        should_count = excludes_self & (max_dist_sq <= radius**2) & ~is_counted
        for total, n_ended in zip(counts, ended_counts, strict=True):
            np.add.at(
                total, query_idx[should_count], (n_started - n_ended)[should_count]
            )
        is_counted = is_counted | should_count
        np.minimum.at(
            best_dist_sq, query_idx[excludes_self], max_dist_sq[excludes_self]
        )
        is_nearest = (
            excludes_self
            & (min_dist_sq == max_dist_sq)
            & (max_dist_sq <= best_dist_sq[query_idx])
        )
        nearest[query_idx[is_nearest]] = order[node_starts[node_idx[is_nearest]]]

        split_coords = sorted_points[
            (bbox_max - bbox_min).argmax(axis=0)[span_nodes], np.arange(n_spans)
        ]
        order = order[np.lexsort([split_coords, span_nodes])]
        node_size = node_size // 2
        (unresolved,) = np.nonzero(
            is_candidate
            & (min_dist_sq < max_dist_sq)
            & (~is_counted | (min_dist_sq <= best_dist_sq[query_idx]))
        )
        children = np.concatenate(
            [2 * node_idx[unresolved], 2 * node_idx[unresolved] + 1]
        )
        is_nonempty = children * node_size < n_spans
        parent_idx = np.tile(unresolved, 2)[is_nonempty]
        query_idx = query_idx[parent_idx]
        node_idx = children[is_nonempty]
        is_counted = is_counted[parent_idx]
    return counts, nearest
