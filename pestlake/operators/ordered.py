"""Skew-tolerant window functions over ordered groups.

A plain window sends a whole group to one task, which fails when one feed, site or record holds a
large share of the table. `SlicedWindow` range-partitions such groups into slices, runs the window
in each slice and merges in partial aggregates from the other slices. The results are exact for any
choice of slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pestlake.functions.times import LOSSLESS_JSON
from pestlake.runtime import ScratchStorage, parallelism

SLICE_ROWS_SETTING = "spark.pestlake.rowsPerSlice"
MIN_SLICE_ROWS = 100_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICE_BOUNDARIES = 50_000
SAMPLED_ROWS_PER_SLICE = 32
TOP_K_FAN_IN = 256

_SLICE = "_slice"

Frame = Literal["before", "after", "all"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a window frame, with a function to merge results across slices.

    The frames 'before' and 'after' exclude the current row. Null values are ignored.
    """

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(value: Column, frame: Frame) -> RunningAggregate:
    """Define a sum over the frame, which is 0 for an empty frame."""
    return RunningAggregate(
        value, frame, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_min(value: Column, frame: Frame) -> RunningAggregate:
    """Define a minimum over the frame."""
    return RunningAggregate(value, frame, F.min, F.least)


def largest(value: Column, frame: Frame) -> RunningAggregate:
    """Define a maximum over the frame."""
    return RunningAggregate(value, frame, F.max, F.greatest)


def nearest_non_null(
    value: Column, frame: Literal["before", "after"]
) -> RunningAggregate:
    """Define an aggregate that returns the frame's non-null value closest to the current row."""
    return RunningAggregate(
        value, frame, lambda v: F.last(v, ignorenulls=True), F.coalesce, True
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window in ascending order, nulls first, with boundaries that split large groups into slices.

    The sort key should be unique within a group, since tied rows share a slice. `cuts` holds the
    sorted boundaries as JSON objects, and `cut_groups` the hashes of the groups they split.
    """

    group: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    cut_groups: Sequence[int] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Self:
        """Choose slice boundaries for `df`, or for any table with a similar distribution.

        Only the boundaries depend on sampling. They become literals in the plan, so a retried task
        sees the same slices. Slices grow with the table to cap the boundary count at about
        `MAX_SLICE_BOUNDARIES`. Pass an approximate `row_count` to save a scan.
        """
        row_count = df.count() if row_count is None else row_count
        slice_rows = _rows_per_slice(df, row_count)
        if row_count <= 2 * slice_rows:
            return cls(group, order)
        step = min(SAMPLED_ROWS_PER_SLICE, slice_rows)
        bounds = (
            df.select(*group, *order)
            .sample(step / slice_rows, seed=0)
            .withColumn(
                "_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
            )
            .filter(F.col("_rank") % step == 0)
            .orderBy(*group, *order)
            .select(
                F.to_json(F.struct(*group, *order), LOSSLESS_JSON), F.xxhash64(*group)
            )
            .collect()
        )
        return cls(
            group,
            order,
            [bound for bound, _ in bounds],
            sorted({digest for _, digest in bounds}),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number.

        It is the number of boundaries at or before the row. The binary search is unrolled into one
        column expression per level of the search tree, which keeps it in generated code.
        """
        sort_key = F.struct(*self.group, *self.order)
        node = F.col(_SLICE)
        array_type = df.select(F.array(sort_key)).schema[0].dataType.simpleString()
        df = df.withColumn(_SLICE, F.lit(0))
        for height in reversed(range(len(self.cuts).bit_length())):
            level = ",".join(self.cuts[2**height - 1 :: 2 ** (height + 1)])
            bound = F.get(F.parse_json(F.lit(f"[{level}]")).cast(array_type), node)
            df = df.withColumn(
                _SLICE, 2 * node + F.when(bound <= sort_key, 1).otherwise(0)
            )
        return df

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive `df` if any group is sliced, since `add` then reads it twice."""
        return ScratchStorage(df.sparkSession).save(df) if self.cuts else df

    def add(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column to `df` for each running aggregate."""
        joined_df, partition_by = df, self.group
        if self.cuts:
            sliced_df = self.sliced(df).withColumn("_group", F.struct(*self.group))
            # A boundary borders two slices, so the broadcast has at most two rows per boundary.
            cross_slice_df = F.broadcast(self._carried(sliced_df, columns))
            joined_df = sliced_df.join(cross_slice_df, ["_group", _SLICE], "left")
            partition_by = [*self.group, _SLICE]

        def build_column(name: str, agg: RunningAggregate) -> Column:
            in_slice = agg.aggregate(agg.value).over(
                _build_window_spec(partition_by, self.order, agg.frame)
            )
            cross_slice = F.col(f"_carried_{name}") if self.cuts else F.lit(None)
            if agg.frame == "all":
                in_slice = F.coalesce(cross_slice, in_slice)
                cross_slice = F.lit(None)
            return agg.merge(in_slice, cross_slice).alias(name)

        return joined_df.select(
            *df.columns, *[build_column(name, agg) for name, agg in columns.items()]
        )

    def _carried(
        self, sliced_df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a split group, merge the partial aggregates of the slices in its frames."""
        partials_df = (
            sliced_df.withColumn("_digest", F.xxhash64(*self.group))
            .filter(f"_digest IN ({', '.join(map(str, self.cut_groups))})")
            .groupBy("_group", _SLICE)
            .agg(*[self._summary(agg).alias(name) for name, agg in columns.items()])
        )
        cross_slice_aggs = [
            agg.aggregate(F.col(name))
            .over(_build_window_spec(["_group"], [_SLICE], agg.frame))
            .alias(f"_carried_{name}")
            for name, agg in columns.items()
        ]
        return partials_df.select("_group", _SLICE, *cross_slice_aggs)

    def _summary(self, agg: RunningAggregate) -> Column:
        if not agg.needs_order:
            return agg.aggregate(agg.value)
        select_by = F.max_by if agg.frame == "before" else F.min_by
        return select_by(
            agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order))
        )


def _build_window_spec(
    partition_by: Sequence[str], order: Sequence[str], frame: Frame
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    if frame == "all":
        return window
    # Spark recomputes an unbounded following frame for every row; reversing the sort avoids that.
    direction = F.asc if frame == "before" else F.desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _rows_per_slice(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    target_size = row_count // (4 * parallelism(spark))
    override = spark.conf.get(SLICE_ROWS_SETTING, None)
    size = (
        int(override)
        if override
        else min(max(target_size, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    )
    return max(size, row_count // MAX_SLICE_BOUNDARIES, 1)


def add_row_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    output_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a zero-based bigint row number within each group."""
    window = SlicedWindow.fit(df, group, order, row_count)
    return window.add(df, **{output_column: total(F.lit(1), "before")})


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based rank in `rank_column`.

    A partial top-k first runs over `TOP_K_FAN_IN` buckets of input partitions, so the task that
    ranks a group sees at most `TOP_K_FAN_IN * k` rows. For `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit before the shuffle.
    """

    def rank_and_limit(candidates_df: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order)
        )
        return candidates_df.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= k
        )

    bucketed_df = df.withColumn("_heat", F.spark_partition_id() % TOP_K_FAN_IN)
    return rank_and_limit(
        rank_and_limit(bucketed_df, *group, "_heat").drop("_heat", rank_column), *group
    )
