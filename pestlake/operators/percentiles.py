"""Exact percentiles without sorting the table.

Spark's built-in exact percentile holds a whole group in one task's memory. Here a first scan builds
a fine-grained histogram to locate the bin containing each target rank. A second scan ranks only the
values in those bins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.operators.lookups import lookup_join
from pestlake.operators.ordered import SlicedWindow, total
from pestlake.runtime import ScratchStorage

_BINS_PER_DOUBLING = 64


def value_bin() -> Column:
    """Return the log-scale `bin` of `value`. Negative values get a null bin and are excluded."""
    value = F.col("value").cast("double")
    return F.when(value >= 0, F.floor(F.log2(value + 1) * _BINS_PER_DOUBLING)).alias(
        "bin"
    )


def exact_percentiles(
    df: DataFrame, bins_df: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one column per percentile p for each `group`: the `value` at rank ceil(n * p / 100).

    `bins_df` has the row `count` per `group` and `value_bin`. Callers provide it so that they can
    compute their other aggregates in the same scan.
    """
    row_count = F.col("count")
    window = Window.partitionBy("group")
    rank = F.call_function("div", F.col("percent") * F.col("in_group") + 99, F.lit(100))
    target_bins_df = (
        bins_df.filter("bin IS NOT NULL")
        .withColumn("in_group", F.sum(row_count).over(window))
        .withColumn(
            "in_lower_bins", F.sum(row_count).over(window.orderBy("bin")) - row_count
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank_in_bin", rank - F.col("in_lower_bins"))
        .filter(F.col("rank_in_bin").between(1, row_count))
        .groupBy("group", "bin")
        .agg(F.collect_list(F.struct("percent", "rank_in_bin")).alias("ranks"))
    )
    scratch = ScratchStorage(df.sparkSession)
    binned_df = df.select("group", "value", value_bin())
    value_counts_df = scratch.save(
        lookup_join(
            binned_df, scratch.save(target_bins_df), ["group", "bin"], "value", "inner"
        )
        .select("group", "value", F.inline("ranks"))
        .groupBy("group", "percent", "rank_in_bin", "value")
        .count()
    )
    ranked_df = SlicedWindow.fit(value_counts_df, ["group", "percent"], ["value"]).add(
        value_counts_df, lower=total(row_count, "before")
    )
    return (
        ranked_df.filter(F.col("lower") + row_count >= F.col("rank_in_bin"))
        .groupBy("group")
        .agg(
            *[
                F.min(F.when(F.col("percent") == percentile, F.col("value"))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            ]
        )
    )
