"""Approximate site metrics from mergeable sketches, in one scan and without shuffling site rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.analytics.sites import filter_site_visits
from pestlake.functions.geo import is_located
from pestlake.functions.outcomes import has_outcome
from pestlake.operators.rollup import TOTAL, with_month
from pestlake.schemas import SITE

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
# Using this many counters per 1 / threshold keeps the error under a quarter of the threshold.
_COUNTERS_PER_SHARE = 12
_MERGE_FAN_IN = 256


def approx_distinct_sites(inspections: DataFrame) -> DataFrame:
    """Estimate distinct sites and failing sites per borough and year. Total rows have null keys.

    Totals are unions of the HyperLogLog sketches, so a site visited in several years counts once.
    """
    site_hash = F.xxhash64(*SITE)
    sketches = (
        with_month(filter_site_visits(inspections).filter("borough IS NOT NULL"))
        .groupBy("borough", "year")
        .agg(
            F.count("*").alias(TOTAL),
            F.hll_sketch_agg(site_hash, _HLL_BITS).alias("sites"),
            F.hll_sketch_agg(F.when(has_outcome("failed"), site_hash), _HLL_BITS).alias(
                "failed_sites"
            ),
        )
    )

    def estimate(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)

    aggregates = (
        F.zeroifnull(F.sum(TOTAL)).alias(TOTAL),
        estimate("sites"),
        estimate("failed_sites"),
    )
    grouped = sketches.groupingSets(
        [["borough", "year"], ["borough"], ["year"]], "borough", "year"
    )
    return grouped.agg(*aggregates).unionByName(
        sketches.agg(*aggregates), allowMissingColumns=True
    )


def approx_busiest_sites(
    inspections: DataFrame, inverse_threshold: int = 1000
) -> DataFrame:
    """Estimate `visits` for heavy-hitter sites: at least 1 / `inverse_threshold` of located visits.

    Sites are reported once their estimate reaches 75% of the threshold. Given the sketch's error
    bound, none above the threshold is missed and none below half of it is reported. Sketches are
    merged in two stages so that no single task receives one from every input partition.
    """
    num_counters = _COUNTERS_PER_SHARE * inverse_threshold
    sketch = F.expr(f"approx_top_k_accumulate(site, {num_counters})").alias("sketch")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias(
        "sketch"
    )
    top_sites = (
        inspections.filter(is_located())
        # Adding 0.0 normalizes -0.0 to 0.0, so each site has a single string key.
        .withColumn("site", F.concat_ws(",", *[F.col(name) + 0.0 for name in SITE]))
        .groupBy(F.spark_partition_id() % _MERGE_FAN_IN)
        .agg(F.count("*").alias("rows"), sketch)
        # Without a grouping key, Spark fails trying to combine zero sketches in an empty partition.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("located_rows"), merged_sketch)
        .select(
            "located_rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_threshold})")),
        )
    )
    coordinates = F.split("item", ",").cast("array<double>")
    return top_sites.filter(
        4 * inverse_threshold * F.col("count") >= 3 * F.col("located_rows")
    ).select(
        *[coordinates[index].alias(name) for index, name in enumerate(SITE)],
        F.col("count").alias("visits"),
        "located_rows",
    )
