"""Silver data quality checks not covered by validation, and silver-to-gold reconciliation."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pestlake.functions.cleaning import is_valid_zip
from pestlake.functions.geo import is_in_city
from pestlake.functions.measures import rate
from pestlake.functions.times import instant
from pestlake.operators.ordered import SlicedWindow, running_min, top_k, total
from pestlake.operators.rollup import TOTAL
from pestlake.schemas import KEY, SITE

MIN_PLAUSIBLE_INSPECTION_DATE = datetime(2000, 1, 1)


def find_implausible_inspections(inspections: DataFrame) -> DataFrame:
    """Return one row per record and violated plausibility `rule`. Comparisons with null pass."""
    inspected_at = F.col("inspection_date")
    rules = {
        "approved_before_inspection": F.col("approved_date") < inspected_at,
        "inspected_after_publication": inspected_at > F.col("created_at"),
        "too_old": inspected_at < instant(MIN_PLAUSIBLE_INSPECTION_DATE),
        "half_located": F.isnull("latitude") != F.isnull("longitude"),
        "outside_city": ~is_in_city(),
        "bad_zip": ~is_valid_zip(F.col("zip_code")),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    return inspections.select(KEY, F.explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_duplicate_inspections(inspections: DataFrame) -> DataFrame:
    """Return records that duplicate an inspection under another id, with the first published id.

    Duplicates match on site, timestamp, type and result. `copies` includes the original.
    """
    dedup_key = [*SITE, "inspection_date", "inspection_type", "result"]
    order_by = ["unpublished", "created_at", KEY]
    eligible = inspections.dropna(subset=[*SITE, "inspection_date"])
    records = eligible.select(
        *dedup_key, KEY, "created_at", F.isnull("created_at").alias("unpublished")
    )
    windowed = SlicedWindow.fit(records, dedup_key, [KEY]).add(
        records,
        original=running_min(F.struct(*order_by), "all"),
        copies=total(F.lit(1), "all"),
    )
    original_id = F.col("original")[KEY]
    return windowed.filter(F.col(KEY) != original_id).select(
        KEY, original_id.alias("original_id"), "copies"
    )


def find_zip_borough_conflicts(inspections: DataFrame) -> DataFrame:
    """Return borough shares and the most frequent borough for ZIP codes with multiple boroughs."""
    zip_window = Window.partitionBy("zip_code")
    return (
        inspections.filter("zip_code IS NOT NULL AND borough IS NOT NULL")
        .groupBy("zip_code", "borough")
        .agg(F.count("*").alias(TOTAL))
        .select(
            "*",
            F.sum(TOTAL).over(zip_window).alias("in_zip"),
            F.min(F.struct(-F.col(TOTAL), "borough")).over(zip_window).alias("main"),
        )
        .filter(F.col(TOTAL) < F.col("in_zip"))
        .select(
            "zip_code",
            "borough",
            TOTAL,
            rate(F.col(TOTAL), F.col("in_zip")).alias("share"),
            F.col("main.borough").alias("main_borough"),
        )
    )


def reconcile_gold_totals(
    silver: DataFrame, gold: Mapping[str, DataFrame]
) -> DataFrame:
    """Check per borough that each rebuilt gold total plus excluded rows equals the silver count."""
    silver_counts = silver.groupBy("borough").agg(
        F.count("*").alias("silver_rows"),
        F.count_if(F.isnull("inspection_date")).alias("undated"),
        F.count_if(F.isnull("zip_code")).alias("without_zip"),
    )
    gold_tables = {**gold, "monthly": gold["monthly"].filter("year IS NOT NULL")}
    gold_counts = [
        df.select("borough", F.col(TOTAL).alias(f"{name}_total"))
        for name, df in gold_tables.items()
    ]
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        gold_counts,
        silver_counts,
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name != "borough"
    ]
    expected = F.col("silver_rows")
    is_balanced = (
        (F.col("borough_total") == expected)
        & (F.col("monthly_total") + F.col("undated") == expected)
        & (F.col("zip_total") + F.col("without_zip") == expected)
    )
    return counts.groupBy("borough").agg(*sums).withColumn("balanced", is_balanced)


def draw_stratified_sample(
    inspections: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample per borough and result, with inverse-probability weights.

    Rows are selected by a seeded hash of their id, so the sample does not depend on row order or
    partitioning, and a record remains in the sample across runs unless new records displace it.
    """
    strata = inspections.withColumn("stratum", F.struct("borough", "result"))
    hashed = strata.select(
        "stratum", KEY, "inspection_date", F.xxhash64(F.lit(seed), KEY).alias("lot")
    )
    sampled = top_k(hashed, ["stratum"], ["lot", KEY], per_stratum, "draw")
    stratum_sizes = strata.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    sample_rows = F.least("stratum_rows", F.lit(per_stratum))
    return sampled.join(stratum_sizes, "stratum").select(
        KEY,
        "stratum.*",
        "inspection_date",
        "stratum_rows",
        sample_rows.alias("sample_rows"),
        (F.col("stratum_rows") / sample_rows).alias("weight"),
    )
