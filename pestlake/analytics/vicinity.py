"""Spatial analytics: nearby recent failures, ZIP code imputation and failure site clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.analytics.sites import filter_site_visits
from pestlake.functions.cleaning import is_valid_zip
from pestlake.functions.geo import is_located
from pestlake.functions.outcomes import has_outcome
from pestlake.functions.times import days
from pestlake.operators.ordered import SlicedWindow, top_k, total
from pestlake.operators.proximity import (
    CELL,
    Grid,
    find_linked_cells,
    find_nearest_candidates,
    neighbours,
)
from pestlake.operators.range_counts import BLOCK_ROWS, count_active_spans
from pestlake.operators.tiles import cell_id, connected_components
from pestlake.runtime import ScratchStorage
from pestlake.schemas import KEY, SITE, INSPECTION_DATE


def _position_struct(name: str) -> Column:
    return F.struct(*SITE).alias(name)


def _rename_site_to_other(sites: DataFrame) -> DataFrame:
    return sites.withColumnRenamed("site", "other")


def fill_missing_zip(inspections: DataFrame, radius_m: float = 250) -> DataFrame:
    """Impute missing ZIP codes of located rows from the nearest valid one within `radius_m`.

    Distance ties are broken by the smallest ZIP code. The search runs between distinct sites, and
    only for those that have no valid ZIP code from another visit.
    """
    scratch = ScratchStorage(inspections.sparkSession)
    located = inspections.filter(is_located())
    zip_code = F.col("zip_code")
    sites = scratch.save(
        located.groupBy(*SITE)
        .agg(
            F.min(F.when(is_valid_zip(zip_code), zip_code.try_cast("int"))).alias(
                "code"
            ),
            F.some(zip_code.isNull()).alias("asks"),
        )
        .select(_position_struct("site"), "code", "asks")
    )
    sites_with_zip = sites.filter("code IS NOT NULL")
    nearby_matches = find_nearest_candidates(
        sites.filter("asks AND code IS NULL").select("site"),
        _rename_site_to_other(sites_with_zip).drop("asks"),
        radius_m,
    )
    same_site_matches = sites_with_zip.filter("asks").select(
        "site", F.lit(0.0).alias("distance_m"), "code"
    )
    nearest_matches = scratch.save(
        nearby_matches.select(*same_site_matches.columns)
        .union(same_site_matches)
        .groupBy("site.latitude", "site.longitude")
        .agg(F.min(F.struct("distance_m", "code")).alias("donor"))
    )
    filled_zip = F.lpad(F.col("donor.code").cast("string"), 5, "0").alias(
        "filled_zip_code"
    )
    missing_zip_rows = located.filter(zip_code.isNull())
    return missing_zip_rows.join(nearest_matches, list(SITE), "left").select(
        KEY, filled_zip, "donor.distance_m"
    )


def nearby_failures(
    inspections: DataFrame,
    radius_m: float = 100,
    within_days: int = 30,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each failed visit, count failures at other nearby sites in the preceding `within_days`.

    A site with more than `block_rows` failures would skew every block around it. Such sites are
    handled separately, and their failures are counted with a running total.
    """
    scratch = ScratchStorage(inspections.sparkSession)
    failures = scratch.save(
        filter_site_visits(inspections)
        .filter(has_outcome("failed"))
        .select(KEY, _position_struct("site"), F.col(INSPECTION_DATE).alias("time"))
    )
    site_counts = failures.select("site.*").groupBy(*SITE).count()
    skewed_sites = scratch.save(
        site_counts.filter(F.col("count") > block_rows).select(_position_struct("site"))
    )

    # A failure counts until it expires. Its "sites" span also ends at the site's next failure, so
    # that each site is counted only once.
    expires_at = F.col("time") + days(within_days)
    site_window = Window.partitionBy("site.latitude", "site.longitude").orderBy(
        "time", KEY
    )
    span_ends = {
        "failures": expires_at,
        "sites": F.least(expires_at, F.lead("time").over(site_window)),
    }
    spans = (
        failures.join(skewed_sites, "site", "left_anti")
        .withColumns(span_ends)
        .withColumnsRenamed({KEY: "span_id", "site": "other", "time": "start"})
    )
    counts = count_active_spans(
        failures, spans, list(span_ends), radius_m, within_days, block_rows
    )
    if not skewed_sites.isEmpty():
        counts = counts.unionByName(
            _count_recent_failures_at_busy_sites(
                failures, skewed_sites, radius_m, within_days
            )
        )
    return (
        counts.unionByName(failures.select(KEY), allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.zeroifnull(F.sum("failures")).alias("nearby_failures"),
            F.zeroifnull(F.sum("sites")).alias("nearby_sites"),
            F.min("distance_m").alias("nearest_m"),
        )
    )


def _count_recent_failures_at_busy_sites(
    failures: DataFrame, skewed_sites: DataFrame, radius_m: float, within_days: int
) -> DataFrame:
    """For each failure, count recent failures at each nearby skewed site using a running total.

    A failure increments the total just after its timestamp and decrements it just after it expires.
    """
    delta_structs = [
        F.struct(time.alias("time"), F.lit(delta).alias("step"))
        for time, delta in ((F.col("time"), 1), (F.col("time") + days(within_days), -1))
    ]
    deltas = (
        failures.join(skewed_sites, "site", "left_semi")
        .select("site.*", F.inline(F.array(*delta_structs)))
        .groupBy(*SITE, "time")
        .agg(F.sum("step").alias("step"))
    )
    timeline = ScratchStorage(failures.sparkSession).save(
        neighbours(failures, _rename_site_to_other(skewed_sites), radius_m)
        .filter("site != other")
        .select(KEY, "time", "other.*", "distance_m")
        .unionByName(deltas, allowMissingColumns=True)
        .withColumn("is_step", F.isnull(KEY))
    )
    return (
        SlicedWindow.fit(timeline, SITE, ["time", "is_step", KEY])
        .add(timeline, failures=total(F.col("step"), "before"))
        .filter("NOT is_step AND failures > 0")
        .select(KEY, "failures", F.lit(1).alias("sites"), "distance_m")
    )


def cluster_failure_sites(
    inspections: DataFrame, radius_m: float = 100, min_sites: int = 4
) -> DataFrame:
    """Run exact DBSCAN on the sites with failures, assigning each a `role` and a cluster.

    A 'core' site has at least `min_sites` within the radius, itself included. Connected core sites
    form a cluster labelled by the smallest of them. A 'border' site takes the smallest label among
    the core sites within the radius. All other sites are 'noise'.

    This is the grid method of Gan and Tao (2015). All sites in a cell are within the radius of each
    other, so sites in dense cells are core without distance checks and clusters are linked by cell.
    """
    grid = Grid(0.7 * radius_m)
    scratch = ScratchStorage(inspections.sparkSession)
    failed_sites = (
        inspections.filter(is_located() & has_outcome("failed"))
        .select(*SITE)
        .distinct()
    )
    sites = scratch.save(failed_sites.select(_position_struct("site")))

    top_sites_per_cell = top_k(
        sites.withColumns(grid.cell("site")), CELL, ["site"], min_sites, "rank"
    )
    sparse_cell_sites = (
        top_sites_per_cell.withColumn(
            "in_cell", F.count("*").over(Window.partitionBy(*CELL))
        )
        .filter(F.col("in_cell") < min_sites)
        .select("site")
    )
    neighbour_counts = (
        neighbours(sparse_cell_sites, _rename_site_to_other(sites), radius_m)
        .groupBy("site")
        .count()
    )
    non_core_sites = scratch.save(
        neighbour_counts.filter(F.col("count") < min_sites).select("site")
    )
    core_sites = sites.join(non_core_sites, "site", "left_anti")

    cell_edges = find_linked_cells(core_sites, grid, radius_m)
    core_with_cell = core_sites.withColumn("cell", cell_id(*grid.cell("site").values()))
    cell_components = scratch.save(
        connected_components(
            core_with_cell.groupBy("cell").agg(F.min("site").alias("first")), cell_edges
        )
    )
    labels = scratch.save(
        cell_components.groupBy("component").agg(F.min("first").alias("cluster"))
    )
    labelled_core = core_with_cell.join(
        cell_components.join(labels, "component"), "cell"
    ).select("site", "cluster")

    labelled_non_core = (
        neighbours(non_core_sites, _rename_site_to_other(labelled_core), radius_m)
        .select("site", "cluster")
        .unionByName(non_core_sites, allowMissingColumns=True)
        .groupBy("site")
        .agg(F.min("cluster").alias("cluster"))
        .withColumn("role", F.when(F.isnull("cluster"), "noise").otherwise("border"))
    )
    return labelled_non_core.union(
        labelled_core.withColumn("role", F.lit("core"))
    ).select(
        "site.*",
        "role",
        *[F.col("cluster")[name].alias(f"cluster_{name}") for name in SITE],
    )
