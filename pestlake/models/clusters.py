"""K-means clustering of sites into outcome segments and of failed visits into crew zones."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.geo import is_in_city, is_located
from pestlake.functions.outcomes import BUCKETS, has_outcome
from pestlake.operators.rollup import TOTAL, count_outcomes
from pestlake.runtime import ScratchStorage, run_concurrently
from pestlake.schemas import KEY, SITE

# Kilometres per degree of latitude and of longitude in the city.
KM_PER_DEGREE = {"latitude": 111.2, "longitude": 84.3}

Centroid = list[float]


def _assign_clusters(df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Assign each `point` to its nearest centroid, adding `cluster`, `centre` and `distance`."""

    # A single SQL expression is much faster to build than hundreds of equivalent Column objects.
    def build_squared_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )

    squared_distances = F.expr(
        f"array({', '.join(map(build_squared_distance_sql, centroids))})"
    ).cast("array<double>")
    min_squared_distance = F.array_min("_squares")
    cluster = (F.array_position("_squares", min_squared_distance) - 1).cast("int")
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), cluster)
    cluster_cols = {
        "cluster": cluster,
        "centre": centroid,
        "distance": F.sqrt(min_squared_distance),
    }
    return df.withColumn("_squares", squared_distances).withColumns(cluster_cols)


def fit_centroids(
    df: DataFrame, k: int, starts: int, tolerance: float
) -> list[Centroid]:
    """Fit `k` centroids to the `point` column, with no empty clusters.

    Returns fewer only if there are fewer than `k` distinct points. Duplicate points are aggregated
    into weights, so they add no cost per iteration. K-means finds only a local optimum, so the best
    of `starts` runs is used.
    """
    with ScratchStorage(df.sparkSession) as scratch:
        points = scratch.save(
            df.groupBy("point").agg(F.count("*").cast("double").alias("weight"))
        )
        sample_rows = points.take(k + 1)
        if len(sample_rows) <= k:
            return sorted(row.point for row in sample_rows)
        vectors = points.select(
            array_to_vector(F.col("point")).alias("features"), "weight"
        )
        estimators = [
            KMeans(k=k, seed=seed, weightCol="weight", tol=tolerance)
            for seed in range(starts)
        ]
        models = run_concurrently(
            df.sparkSession,
            *[partial(estimator.fit, vectors) for estimator in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return _reseed_centroids(
            points,
            sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
            k,
        )


def _reseed_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed missing and empty clusters with the points farthest from their nearest centroid."""
    while True:
        farthest = F.max(F.struct("distance", "point")).alias("farthest")
        non_empty_clusters = (
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(farthest)
            .collect()
        )
        if len(non_empty_clusters) == k:
            return centroids
        farthest_overall = max(row.farthest for row in non_empty_clusters)
        centroids = sorted(
            [
                *(centroids[row.cluster] for row in non_empty_clusters),
                farthest_overall.point,
            ]
        )


def segment_sites_by_outcome(
    inspections: DataFrame, num_segments: int = 5, min_visits: int = 3
) -> DataFrame:
    """Assign each site with at least `min_visits` visits to a `segment` by outcome distribution."""
    shares = {f"{bucket}_share": F.col(bucket) / F.col(TOTAL) for bucket in BUCKETS}
    sites = ScratchStorage(inspections.sparkSession).save(
        count_outcomes(inspections.filter(is_located()), SITE)
        .filter(F.col(TOTAL) >= min_visits)
        .withColumns(shares)
        .select(*SITE, F.col(TOTAL).alias("visits"), *shares)
    )
    features_df = sites.withColumn("point", F.array(*shares))
    centroids = fit_centroids(features_df, num_segments, starts=3, tolerance=0.005)
    return _assign_clusters(features_df, centroids).select(
        *sites.columns, F.col("cluster").alias("segment")
    )


def assign_crew_zones(inspections: DataFrame, num_zones: int = 20) -> DataFrame:
    """Assign each failed visit in the city to a `zone`, with its centroid and distance to it."""
    coordinates_km = F.array(*[F.col(name) * KM_PER_DEGREE[name] for name in SITE])
    failures = inspections.filter(has_outcome("failed") & is_in_city()).withColumn(
        "point", coordinates_km
    )
    centroids = fit_centroids(failures, num_zones, starts=1, tolerance=0.1)

    def get_centroid_degrees(axis: int, name: str) -> Column:
        return (F.col("centre")[axis] / KM_PER_DEGREE[name]).alias(f"center_{name}")

    return _assign_clusters(failures, centroids).select(
        KEY,
        *SITE,
        F.col("cluster").alias("zone"),
        *[get_centroid_degrees(axis, name) for axis, name in enumerate(SITE)],
        F.col("distance").alias("distance_km"),
    )
