"""Exact edge counts within large components of similar vectors, without materializing the pairs.

Any two vectors within half the threshold angle of a component's centroid share an edge, so these
core vectors need no pairwise comparison. Only non-core vectors are compared against the whole
component, in tiles.

A vector outside a component can only have an edge to it if its angle to the centroid is at most the
component's angular radius plus the threshold angle. All such candidates are also compared against
the component in tiles.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.llm.arrays import Batches, rebatch_by_key
from pestlake.llm.expressions import let
from pestlake.llm.tiling import replicate_for_cross_join, replicate_for_self_join
from pestlake.llm.vectors import (
    split_by_dimension,
    iter_tile_pair_indices,
    normalize_vectors,
)
from pestlake.operators.lookups import lookup_join, salted_join
from pestlake.runtime import ScratchStorage

_ROUNDING_MARGIN = 1e-9
# Near a cosine of 1, the error in the angle is about the square root of the cosine's rounding error.
_ANGLE_MARGIN = 1e-6


def find_cross_component_edges(
    members: DataFrame,
    nodes: DataFrame,
    threshold: float,
    tile_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return one edge from each component in `members` to each other component it connects to.

    Both inputs have `id`, `space`, `vector` and the component's `root`; `nodes` holds all vectors.
    The output columns are `id`, `neighbour` and `similarity`.
    """
    # If a component's vectors sum to zero, any direction works as the centroid.
    mean = F.col("centre").cast(dict(members.dtypes)["vector"])
    centroid = F.when(F.exists(mean, lambda x: x != 0), mean)
    centroid = centroid.otherwise(F.transform(mean, lambda _: F.lit(1).cast("float")))
    centroids = scratch.save(_compute_centroids(members).withColumn("centre", centroid))
    cosine = _cosine_similarity(_scale_by_max("vector"), _scale_by_max("centre"))
    # Core and non-core vectors get separate radii, so outliers do not widen the core's search.
    part_id = F.xxhash64("root", F.col("cosine") >= _half_angle_cosine(threshold))
    scored_df = salted_join(members, centroids, ["root"], "id").withColumn(
        "cosine", cosine
    )
    classified_df = scratch.save(
        scored_df.select(
            "id", "space", "vector", "root", "cosine", part_id.alias("part")
        )
    )

    radius = F.acos(F.greatest(F.least(F.min("cosine"), F.lit(1.0)), F.lit(-1.0)))
    radius += math.acos(max(-1.0, min(threshold, 1.0))) + _ANGLE_MARGIN
    min_cosine = (
        F.when(radius < math.pi, F.cos(radius)).otherwise(-math.inf).alias("least")
    )
    parts = (
        classified_df.groupBy("part", "root", "space")
        .agg(min_cosine)
        .join(centroids, "root")
    )
    parts = parts.withColumnsRenamed({"part": "id", "centre": "vector"})
    nodes = nodes.select("id", "space", "vector", "root")
    candidate_pairs = _pairs(
        replicate_for_cross_join(parts, nodes, "space", tile_size, scratch), np.nonzero
    )
    candidates = scratch.save(
        candidate_pairs.selectExpr("id AS part", "neighbour AS id").join(nodes, "id")
    )

    def select_first_matches(is_match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        col_idx = np.flatnonzero(is_match.any(axis=0))
        return is_match.argmax(axis=0)[col_idx], col_idx

    part_members = classified_df.drop("cosine").withColumn(
        "least", F.lit(float(threshold))
    )
    edges = _pairs(
        replicate_for_cross_join(part_members, candidates, "part", tile_size, scratch),
        select_first_matches,
    )
    min_edge = F.min(F.struct("id", "neighbour", "similarity")).alias("link")
    return edges.groupBy("root", "other_root").agg(min_edge).select("link.*")


def _pairs(
    tile_pairs: DataFrame, select_matches: Callable[[np.ndarray], tuple]
) -> DataFrame:
    """Return the cross-component pairs chosen by `select_matches`.

    A pair is eligible if its cosine similarity meets the left row's `least` threshold.
    """
    id_cols = ["id", "neighbour", "root", "other_root"]

    def compare_tiles(batches: Batches) -> Batches:
        for batch in split_by_dimension(rebatch_by_key(batches, "meeting")):
            ids, roots, side = (
                batch[name].to_numpy() for name in ("id", "root", "side")
            )
            vectors = normalize_vectors(batch["vector"])
            min_cosine = batch["least"].fill_null(0).to_numpy()
            for left_idx, right_idx in iter_tile_pair_indices(batch):
                if len(left_idx) and len(right_idx) and side[left_idx[0]] < 0:
                    similarity = vectors[left_idx] @ vectors[right_idx].T
                    roots_differ = roots[left_idx, None] != roots[right_idx]
                    row_idx, col_idx = select_matches(
                        (similarity >= min_cosine[left_idx, None]) & roots_differ
                    )
                    src_idx = left_idx[row_idx]
                    dst_idx = right_idx[col_idx]
                    endpoints = [
                        ids[src_idx],
                        ids[dst_idx],
                        roots[src_idx],
                        roots[dst_idx],
                    ]
                    yield pa.record_batch(
                        [*endpoints, similarity[row_idx, col_idx]],
                        [*id_cols, "similarity"],
                    )

    schema = ", ".join([*(f"{name} long" for name in id_cols), "similarity double"])
    sorted_df = tile_pairs.repartition("meeting").sortWithinPartitions(
        "meeting", "space"
    )
    return sorted_df.mapInArrow(compare_tiles, schema)


def count_intra_component_edges(
    members: DataFrame, threshold: float, tile_size: int, scratch: ScratchStorage
) -> DataFrame:
    """Return partial intra-component `links` and `linked_copies` counts, to be summed per `id`.

    `members` is a materialized table of `id`, `space`, `vector`, `copies` and the component `root`.
    """
    joined_df = salted_join(
        members, scratch.save(_compute_centroids(members)), ["root"], "id"
    )
    is_core = _cosine_similarity(
        _scale_by_max("vector"), F.col("centre")
    ) >= _half_angle_cosine(threshold)
    classified_df = scratch.save(
        joined_df.withColumn("core", is_core.eqNullSafe(True)).drop("centre")
    )
    core_col = F.col("core")
    component_stats = classified_df.groupBy("root").agg(
        F.count_if(core_col).alias("core_size"),
        F.sum(F.when(core_col, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(core_col) / tile_size).alias("settled_tiles"),
        F.ceil(F.count_if(~core_col) / tile_size).alias("open_tiles"),
    )
    enriched_df = lookup_join(
        classified_df, scratch.save(component_stats), ["root"], "id"
    )

    def count_tile_edges(batches: Batches) -> Batches:
        for batch in split_by_dimension(rebatch_by_key(batches, "meeting")):
            vectors = normalize_vectors(batch["vector"])
            copies = batch["copies"].to_numpy()
            counts = np.zeros((2, len(batch)), np.int64)
            for left_idx, right_idx in iter_tile_pair_indices(batch):
                is_match = (vectors[left_idx] @ vectors[right_idx].T >= threshold) & (
                    left_idx[:, None] != right_idx
                )
                counts[:, left_idx] = is_match.sum(axis=1), is_match @ copies[right_idx]
            yield pa.record_batch(
                [batch["id"], *counts], ["id", "links", "linked_copies"]
            )

    non_core_counts = (
        replicate_for_self_join(enriched_df, "root", core_col)
        .select("meeting", "side", "space", "id", "copies", "vector")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "space")
        .mapInArrow(count_tile_edges, "id long, links long, linked_copies long")
    )
    core_counts = enriched_df.filter(core_col).selectExpr(
        "id", "core_size - 1", "core_copies - copies"
    )
    return non_core_counts.union(core_counts)


def _half_angle_cosine(cosine: float) -> float:
    return math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN


def _compute_centroids(members: DataFrame) -> DataFrame:
    exploded_df = members.select("root", F.posexplode(_scale_by_max("vector")))
    sums = exploded_df.groupBy("root", "pos").agg(F.sum("col").alias("total"))
    ordered_sums = F.sort_array(F.collect_list(F.struct("pos", "total")))
    return sums.groupBy("root").agg(ordered_sums["total"].alias("centre"))


def _scale_by_max(vector_col: str) -> Column:
    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    return let(
        max_abs, lambda scale: F.transform(vector_col, lambda value: value / scale)
    )


def _cosine_similarity(vec_a: Column, vec_b: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.try_divide(
        dot(vec_a, vec_b), F.sqrt(dot(vec_a, vec_a) * dot(vec_b, vec_b))
    )
