"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Every vector keeps a list of its nearest neighbours found so far. The lists are initialized from
random projections and refined by comparing neighbours of neighbours. A link is a neighbour at or
above the similarity threshold. When links fill a list, its capacity doubles so that no link is
evicted. Recall is audited against a brute-force search to decide when to stop.

Each iteration compares all forward and reverse neighbours of a vector with each other. Near
duplicates share most of their neighbours, so these are merged into one candidate pool, in which
each pair is compared once. Pools are split into tiles of bounded size.

Unbounded lists would hold every pair in a large group of near duplicates. A vector whose list is
full at maximum capacity is therefore flagged as `crowded`, and its component is treated as dense.
It keeps its least similar links, which keep the component connected. `crowds` then adds every
vector linked to a member and counts all links in the component. Both steps are exact.
"""

import logging
import math
import warnings
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestlake.llm import crowds
from pestlake.llm.arrays import Batches, find_run_offsets, rebatch_by_key
from pestlake.llm.components import connected_components
from pestlake.llm.tiling import replicate_for_self_join
from pestlake.llm.vectors import (
    split_by_dimension,
    iter_tile_pair_indices,
    normalize_vectors,
)
from pestlake.operators.lookups import lookup_join, salted_join
from pestlake.runtime import ScratchStorage, run_concurrently

_log = logging.getLogger(__name__)

_EDGE_SCHEMA = "id long, neighbour long, similarity double"
_EDGES_PER_BATCH = 1 << 18
_AUDIT_BLOCK_SIZE = 1024

_EdgeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Search tuning parameters. None of these limits the number of links per vector.

    Neighbour lists start with a capacity of `neighbours` and grow to `max_neighbours`. Each of the
    `projections` sorts the vectors by random hyperplanes and compares them in chunks of `leaf`. A
    task compares two tiles of `tile` vectors at a time. The search stops once an iteration finds no
    new links and recall reaches `target_recall`, or with a warning after `max_iterations`. Recall
    is measured on a sample of `audit_vectors`, excluding those in dense components.
    """

    neighbours: int = 6
    max_neighbours: int = 48
    projections: int = 8
    leaf: int = 256
    tile: int = 512
    audit_vectors: int = 2048
    target_recall: float = 0.98
    max_iterations: int = 12


@dataclass(frozen=True)
class NearDuplicateResult:
    """The result of `find_near_duplicates`.

    `vectors` has `vec_id`, `n_links`, `component_id`, `kept` and `representative`, the smallest id
    with the same label and vector. `links` has `id`, `neighbour` and `similarity` for all pairs of
    linked representatives or, in a dense component, enough pairs to connect it. `recall` is the
    audited fraction of true links counted in `n_links`. It is computed separately for vectors
    inside and outside dense components, and the lower value is reported.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    search: SearchConfig = SearchConfig(),
) -> NearDuplicateResult:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Similarities are computed in double precision, and no pair below the threshold is linked. The
    smallest `vec_id` in each connected component is kept. Rows are never linked if their label is
    null or their vector is null, empty, zero or has a null or non-finite element. Vectors of
    different dimensions are not compared. Duplicate ids resolve to the greatest row by label and
    vector, and rows without an id are dropped. Exact duplicates are searched only once.
    """
    spark = embeddings.sparkSession
    result_storage = ScratchStorage(spark)
    with ScratchStorage(spark) as scratch:
        prepared = scratch.save(_prepare_embeddings(embeddings))
        nodes = scratch.save(
            prepared.filter(F.col("content").isNotNull())
            .groupBy("content", "space")
            .agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        graph, ground_truth = _run_nn_descent(
            nodes.select("id", "space", "vector"), threshold, search, scratch
        )
        links, components = _expand_dense_components(
            nodes, graph, threshold, search, scratch
        )
        endpoints = F.least("id", "neighbour"), F.greatest("id", "neighbour")
        pairs = links.groupBy(*endpoints).max("similarity")
        links = result_storage.save(pairs.toDF("id", "neighbour", "similarity"))
        nodes = nodes.join(components, "id")
        node_stats = scratch.save(
            _with_degrees(nodes, links, threshold, search, scratch)
        )

        degrees = node_stats.select("id", "in_crowd", F.col("links").alias("found"))
        recall = _estimate_recall(degrees.join(F.broadcast(ground_truth), "id"))
        if recall < search.target_recall:
            warnings.warn(
                f"the search ended at an audited recall of {recall:.3f}", stacklevel=2
            )
        n_links = F.zeroifnull(F.col("copies") - 1 + F.col("linked_copies"))
        component_id = F.coalesce("root", "vec_id")
        vectors = salted_join(
            prepared.select("vec_id", "content"), node_stats, ["content"], "vec_id"
        )
        vectors = vectors.select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
            F.coalesce("id", "vec_id").alias("representative"),
        )
        return NearDuplicateResult(result_storage.save(vectors), links, recall)


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id, then add the blocking key `space` and, for valid rows, a `content` hash."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    deduplicated = (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.struct("label", vector.alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    hash_parts = [
        F.xxhash64(F.lit(seed), "label", "vector").alias(f"half{seed}")
        for seed in (1, 2)
    ]
    return deduplicated.select(
        "vec_id",
        F.xxhash64("label", F.array_size("vector")).alias("space"),
        F.when(is_valid, F.struct(*hash_parts)).alias("content"),
        "vector",
    )


def _run_nn_descent(
    nodes: DataFrame, threshold: float, search: SearchConfig, scratch: ScratchStorage
) -> tuple[DataFrame, DataFrame]:
    """Return the final neighbour lists and the exact link count of each audited vector."""
    spark = nodes.sparkSession
    is_link = F.col("similarity") >= threshold

    def update_graph(*edges: DataFrame) -> tuple[DataFrame, int]:
        return scratch.save_counted(
            _select_top_neighbours(edges, is_link, search), is_link
        )

    (graph, link_count), ground_truth = run_concurrently(
        spark,
        lambda: update_graph(
            _find_projection_neighbours(nodes, threshold, search, seed=0)
        ),
        lambda: scratch.save(
            _sample_exact_degrees(nodes, threshold, search.audit_vectors)
        ),
    )
    projection_edges = []
    for iteration in range(1, search.max_iterations + 1):
        with ScratchStorage(spark) as pool_storage:
            candidates = _find_two_hop_neighbours(
                graph, nodes, threshold, search, pool_storage
            )
            previous_count, (graph, link_count) = link_count, update_graph(
                graph, candidates, *projection_edges
            )
        recall = _estimate_recall(
            _audit_degrees(graph.filter(is_link), ground_truth).filter("NOT in_crowd")
        )
        _log.info(
            "Iteration %d: %d listed links, audited recall %.4f",
            iteration,
            link_count,
            recall,
        )
        below_target = recall < search.target_recall
        if link_count == previous_count and not below_target:
            break
        # Two-hop search cannot reach disconnected parts of the graph; new projections can.
        projection_edges = (
            [_find_projection_neighbours(nodes, threshold, search, iteration)]
            if below_target
            else []
        )
    return graph, ground_truth


def _select_top_neighbours(
    edges: tuple[DataFrame, ...], is_link: Column, search: SearchConfig
) -> DataFrame:
    """Build neighbour lists from edges in either direction, doubling capacity while links fill it."""
    both_directions = F.stack(F.lit(2), "id", "neighbour", "neighbour", "id").alias(
        "id", "neighbour"
    )
    distinct_edges = (
        reduce(
            DataFrame.union, [df.select(both_directions, "similarity") for df in edges]
        )
        .repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    window = Window.partitionBy("id")
    min_capacity = search.neighbours
    link_count = F.count_if(is_link).over(window)
    capacity = min_capacity * F.pow(
        F.lit(2), F.greatest(F.ceil(F.log2((link_count + 1) / min_capacity)), F.lit(0))
    )
    farthest_links_first = F.asc_nulls_last(F.when(is_link, F.col("similarity")))
    rank = F.row_number().over(
        window.orderBy(farthest_links_first, F.desc("similarity"), "neighbour")
    )
    flags = {
        "listed": rank <= F.least(capacity, F.lit(search.max_neighbours)),
        "crowded": link_count >= search.max_neighbours,
    }
    return distinct_edges.withColumns(flags).filter("listed").drop("listed")


def _expand_dense_components(
    nodes: DataFrame,
    graph: DataFrame,
    threshold: float,
    search: SearchConfig,
    scratch: ScratchStorage,
) -> tuple[DataFrame, DataFrame]:
    """Add links until none leaves a dense component; return them and each `id`'s `root`, `in_crowd`.

    Each pass compares only the members added by the previous pass with vectors in other components.
    """
    links = graph.filter(F.col("similarity") >= threshold).select(
        "id", "neighbour", "similarity"
    )
    ids = nodes.select("id")
    compared_ids = ids.limit(0)
    while True:
        roots = connected_components(links.select("id", "neighbour"), scratch).toDF(
            "id", "root"
        )
        node_roots = ids.join(roots, "id", "left").withColumn(
            "root", F.coalesce("root", "id")
        )
        dense_roots = (
            node_roots.join(graph.filter("crowded"), "id", "left_semi")
            .select("root")
            .distinct()
        )
        dense_roots = scratch.save(dense_roots.withColumn("in_crowd", F.lit(True)))
        components = scratch.save(
            lookup_join(node_roots, dense_roots, ["root"], "id").fillna(False)
        )
        with ScratchStorage(nodes.sparkSession) as tile_storage:
            component_nodes = nodes.select("id", "space", "vector").join(
                components, "id"
            )
            frontier = component_nodes.filter("in_crowd").join(
                compared_ids, "id", "left_anti"
            )
            frontier, pending_count = tile_storage.save_counted(frontier)
            if pending_count:
                new_links = crowds.find_cross_component_edges(
                    frontier, component_nodes, threshold, search.tile, tile_storage
                )
                new_links, pending_count = scratch.save_counted(new_links)
        if not pending_count:
            return links, components
        links = links.union(new_links)
        compared_ids = components.filter("in_crowd").select("id")


def _with_degrees(
    nodes: DataFrame,
    links: DataFrame,
    threshold: float,
    search: SearchConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Add each node's `links` and `linked_copies` counts, recomputed exactly in dense components."""
    both_directions = F.stack(F.lit(2), "id", "neighbour", "neighbour", "id").alias(
        "id", "neighbour"
    )
    weights = nodes.select(
        F.col("id").alias("neighbour"), F.col("copies").alias("linked_copies")
    )
    weighted_links = links.select(both_directions, F.lit(1).alias("links")).join(
        weights, "neighbour"
    )
    counts = weighted_links.select(
        "id", "links", "linked_copies", F.lit(False).alias("exact")
    )

    dense_nodes, dense_count = scratch.save_counted(nodes.filter("in_crowd"))
    if dense_count:
        exact_counts = crowds.count_intra_component_edges(
            dense_nodes, threshold, search.tile, scratch
        )
        counts = counts.union(exact_counts.withColumn("exact", F.lit(True)))

    def sum_preferring_exact(name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("exact"), F.col(name))), F.sum(name)
        ).alias(name)

    degrees = counts.groupBy("id").agg(
        sum_preferring_exact("links"), sum_preferring_exact("linked_copies")
    )
    node_attributes = nodes.select("id", "content", "copies", "root", "in_crowd")
    return node_attributes.join(degrees, "id", "left").fillna(0)


def _find_projection_neighbours(
    nodes: DataFrame, threshold: float, search: SearchConfig, seed: int
) -> DataFrame:
    """Find candidate edges between vectors with nearby random-hyperplane signatures."""

    def add_signatures(batches: Batches) -> Batches:
        for batch in split_by_dimension(batches):
            vectors = normalize_vectors(batch["vector"])
            rng = np.random.default_rng(seed)
            for projection in range(search.projections):
                sign_bits = vectors @ rng.standard_normal((vectors.shape[1], 64)) > 0
                signatures = (
                    np.packbits(sign_bits, axis=1).view(">i8").ravel().astype(np.int64)
                )
                with_projection = batch.append_column(
                    "projection", pa.repeat(projection, len(batch))
                )
                yield with_projection.append_column("code", pa.array(signatures))

    def compare_within_leaves(batches: Batches) -> Batches:
        for batch in split_by_dimension(batches):
            ids, vectors = batch["id"].to_numpy(), normalize_vectors(batch["vector"])
            run_offsets = find_run_offsets(
                batch["space"].to_numpy(), batch["projection"].to_numpy()
            )
            edges = [
                _find_nearest_candidates(vectors, leaf, leaf, threshold, search)
                for run in np.split(np.arange(len(batch)), run_offsets[1:-1])
                for leaf in np.array_split(run, math.ceil(len(run) / search.leaf))
            ]
            yield _build_edge_batch(ids, edges)

    signature_columns = dict.fromkeys(["projection", "code"], F.lit(None).cast("long"))
    hashed_nodes = nodes.mapInArrow(
        add_signatures, nodes.withColumns(signature_columns).schema
    )
    sort_keys = ["space", "projection", "code", F.xxhash64("id", "projection")]
    sorted_nodes = hashed_nodes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_nodes.mapInArrow(compare_within_leaves, _EDGE_SCHEMA)


def _find_two_hop_neighbours(
    graph: DataFrame,
    nodes: DataFrame,
    threshold: float,
    search: SearchConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Find edges between vectors with a common neighbour that are links or would improve a list."""
    linked_id = F.when(F.col("similarity") >= threshold, F.col("neighbour"))
    similarity_floor = F.when(
        F.count("*") >= search.neighbours, F.min("similarity")
    ).otherwise(-np.inf)
    list_stats = graph.groupBy("id").agg(
        F.least(F.min(linked_id), F.col("id")).alias("first_link"),
        similarity_floor.alias("floor"),
        F.some("crowded").alias("crowded"),
    )
    # Follow `first_link` (the smallest id among a vector and its links) twice to get the pool id.
    pool_lookup = list_stats.select(
        F.col("id").alias("first_link"), F.col("first_link").alias("pool")
    )
    list_stats = scratch.save(
        list_stats.join(pool_lookup, "first_link").drop("first_link")
    )

    member_pairs = F.stack(
        F.lit(3), "id", "id", "id", "neighbour", "neighbour", "id"
    ).alias("id", "member")
    pooled = graph.select(member_pairs).join(list_stats.filter("NOT crowded"), "id")
    members = scratch.save(
        pooled.select("pool", F.col("member").alias("id")).distinct()
    )
    tile_counts = members.groupBy("pool").agg(
        F.ceil(F.count("*") / search.tile).alias("open_tiles")
    )
    with_tile_counts = lookup_join(
        members, scratch.save(tile_counts.filter("open_tiles > 1")), ["pool"], "id"
    ).fillna(1)
    candidates = with_tile_counts.join(
        nodes.join(list_stats.select("id", "floor"), "id"), "id"
    )

    def compare_tile_pairs(batches: Batches) -> Batches:
        for batch in split_by_dimension(rebatch_by_key(batches, "meeting")):
            yield from _compare_candidate_groups(batch, threshold, search)

    return (
        replicate_for_self_join(
            candidates.withColumn("settled_tiles", F.lit(0)), "pool", F.lit(False)
        )
        .select("meeting", "side", "space", "id", "floor", "vector")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "space")
        .mapInArrow(compare_tile_pairs, _EDGE_SCHEMA)
    )


def _compare_candidate_groups(
    batch: pa.RecordBatch, threshold: float, search: SearchConfig
) -> Batches:
    ids = batch["id"].to_numpy()
    similarity_floor = batch["floor"].to_numpy()
    vectors = normalize_vectors(batch["vector"])
    edges = []
    edge_count = 0
    for query_indices, candidate_indices in iter_tile_pair_indices(batch):
        if edge_count >= _EDGES_PER_BATCH:
            yield _build_edge_batch(ids, edges)
            edges, edge_count = [], 0
        src, dst, similarity = _find_nearest_candidates(
            vectors, query_indices, candidate_indices, threshold, search
        )
        keep_mask = (similarity >= threshold) | (similarity > similarity_floor[src])
        edges.append((src[keep_mask], dst[keep_mask], similarity[keep_mask]))
        edge_count += keep_mask.sum()
    yield _build_edge_batch(ids, edges)


def _find_nearest_candidates(
    vectors: np.ndarray,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    threshold: float,
    search: SearchConfig,
) -> _EdgeArrays:
    """Select candidates for each query vector's neighbour list: links, or else the most similar."""
    similarity = vectors[query_indices] @ vectors[candidate_indices].T
    similarity[query_indices[:, None] == candidate_indices] = -np.inf
    is_link = similarity >= threshold
    selected = similarity > -np.inf
    if len(candidate_indices) > search.neighbours:
        selected = is_link | _top_k_mask(similarity, search.neighbours)
    if (over_capacity := is_link.sum(axis=1) > search.max_neighbours).any():
        dissimilarity = np.where(
            is_link[over_capacity], -similarity[over_capacity], -np.inf
        )
        selected[over_capacity] = _top_k_mask(dissimilarity, search.max_neighbours)
    src, dst = np.nonzero(selected)
    return query_indices[src], candidate_indices[dst], similarity[src, dst]


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` largest values in each row."""
    mask = np.zeros(values.shape, bool)
    np.put_along_axis(mask, np.argpartition(values, -k, axis=1)[:, -k:], True, axis=1)
    return mask


def _build_edge_batch(ids: np.ndarray, edges: list[_EdgeArrays]) -> pa.RecordBatch:
    src, dst, similarity = map(np.concatenate, zip(*edges, strict=True))
    return pa.record_batch(
        {"id": ids[src], "neighbour": ids[dst], "similarity": similarity}
    )


def _sample_exact_degrees(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Find each sampled vector's exact number of `links`, and one linked `partner`, by brute force."""
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(max(nodes.count(), 1))) < sample_size
    sample = nodes.filter(is_sampled).limit(sample_size).toArrow().sort_by("space")
    spaces = sample["space"].to_numpy()
    queries_by_space = {}
    for start, stop in pairwise(find_run_offsets(spaces)):
        rows = sample[start:stop]
        queries_by_space[spaces[start]] = rows["id"].to_numpy(), normalize_vectors(
            rows["vector"]
        )
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries_by_space)

    def count_links(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("space")
            spaces = batch["space"].to_numpy()
            for start, stop in pairwise(
                find_run_offsets(spaces, np.arange(len(batch)) // _AUDIT_BLOCK_SIZE)
            ):
                if spaces[start] in broadcast_queries.value:
                    (ids, vectors), rows = (
                        broadcast_queries.value[spaces[start]],
                        batch[start:stop],
                    )
                    is_link = vectors @ normalize_vectors(rows["vector"]).T >= threshold
                    candidate_ids = rows["id"].to_numpy()
                    is_link &= ids[:, None] != candidate_ids
                    columns = [
                        ids,
                        is_link.sum(axis=1),
                        candidate_ids[is_link.argmax(axis=1)],
                    ]
                    yield pa.record_batch(columns, ["id", "links", "partner"])

    partial_counts = nodes.mapInArrow(
        count_links, "id long, links long, partner long"
    ).filter("links > 0")
    aggregations = F.sum("links").alias("links"), F.min("partner").alias("partner")
    return partial_counts.groupBy("id").agg(*aggregations)


def _audit_degrees(links: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add `found` (links so far) and `in_crowd` (certain to be in a dense component) to `ground_truth`."""
    found_links = links.join(F.broadcast(ground_truth), "id", "left_semi").select(
        "id", "neighbour", F.lit(1)
    )
    known_pairs = ground_truth.select(
        "id", F.explode(F.array("id", "partner")), F.lit(0)
    )
    crowded_nodes = (
        links.filter("crowded").selectExpr("id AS neighbour", "true AS near").distinct()
    )
    pairs = (
        found_links.union(known_pairs)
        .toDF("id", "neighbour", "listed")
        .join(crowded_nodes, "neighbour", "left")
    )
    aggregations = F.sum("listed").alias("found"), (F.count("near") > 0).alias(
        "in_crowd"
    )
    return pairs.groupBy("id").agg(*aggregations).join(F.broadcast(ground_truth), "id")


def _estimate_recall(audited: DataFrame) -> float:
    """Return the mean of `found` / `links` inside or outside dense components, whichever is lower."""
    recalls = audited.groupBy("in_crowd").agg(F.avg(F.col("found") / F.col("links")))
    return min([1.0, *(round(recall, 9) for _, recall in recalls.collect())])
