"""Distributed connected components using the star operations of Kiveris et al. (2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.llm.arrays import Batches
from pestlake.operators.lookups import salted_join
from pestlake.runtime import ScratchStorage

EDGES_PER_BATCH = 1 << 20


def connected_components(
    edges: DataFrame,
    result_storage: ScratchStorage,
    links_per_step: int = EDGES_PER_BATCH,
) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its component, saved to `result_storage`.

    `edges` has two id columns. Nodes that are their own root are omitted.

    In each iteration, every task contracts its edges to stars, then each edge is redirected to its
    root's root. Edges are partitioned by their larger endpoint, which has at most one edge per
    upstream task, so the centre of a large star does not become a hot key. The number of iterations
    is logarithmic in the length of the longest path.
    """

    def contract_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= links_per_step:
                yield _contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield _contract_to_stars(buffer)

    schema = "node long, root long"
    with ScratchStorage(edges.sparkSession) as scratch:
        edges = edges.mapInArrow(contract_partition, schema)
        while True:
            partitioned_df = edges.repartition("node").sortWithinPartitions("node")
            edges = scratch.save(partitioned_df.mapInArrow(contract_partition, schema))
            if _is_star_forest(edges):
                return result_storage.save(edges)
            parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
            joined_df = salted_join(edges, parents, ["root"], "node")
            edges = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes` - 1."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [col.to_numpy() for col in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every leaf has exactly one edge and no node is both a leaf and a root."""
    roles = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("id", "leaf")
    )
    degrees = roles.groupBy("id").agg(
        F.sum("leaf").alias("leaf"), F.count("*").alias("links")
    )
    return degrees.filter("leaf > 0 AND links > 1").count() == 0
