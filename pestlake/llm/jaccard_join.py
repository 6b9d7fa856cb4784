"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. `shingle_regions` assigns candidate documents to overlapping regions, and documents with
   identical shingle sets are deduplicated to one representative.
2. A region too large for one task is recursively partitioned into the Voronoi cells of a few pivot
   documents, replicating documents near a cell boundary. A region that pivots cannot split falls
   back to a tiled self-join across as many tasks as needed.
3. Each task finishes the recursion locally (`voronoi`), and the resulting edges are merged into
   connected components.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.llm.arrays import (
    Batches,
    lengths_to_offsets,
    rebatch_by_size,
    build_list_column,
    find_run_offsets,
    rebatch_by_key,
)
from pestlake.llm.blocks import BLOCK_BYTES, DocumentBlocks, select_docs_with_id
from pestlake.llm.components import connected_components
from pestlake.llm.shingle_regions import assign_regions
from pestlake.llm.tiling import replicate_for_self_join
from pestlake.llm.voronoi import (
    MAX_SPLIT_RATIO,
    JoinConfig,
    Region,
    build_shingle_sets,
    assign_voronoi_cells,
)
from pestlake.operators.lookups import lookup_join, salted_join
from pestlake.runtime import ScratchStorage

SHINGLE_WORDS = 5
THRESHOLD = 0.75
PIVOTS = 8

# A document's weight is its shingle count plus a constant, which bounds tile size and row count.
TILE_WEIGHT = 1 << 20
DOCUMENT_WEIGHT = 1 << 10

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of `join_similar_documents`.

    `members` has one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component) and `representative` (the smallest id with the same shingle set).

    With `all_links`, `links` holds the `left` and `right` ids of each matching pair of
    representatives, and `members` also has `n_links`, the number of directly matching documents.
    """

    members: DataFrame
    links: DataFrame | None


def join_similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    all_links: bool = False,
    pivots: int = PIVOTS,
    tile_weight: int = TILE_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityJoinResult:
    """Match documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles cover the whole `text`, with ASCII letters lowercased; a text shorter than a shingle
    becomes a single shingle. Null and blank texts have an empty set and match nothing. Rows that
    share a `doc_id` are all retained in the same component. Rows with a null id are dropped.

    Components are exact with or without `all_links`. Without it, documents already known to be
    connected are not compared, which avoids quadratic cost on large clusters of near-duplicates.
    `pivots`, `tile_weight` and `block_bytes` affect only performance, never the result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, pivots) < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and words and pivots at least 1"
        )
    rules = JoinConfig(
        shingle_words, Fraction(threshold).limit_denominator(), pivots, all_links
    )
    result_storage = ScratchStorage(docs.sparkSession)
    with ScratchStorage(docs.sparkSession) as scratch:
        doc_regions = scratch.save(
            assign_regions(
                DocumentBlocks.of(select_docs_with_id(docs), block_bytes), rules
            )
        )
        shingle_sets = scratch.save(
            doc_regions.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("id"),
                F.count("*").alias("copies"),
                (F.min("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
                F.first("regions").alias("regions"),
                F.first("text").alias("text"),
            )
        )
        edges = _RecursivePartitioner(shingle_sets, rules, tile_weight, scratch).links()
        edges = (
            result_storage.save(edges.distinct()) if all_links else scratch.save(edges)
        )

        doc_digests = doc_regions.select("doc_id", "n_shingles", "digest")
        members = scratch.save(
            lookup_join(
                doc_digests, shingle_sets.select("digest", "id"), ["digest"], "doc_id"
            )
        )
        duplicate_edges = members.filter("doc_id != id").select("id", "doc_id")
        roots = connected_components(edges.union(duplicate_edges), scratch).toDF(
            "doc_id", "root"
        )
        members = members.join(roots, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.coalesce("id", "doc_id").alias("representative"),
        )
        if not all_links:
            return SimilarityJoinResult(result_storage.save(members), None)
        return SimilarityJoinResult(
            result_storage.save(_with_edge_counts(members, shingle_sets, edges)), edges
        )


class _RecursivePartitioner:
    """Recursively partitions regions until each fits in one task.

    Each member row has `region`, `id`, `weight` and `group` columns. `group` is the id of a
    document the member is known to be connected to, initially its own.
    """

    def __init__(
        self,
        shingle_sets: DataFrame,
        rules: JoinConfig,
        tile_weight: int,
        scratch: ScratchStorage,
    ):
        self._sets = shingle_sets
        self._rules = rules
        self._scratch = scratch
        self._tile_weight = tile_weight

    def links(self) -> DataFrame:
        """Return (`left`, `right`) edges: all of them, or enough to connect each component."""
        members = self._sets.select(
            F.explode("regions").alias("region"),
            "id",
            "weight",
            F.col("id").alias("group"),
        )
        tile_pairs, edges = [], []
        while True:
            region_sizes = self._scratch.save(
                members.groupBy("region")
                .agg(
                    self._tiles(F.sum("weight")).alias("tiles"),
                    _is_open().alias("open"),
                )
                .filter("open")
            )
            members = lookup_join(
                members, region_sizes.drop("open"), ["region"], "id", "inner"
            )
            single_tile = members.filter("tiles = 1")
            tile_pairs.append(
                single_tile.select(F.col("region").alias("meeting"), F.lit(0), "id")
            )
            if region_sizes.filter("tiles > 1").count() == 0:
                break
            assignments = self._scratch.save(self._place(members.filter("tiles > 1")))
            edges.append(assignments.select("id", F.explode("linked")))
            members, unsplit = self._part(assignments.filter(F.size("cells") > 0))
            tile_pairs.append(self._tile(unsplit))

        edges.append(
            self._meet(
                reduce(DataFrame.union, tile_pairs).toDF("meeting", "side", "id")
            )
        )
        pairs = reduce(DataFrame.union, edges).toDF("a", "b").filter("a != b")
        return pairs.select(
            F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")
        )

    def _tiles(self, weight: Column) -> Column:
        return F.ceil(weight / self._tile_weight)

    def _with_text(self, df: DataFrame) -> DataFrame:
        return df.join(self._sets.select("id", "text"), "id")

    def _place(self, members: DataFrame) -> DataFrame:
        """Assign members to cells, tile by tile, using pivots sampled from their region."""
        sample_hash = F.xxhash64("id", "region")
        sampled = members.groupBy(
            "region", "tiles", F.pmod(sample_hash, F.lit(self._rules.pivots))
        ).agg(F.min_by("id", sample_hash).alias("id"))
        all_tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
        pivots = sampled.select(
            "region", "id", all_tile_ids, F.lit(True).alias("is_pivot")
        )
        tile_id = F.pmod(F.xxhash64("id"), F.col("tiles"))
        members = members.withColumns({"tile": tile_id, "is_pivot": F.lit(False)})
        rules = self._rules
        return (
            self._with_text(members.unionByName(pivots, allowMissingColumns=True))
            .groupBy("region", "tile")
            .applyInArrow(
                lambda tile: _assign_tile_cells(rules, tile),
                "region long, id long, weight long, group long, linked array<long>, "
                "cells array<long>",
            )
        )

    def _part(self, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split regions where cells save enough comparisons; return split and unsplit members."""
        cell_members = assignments.select(
            "*", F.posexplode("cells").alias("copy", "cell")
        )
        cell_stats = cell_members.groupBy("region", "cell").agg(
            F.when(_is_open(), F.pow(F.count("*"), 2)).otherwise(0).alias("pairs"),
            F.count_if(F.col("copy") == 0).alias("members"),
        )
        should_split = F.sum("pairs") <= MAX_SPLIT_RATIO * F.pow(F.sum("members"), 2)
        split_flags = self._scratch.save(
            cell_stats.groupBy("region").agg(should_split.alias("simpler"))
        )
        split = lookup_join(
            cell_members, split_flags.filter("simpler"), ["region"], "id", "inner"
        )
        split = split.withColumn("region", F.xxhash64("region", "cell"))
        unsplit = lookup_join(
            assignments, split_flags.filter("NOT simpler"), ["region"], "id", "inner"
        )
        columns = ["region", "id", "weight", "group"]
        return split.select(columns), unsplit.select(columns)

    def _tile(self, members: DataFrame) -> DataFrame:
        """Generate each region's tile pairs, skipping pairs entirely within its largest group."""
        groups = members.groupBy("region", "group").agg(F.sum("weight").alias("weight"))
        tile_counts = groups.groupBy("region").agg(
            F.max_by("group", "weight").alias("largest"),
            self._tiles(F.max("weight")).alias("settled_tiles"),
            self._tiles(F.sum("weight") - F.max("weight")).alias("open_tiles"),
        )
        with_tile_counts = lookup_join(
            members, self._scratch.save(tile_counts), ["region"], "id", "inner"
        )
        tile_pairs = replicate_for_self_join(
            with_tile_counts, "region", F.col("group") == F.col("largest")
        )
        return tile_pairs.select("meeting", "side", "id")

    def _meet(self, tile_pairs: DataFrame) -> DataFrame:
        partitioned_df = self._with_text(tile_pairs).repartition("meeting")
        sorted_df = partitioned_df.sortWithinPartitions("meeting", F.xxhash64("id"))
        return sorted_df.mapInArrow(
            partial(_join_tile_pairs, self._rules), "a long, b long"
        )


def _is_open() -> Column:
    return F.min("group") != F.max("group")


def _assign_tile_cells(rules: JoinConfig, tile: pa.Table) -> pa.Table:
    """Compute each member's group, `linked` pivots and Voronoi `cells`.

    Pivots get no cell because they have already been compared with every member.
    """
    tile = tile.sort_by(
        [("is_pivot", "descending"), ("id", "ascending"), ("text", "ascending")]
    )
    ids = tile["id"].to_numpy()
    pivots, members = np.split(
        np.arange(len(tile)), [tile["is_pivot"].to_numpy().sum()]
    )
    region = Region(*build_shingle_sets(tile["text"], rules.shingle_words), rules)
    # Derive group ids from the pivots alone so that they are consistent across tiles.
    region.compare(pivots, pivots)
    pivot_group_ids = ids[region.group[pivots]]
    distance, is_match = region.compare(pivots, members)
    in_cell = assign_voronoi_cells(distance, rules.threshold) & ~np.isin(
        ids[members], ids[pivots]
    )

    member_rows = tile[len(pivots) :]
    group = member_rows["group"].to_numpy()
    if not rules.all_links:
        group = np.where(
            is_match.any(axis=0), pivot_group_ids[is_match.argmax(axis=0)], group
        )
    columns = {name: member_rows[name] for name in ("region", "id", "weight")} | {
        "group": group,
        "linked": build_list_column(
            ids[np.nonzero(is_match.T)[1]], lengths_to_offsets(is_match.sum(axis=0))
        ),
        "cells": build_list_column(
            np.nonzero(in_cell.T)[1], lengths_to_offsets(in_cell.sum(axis=0))
        ),
    }
    return pa.table(columns)


def _join_tile_pairs(rules: JoinConfig, batches: Batches) -> Batches:
    """Self-join each region or tile (side 0), or join a pair of tiles (sides -1 and 1)."""
    bounded_batches = (
        batch
        for table in rebatch_by_size(batches, "text", _BATCH_BYTES)
        for batch in table.to_batches()
    )
    for rows in rebatch_by_key(bounded_batches, "meeting"):
        hashes, offsets = build_shingle_sets(rows["text"], rules.shingle_words)
        ids = rows["id"].to_numpy()
        sides = rows["side"].to_numpy()
        edges = []
        for start, stop in pairwise(find_run_offsets(rows["meeting"].to_numpy())):
            region = Region(
                hashes[offsets[start] : offsets[stop]], offsets[start : stop + 1], rules
            )
            if (side := sides[start:stop]).any():
                region.link(np.flatnonzero(side < 0), np.flatnonzero(side > 0))
            else:
                region.join(np.arange(stop - start))
            edges.append(ids[start + region.links()])
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def _with_edge_counts(
    members: DataFrame, shingle_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    copy_counts = shingle_sets.select(F.col("id").alias("other"), "copies")
    endpoints = F.stack(F.lit(2), "left", "right", "right", "left").alias(
        "representative", "other"
    )
    neighbor_counts = (
        edges.select(endpoints)
        .join(copy_counts, "other")
        .select("representative", "copies")
    )
    duplicate_counts = shingle_sets.select("id", F.col("copies") - 1)
    degrees = (
        neighbor_counts.union(duplicate_counts)
        .groupBy("representative")
        .agg(F.sum("copies").alias("n_links"))
    )
    with_degrees = salted_join(members, degrees, ["representative"], "doc_id")
    return with_degrees.select(
        *members.columns, F.zeroifnull("n_links").alias("n_links")
    )
