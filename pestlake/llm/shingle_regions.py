"""Candidate generation for the Jaccard join: small regions such that every similar pair shares one.

Nearly all documents are at distance 1 from any sample of pivots, so Voronoi partitioning would
replicate the whole corpus to every cell. Instead, each shingle is represented by one document that
contains it, its pivot, and a document is assigned to the regions of its rarest shingles' pivots.
Enough shingles are used that any similar document must share one (prefix filtering). For most
documents these shingles are unique to the document, so it is assigned to no region.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pestlake.llm.arrays import (
    build_binary_column,
    lengths_to_offsets,
    build_list_column,
    offsets_to_row_indices,
    find_run_offsets,
)
from pestlake.llm.blocks import (
    DocumentBlocks,
    answer,
    get_partition_id,
    pack_messages,
    message_schema,
    unpack_senders,
    unpack_field,
)
from pestlake.llm.voronoi import JoinConfig, build_shingle_sets
from pestlake.llm.words import mix64, hash_to_shard


def assign_regions(blocks: DocumentBlocks, rules: JoinConfig) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `regions` for each row.

    `text` and the shingle set's `digest` are populated only for rows with at least one region.
    """
    counts = blocks.map(
        partial(_count_shingles, rules, blocks.count // 2 + 1),
        message_schema("key", "holders", "first"),
    )
    shingle_ranks = answer(counts, _rank_shingles, message_schema("frequency", "pivot"))
    schema = (
        "doc_id long, n_shingles long, regions array<long>, digest binary, text string"
    )
    return blocks.meet(shingle_ranks, partial(_choose_regions, rules), schema)


class _BlockShingles:
    """The shingle sets of a block, with their entries sorted and grouped by hash."""

    def __init__(self, rules: JoinConfig, block: pa.Table):
        self.hashes, self.bounds = build_shingle_sets(
            block["text"], rules.shingle_words
        )
        order = np.argsort(self.hashes)
        sorted_hashes = self.hashes[order]
        self.rows = offsets_to_row_indices(self.bounds)[order]
        self.groups = find_run_offsets(sorted_hashes)
        self.distinct = sorted_hashes[self.groups[:-1]]

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set. Equal sets have equal digests."""
        prefix_sums = np.zeros((len(self.hashes) + 1, 2), np.uint64)
        np.cumsum(self.hashes, out=prefix_sums[1:, 0])
        np.cumsum(mix64(self.hashes), out=prefix_sums[1:, 1])
        set_sums = np.diff(prefix_sums[self.bounds], axis=0)
        return build_binary_column(set_sums.ravel(), 2 * np.arange(len(self.bounds)))


def _count_shingles(rules: JoinConfig, shards: int, block: pa.Table) -> pa.Table:
    """Emit each shingle's document count within the block, sharded by hash.

    Truncated hashes are safe here: a collision can enlarge a region but never loses a pair.
    """
    shingles = _BlockShingles(rules, block)
    doc_hashes = mix64(block["doc_id"].to_numpy().view(np.uint64)).astype(np.uint16)
    return pack_messages(
        hash_to_shard(shingles.distinct, shards),
        get_partition_id(block),
        key=shingles.distinct.astype(np.uint32),
        holders=np.minimum(np.diff(shingles.groups), 255).astype(np.uint8),
        first=np.minimum.reduceat(doc_hashes[shingles.rows], shingles.groups[:-1]),
    )


def _rank_shingles(parcels: pa.Table) -> pa.Table:
    """Reply with each shingle's log2 document frequency, and the pivot of each shared shingle."""
    keys = unpack_field(parcels, "key", np.uint32)
    senders = unpack_senders(parcels, "key", np.uint32)
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    group_offsets = find_run_offsets(packed >> 32)
    doc_counts = np.add.reduceat(
        unpack_field(parcels, "holders", np.uint8)[order], group_offsets[:-1], dtype=int
    )
    pivot_candidates = senders << 16 | unpack_field(parcels, "first", np.uint16)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = offsets_to_row_indices(group_offsets)
    log_freq = (np.frexp(doc_counts)[1] - 1).astype(np.uint8)[group_ids]
    pivots = np.minimum.reduceat(pivot_candidates[order], group_offsets[:-1])[
        group_ids[log_freq > 0]
    ]
    pivot_col = build_binary_column(
        pivots, lengths_to_offsets(log_freq > 0)[find_run_offsets(senders)]
    )
    return pack_messages(
        senders, get_partition_id(parcels), frequency=log_freq
    ).append_column("pivot", pivot_col)


def _choose_regions(rules: JoinConfig, block: pa.Table, parcels: pa.Table) -> pa.Table:
    shingles = _BlockShingles(rules, block)
    parcels = parcels.sort_by("sender")
    log_freq = unpack_field(parcels, "frequency", np.uint8)
    doc_counts = np.diff(shingles.groups)
    is_shared = log_freq > 0
    rows = shingles.rows[np.repeat(is_shared, doc_counts)]
    pivots = np.repeat(unpack_field(parcels, "pivot", np.int64), doc_counts[is_shared])
    rarest_first = np.lexsort(
        (pivots, np.repeat(log_freq[is_shared], doc_counts[is_shared]), rows)
    )
    rows = rows[rarest_first]
    pivots = pivots[rarest_first]

    # A similar set shares at least `min_overlap` shingles, so one precedes the last `min_overlap - 1`.
    set_sizes = np.diff(shingles.bounds)
    min_overlap = -(
        -set_sizes * rules.threshold.numerator // rules.threshold.denominator
    )
    suffix_lengths = np.cumsum(np.bincount(rows, minlength=len(block)))[
        rows
    ] - np.arange(len(rows))
    in_prefix = suffix_lengths >= min_overlap[rows]
    rows, pivots = rows[in_prefix], pivots[in_prefix]

    order = np.lexsort((pivots, rows))
    unique_indices = order[find_run_offsets(rows[order], pivots[order])[:-1]]
    region_counts = np.bincount(rows[unique_indices], minlength=len(block))
    columns = {
        "doc_id": block["doc_id"],
        "n_shingles": set_sizes,
        "regions": build_list_column(
            pivots[unique_indices], lengths_to_offsets(region_counts)
        ),
        "digest": pc.if_else(region_counts > 0, shingles.digests(), None),
        "text": pc.if_else(region_counts > 0, block["text"], None),
    }
    return pa.table(columns)
