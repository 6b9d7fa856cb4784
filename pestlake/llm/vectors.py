"""Embeddings as matrices, for work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pestlake.llm.arrays import ArrowColumn, Batches, find_run_offsets, whole


def split_by_dimension(batches: Batches) -> Batches:
    """The rows of each batch in their order, apart for each length of `vector`."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            yield batch.filter(pc.equal(lengths, length))


def normalize_vectors(column: ArrowColumn) -> np.ndarray:
    """Non-zero vectors of one length as rows of length 1, in double precision."""
    vectors = (
        whole(column).flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    # Scaling first keeps the squares of huge and tiny components in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def iter_tile_pair_indices(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each side of each `meeting`, the numbers of its rows and of those that they meet."""
    side = rows["side"].to_numpy()
    for start, stop in pairwise(
        find_run_offsets(rows["meeting"].to_numpy(), rows["space"].to_numpy())
    ):
        members = np.arange(start, stop)
        sides = side[start:stop]
        left = members[sides <= 0]
        right = members[sides >= 0]
        yield from [(left, right), (right, left)] if sides.any() else [(left, right)]
