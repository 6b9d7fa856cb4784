"""Shingling and an exact Jaccard similarity join within one task, using Voronoi partitioning.

Jaccard distance is a metric, so if x is nearest to pivot i, y is nearest to pivot j, and the two
are within r of each other, then x is at most 2r further from j than from i. Replicating the sets
within that margin to the cell of j co-locates every such pair, so cells can be joined separately.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from pestlake.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from pestlake.llm.components import find_component_roots
from pestlake.llm.words import WordOffsets, hash_ngrams

# Split a region into cells only if at most this fraction of its pairs remains to be compared.
MAX_SPLIT_RATIO = 0.75

_ROUNDING_MARGIN = 1e-9
_MATRIX_CELLS = 1 << 21
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class JoinConfig:
    """Match criteria, pivots per split, and whether to keep all edges within a component."""

    shingle_words: int
    threshold: Fraction
    pivots: int
    all_links: bool


def build_shingle_sets(
    texts: ArrowColumn, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and their offsets, ignoring ASCII case.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = WordOffsets.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = np.zeros_like(word_hashes)
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    shingle_hashes[: len(ngram_hashes)] = ngram_hashes
    for count in np.unique(
        words.counts[(words.counts > 0) & (words.counts < shingle_size)]
    ):
        starts = words.bounds[:-1][words.counts == count]
        short_text_hashes = word_hashes[
            concat_ranges(starts, np.full_like(starts, count))
        ]
        shingle_hashes[starts] = hash_ngrams(short_text_hashes, count)[
            ::count
        ] + np.uint64(count)

    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = shingle_hashes[concat_ranges(words.bounds[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices = find_run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def assign_voronoi_cells(distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a cell membership mask with one row per pivot and one column per set.

    A set is replicated only to cells before its own, since each pair needs just one comparison.
    """
    margin = 2 * float(1 - threshold) + _ROUNDING_MARGIN
    within_margin = distances - distances.min(axis=0) <= margin
    return within_margin & (
        np.arange(len(distances))[:, None] <= distances.argmin(axis=0)
    )


class Region:
    """A collection of shingle sets, indexed from 0, and the similarity edges found among them."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, config: JoinConfig):
        self._rules = config
        self._sizes = np.diff(offsets)
        _, shingle_ids, doc_freq = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        self._width = len(doc_freq)
        self._columns = shingle_ids[is_shared]
        self._bounds = lengths_to_offsets(is_shared)[offsets - offsets[0]]
        self._pairs = [np.empty((2, 0), np.int64)]
        self.group = np.arange(len(self._sizes))

    def join(self, members: np.ndarray) -> None:
        """Run a similarity self-join on `members`, which should be in random order."""
        pending = [members]
        while pending:
            members = pending.pop()
            pivots, rest = np.split(members, [self._rules.pivots])
            distances, _ = self.compare(pivots, members)
            if not self._is_open(rest):
                continue
            cell_masks = assign_voronoi_cells(
                distances[:, len(pivots) :], self._rules.threshold
            )
            cells = [rest[mask] for mask in cell_masks if self._is_open(rest[mask])]
            if (
                sum(len(cell) ** 2 for cell in cells)
                <= MAX_SPLIT_RATIO * len(rest) ** 2
            ):
                pending += cells
            else:
                largest_component = np.bincount(self.group[rest]).argmax()
                self.link(rest[self.group[rest] != largest_component], rest)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record the edges between two large lists of sets, comparing them in batches."""
        for batch in np.array_split(
            left, len(left) * len(right) // _PAIR_BATCH_SIZE + 1
        ):
            self.compare(batch, right)

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record edges between two lists of sets and return Jaccard distances and a match mask."""
        intersection = self._overlaps(left, right)
        union = self._sizes[left][:, None] + self._sizes[right] - intersection
        threshold = self._rules.threshold
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        left_indices, right_indices = np.nonzero(is_match)
        pairs = np.stack([left[left_indices], right[right_indices]])
        if self._rules.all_links:
            self._pairs.append(pairs)
        else:
            self.group = find_component_roots(len(self.group), *self.group[pairs])[
                self.group
            ]
        return 1 - intersection / union, is_match

    def links(self) -> np.ndarray:
        """Return a 2 x N array of set indices: all edges, or each set with its component root."""
        pairs = np.hstack(
            [*self._pairs, np.stack([np.arange(len(self.group)), self.group])]
        )
        return pairs[:, pairs[0] != pairs[1]]

    def _is_open(self, members: np.ndarray) -> bool:
        """Return whether `members` span multiple components and so still need comparing."""
        return len(members) > 1 and np.ptp(self.group[members]) > 0

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying binary matrices of bounded size."""
        entries = [self._entries(left), self._entries(right)]
        present = np.zeros((2, self._width), bool)
        present[0, entries[0][1]] = present[1, entries[1][1]] = True
        is_shared = present.all(axis=0)
        column_map = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
        width = is_shared.sum()

        intersection = np.zeros((len(left), len(right)), np.int64)
        step = _MATRIX_CELLS // (len(left) + len(right)) + 1
        for start in range(0, width, step):
            matrices = [
                np.zeros((n, min(step, width - start)), np.float32)
                for n in intersection.shape
            ]
            for matrix, (rows, columns) in zip(matrices, entries, strict=True):
                columns = column_map[columns] - start
                in_block = (columns >= 0) & (columns < step)
                matrix[rows[in_block], columns[in_block]] = 1
            intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
        return np.where(left[:, None] == right, self._sizes[right], intersection)

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds[members]
        counts = self._bounds[members + 1] - starts
        return (
            np.repeat(np.arange(len(members)), counts),
            self._columns[concat_ranges(starts, counts)],
        )
