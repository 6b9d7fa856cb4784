"""Remove passages that already appear in an earlier document.

Most windows in a corpus are unique, and grouping them all would shuffle several times the size of
the text. A count-min sketch therefore first estimates each window's document frequency. It never
undercounts, so grouping only the windows estimated to repeat misses no duplicates.

1. Each block builds a sparse sketch of its own windows. The sketches are summed per shard; the
   merged sketch grows with the corpus and stays distributed.
2. Each block receives flags for its counters that reached two, and emits 128-bit fingerprints for
   the windows whose counters are all flagged. These are grouped exactly.
3. Each block receives flags for the fingerprints seen in an earlier document, and removes those
   windows.

The sketch keys each window by its anchor (minimizer), the minimum hash of its word n-grams. Equal
windows have equal anchors, as do most adjacent windows, which therefore share counters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.llm.arrays import (
    build_binary_column,
    lengths_to_offsets,
    build_list_column,
    concat_ranges,
    find_run_offsets,
)
from pestlake.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    answer,
    select_docs_with_id,
    get_partition_id,
    pack_messages,
    message_schema,
    unpack_senders,
    unpack_field,
)
from pestlake.llm.words import (
    WordOffsets,
    hash_ngrams,
    mix64,
    hash_to_shard,
    sliding_minimum,
)

WINDOW_WORDS = 50
SKETCH_DEPTH = 3
_SHARD_COUNTERS = 1 << 21
_TYPICAL_WORD_BYTES = 6
_COUNTERS_PER_ANCHOR = 4


def remove_duplicate_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    *,
    carry: Sequence[str] = (),
    sketch_width: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `window_size` words that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed`, the
    removed `spans` (zero-based word positions, end exclusive) and the columns named in `carry`.
    Words are removed with their trailing whitespace; all other text is preserved.

    Duplicates are detected on the original input. Repeats within a document, or across rows with
    the same id, are kept. Null texts stay null, texts shorter than a window are unchanged, and rows
    with a null id are dropped. Texts are never split or truncated. The sketch is sized for the
    corpus unless `sketch_width` is given; its width affects performance but never the result.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    carry_aliases = {f"carried_{i}": name for i, name in enumerate(carry)}
    input_df = select_docs_with_id(
        docs, [docs[name].alias(alias) for alias, name in carry_aliases.items()]
    )
    blocks = DocumentBlocks.of(input_df, block_bytes)
    sketch = _Sketch.sized(window_size, blocks.total_bytes, sketch_width)

    partial_sketches = blocks.map(
        partial(_sketch_block, sketch), message_schema("counter", "count")
    )
    counter_flags = answer(partial_sketches, _merge_sketches, message_schema("full"))
    fingerprints = blocks.meet(
        counter_flags,
        partial(_send_fingerprints, sketch, blocks.count // 2 + 1),
        message_schema("high", "low", "first_doc"),
    )
    duplicate_flags = answer(
        fingerprints, _group_fingerprints, message_schema("seen_earlier")
    )
    output_template = input_df.withColumns(
        {
            "n_words": F.lit(None).cast("long"),
            "n_removed": F.lit(None).cast("long"),
            "spans": F.lit(None).cast("array<struct<start: long, end: long>>"),
        }
    )
    deduplicated_df = blocks.meet(
        counter_flags.unionByName(duplicate_flags, allowMissingColumns=True),
        partial(_deduplicate_block, sketch),
        output_template.schema.toNullable(),
    )
    carry_cols = [F.col(alias).alias(name) for alias, name in carry_aliases.items()]
    return deduplicated_df.select(
        "doc_id", "text", "n_words", "n_removed", "spans", *carry_cols
    )


@dataclass(frozen=True)
class _Sketch:
    """Parameters of the count-min sketch."""

    window: int
    anchor_words: int
    width: int

    @classmethod
    def sized(cls, window_size: int, total_bytes: int, width: int | None) -> "_Sketch":
        anchor_words = max(1, window_size * 2 // 5)
        estimated_anchors = (
            total_bytes // _TYPICAL_WORD_BYTES * 2 // (window_size - anchor_words + 2)
        )
        return cls(
            window_size,
            anchor_words,
            width or _COUNTERS_PER_ANCHOR * estimated_anchors + 1,
        )

    def anchors(self, word_hashes: np.ndarray) -> np.ndarray:
        ngram_hashes = hash_ngrams(word_hashes, self.anchor_words)
        return sliding_minimum(ngram_hashes, self.window - self.anchor_words + 1)

    def counters(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's counter in every sketch row, as a flat index into the sketch."""
        rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
        return mix64(mix64(anchors) + rows) % self.width + rows * self.width


class _Windows:
    """The windows of a block, grouped into runs with the same document and anchor."""

    def __init__(self, sketch: _Sketch, block: pa.Table):
        self.length = sketch.window
        self.words = WordOffsets.of(block["text"])
        self._word_hashes = self.words.hashes()
        window_counts = np.maximum(self.words.counts - self.length + 1, 0)
        self._starts = concat_ranges(self.words.bounds[:-1], window_counts)
        self._docs = np.repeat(block["doc_id"].to_numpy(), window_counts)
        anchors = sketch.anchors(self._word_hashes)[self._starts]
        self._runs = find_run_offsets(anchors, self._docs)
        self.counters, self._counter_of_run, self.counts = np.unique(
            sketch.counters(anchors[self._runs[:-1]]).ravel(),
            return_inverse=True,
            return_counts=True,
        )

    def estimated_repeated(self, parcels: pa.Table) -> "_Candidates":
        """Return the windows whose estimated count in the merged sketch is at least two."""
        counter_flags = _collect_flags(parcels, "full")[self._counter_of_run].reshape(
            SKETCH_DEPTH, -1
        )
        is_candidate = np.repeat(counter_flags.all(axis=0), np.diff(self._runs))
        starts = self._starts[is_candidate]
        high = hash_ngrams(self._word_hashes, self.length)[starts]
        low = hash_ngrams(self.words.hashes(seed=1), self.length)[starts]
        return _Candidates(starts, high, low, self._docs[is_candidate])


class _Candidates:
    """Windows sorted and grouped by fingerprint, with the minimum `doc_id` of each group."""

    def __init__(
        self, positions: np.ndarray, high: np.ndarray, low: np.ndarray, docs: np.ndarray
    ):
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        group_offsets = find_run_offsets(high, low)
        self.places = positions[order]
        self.docs = docs[order]
        self.sizes = np.diff(group_offsets)
        self.high = high[group_offsets[:-1]]
        self.low = low[group_offsets[:-1]]
        self.first_doc = np.minimum.reduceat(self.docs, group_offsets[:-1])

    def after_first(self) -> np.ndarray:
        return self.docs > np.repeat(self.first_doc, self.sizes)


def _collect_flags(parcels: pa.Table, field: str) -> np.ndarray:
    """Return the boolean responses from all shards in the block's request order."""
    return unpack_field(parcels.sort_by("sender"), field, np.bool_)


def _sketch_block(sketch: _Sketch, block: pa.Table) -> pa.Table:
    windows = _Windows(sketch, block)
    shard_ids, counters = np.divmod(windows.counters, _SHARD_COUNTERS)
    counts = np.minimum(windows.counts, 2).astype(np.uint8)
    return pack_messages(
        shard_ids,
        get_partition_id(block),
        counter=counters.astype(np.uint32),
        count=counts,
    )


def _merge_sketches(parcels: pa.Table) -> pa.Table:
    counters = unpack_field(parcels, "counter", np.uint32)
    totals = np.bincount(counters, unpack_field(parcels, "count", np.uint8))
    return pack_messages(
        unpack_senders(parcels, "count", np.uint8),
        get_partition_id(parcels),
        full=totals[counters] >= 2,
    )


def _send_fingerprints(
    sketch: _Sketch, shards: int, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    candidates = _Windows(sketch, block).estimated_repeated(parcels)
    shard_ids = hash_to_shard(candidates.high, shards)
    return pack_messages(
        shard_ids,
        get_partition_id(block),
        high=candidates.high,
        low=candidates.low,
        first_doc=candidates.first_doc,
    )


def _group_fingerprints(parcels: pa.Table) -> pa.Table:
    high = unpack_field(parcels, "high", np.uint64)
    low = unpack_field(parcels, "low", np.uint64)
    candidates = _Candidates(
        np.arange(len(high)), high, low, unpack_field(parcels, "first_doc", np.int64)
    )
    seen_earlier = np.empty(len(high), bool)
    seen_earlier[candidates.places] = candidates.after_first()
    return pack_messages(
        unpack_senders(parcels, "high", np.uint64),
        get_partition_id(parcels),
        seen_earlier=seen_earlier,
    )


def _deduplicate_block(sketch: _Sketch, block: pa.Table, parcels: pa.Table) -> pa.Table:
    windows = _Windows(sketch, block)
    words = windows.words
    candidates = windows.estimated_repeated(parcels)
    is_duplicate = candidates.after_first() | np.repeat(
        _collect_flags(parcels, "seen_earlier"), candidates.sizes
    )
    rows, starts, ends = _merge_windows(
        np.sort(candidates.places[is_duplicate]), windows.length, words.bounds
    )

    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
    spans = [starts - words.bounds[rows], ends - words.bounds[rows]]
    remaining_text = _remove_word_spans(words, rows, starts, ends, span_offsets)
    columns = {name: block[name] for name in block.column_names if name != "block"} | {
        "text": pc.if_else(block["text"].is_valid(), remaining_text, None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": build_list_column(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
    }
    return pa.table(columns)


def _merge_windows(
    starts: np.ndarray, window_size: int, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows that overlap or touch, returning each span's row, start and end."""
    rows = np.searchsorted(row_offsets, starts, side="right") - 1
    cumulative_gaps = np.cumsum(np.diff(starts, prepend=starts[:1]) > window_size)
    run_offsets = find_run_offsets(rows, cumulative_gaps)
    return (
        rows[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        starts[run_offsets[1:] - 1] + window_size,
    )


def _remove_word_spans(
    words: WordOffsets,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[rows + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    text_offsets = (
        words.byte_bounds - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return build_binary_column(words.data[keep_mask], text_offsets).view(pa.string())
