"""Pack tokenized documents into training sequences using minimum bin slack (MBS) bin packing.

Each document is split into full-length chunks and one shorter remainder, which minimizes the number
of splits. Remainders are packed using their length histogram, which stays small for any corpus: a
subset-sum search picks the lengths that best fill a sequence, and that pattern is repeated as often
as the counts allow. Each chunk is then assigned to a sequence by its rank among chunks of the same
length. Full-length chunks are not shuffled.

Some corpora pack poorly with unsplit remainders, for example when many duplicates each leave a
remainder just over half the capacity. Remainders whose best pattern would need too much padding are
concatenated instead, and split again where they cross a sequence boundary.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pestlake.llm.arrays import (
    Batches,
    build_binary_column,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    whole,
)
from pestlake.llm.tokenizing import TOKEN_ID, broadcast_tokenizer
from pestlake.operators.lookups import lookup_join
from pestlake.runtime import ScratchStorage

CAPACITY = 1024
MAX_PADDING = 0.03

# Broadcast each task's starting sequence id for full-length chunks, up to this many tasks.
_BROADCAST_TASKS = 2_000_000

PackingPattern = tuple[list[int], int]
_CHUNK_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize `text`, append `eos_id` to each document, and assign every token to one sequence.

    Returns one row per chunk: `doc_id`, its `start` in the document, `length`, `doc_tokens`, `ids`
    (little-endian uint32), `sequence_id` and `offset`. Sequence ids are contiguous from 0, and each
    sequence is filled from offset 0 without gaps. Every sequence but the last leaves at most the
    fraction `max_padding` of its capacity unused; at 1, remainders are never split.

    Each input row is a separate document, even if its id is duplicated or null. Null text is
    treated as empty and yields only `eos_id`; long text spans as many sequences as needed. Chunks
    of equal length are assigned positions in read order.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch, ids, doc_offsets in get_tokenizer().encode(batches, eos_id):
            yield _chunk_documents(
                whole(batch["doc_id"]), ids, doc_offsets, running_counts
            )

    text = F.make_valid_utf8(F.col("text").cast("string"))
    input_df = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    # Materialize the chunks so their per-task serial numbers stay stable across later failures.
    result_storage = ScratchStorage(spark)
    chunks = result_storage.save(
        input_df.mapInArrow(tokenize_and_chunk, f"{schema}, task long, serial long")
    )
    counts = chunks.groupBy("length", "task").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    counts = result_storage.save(counts.withColumn("earlier", preceding_count))
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())

    rank = F.col("earlier") + F.col("serial")
    is_full = F.col("length") == capacity
    task_offsets = counts.filter(is_full).select("task", "earlier")
    full_chunks = lookup_join(
        chunks.filter(is_full),
        task_offsets,
        ["task"],
        "serial",
        "inner",
        _BROADCAST_TASKS,
    )
    full_chunks = full_chunks.select(
        *_CHUNK_COLUMNS,
        rank.alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )

    remainder_start = capacity * histogram.pop(capacity, 0)
    patterns = find_minimum_slack_patterns(histogram, capacity)
    slots = spark.createDataFrame(
        list(_slots(patterns, remainder_start, capacity, max_padding).items()),
        "length long, slots array<struct<rank: long, each: long, place: long, stride: long>>",
    )
    position_expr = (
        "slot.place + number div slot.each * slot.stride + number % slot.each * length"
    )
    remainders = (
        chunks.filter(~is_full)
        .join(counts, ["length", "task"])
        # Safe to broadcast: the slot table's size depends on the capacity, not the document count.
        .join(F.broadcast(slots), "length")
        .withColumn(
            "slot",
            F.element_at(F.filter("slots", lambda slot: slot["rank"] <= rank), -1),
        )
        .withColumn("number", rank - F.col("slot.rank"))
        .select(*_CHUNK_COLUMNS, F.expr(position_expr).alias("place"))
    )
    return full_chunks.unionByName(_assign_sequences(remainders, capacity))


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, `n_tokens` and chunk start `offsets`.

    Sequences are padded to `capacity`, except those whose length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.lit(np.full(capacity, pad_id, TOKEN_ID).tobytes())
    tokens = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast("binary")
    ids = F.concat(
        tokens, F.substring(padding, 1, (pad_length * TOKEN_ID.itemsize).cast("int"))
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return grouped.select("sequence_id", ids.alias("ids"), "n_tokens", offsets)


def find_minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns as (chunk lengths in a sequence, number of such sequences).

    Each pattern starts with the longest remaining chunk, as long chunks are hardest to fit later.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        lengths = [longest, *_solve_subset_sum(remaining, capacity - longest)]
        remaining[longest] += 1
        pattern_counts = Counter(lengths)
        n_sequences = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        remaining.subtract(
            {length: count * n_sequences for length, count in pattern_counts.items()}
        )
        yield lengths, n_sequences


def _solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Pick the lengths with the largest sum up to `max_sum`, from counts ordered longest first.

    Bit s of `reachable` is set if some subset sums to s. A length usable n times is split into
    groups of 1, 2, 4 and so on (binary decomposition), which can form any count up to n.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    groups = []
    for length, count in length_counts.items():
        usable = min(count, max_sum // length)
        group_size = 1
        while usable and not reachable >> max_sum:
            n_items = min(group_size, usable)
            groups.append((length, n_items, reachable))
            reachable |= reachable << length * n_items & mask
            usable = usable - n_items
            group_size = 2 * group_size
        if reachable >> max_sum:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, n_items, prev_reachable in reversed(groups):
        if not prev_reachable >> total & 1:
            selected += [length] * n_items
            total -= length * n_items
    return selected[::-1]


def _slots(
    patterns: Iterator[PackingPattern], position: int, capacity: int, max_padding: float
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each chunk length to its slots, using global token positions across all sequences.

    A slot is (`rank`, `each`, `place`, `stride`): chunks from `rank` onward are laid out in
    contiguous groups of `each`, starting at `place` and repeating every `stride` tokens.
    """
    slots = defaultdict(list)
    assigned_counts = Counter()
    unpacked_counts = Counter()
    for lengths, n_sequences in patterns:
        if capacity - sum(lengths) > max_padding * capacity:
            unpacked_counts.update(
                {
                    length: per_sequence * n_sequences
                    for length, per_sequence in Counter(lengths).items()
                }
            )
            continue
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots[length].append(
                (assigned_counts[length], per_sequence, position + offset, capacity)
            )
            assigned_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        position += capacity * n_sequences
    for length, count in unpacked_counts.items():
        slots[length].append((assigned_counts[length], 1, position, length))
        position += length * count
    return slots


def _assign_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Convert `place` to a sequence id and offset, splitting chunks at sequence boundaries."""
    remaining_capacity = capacity - F.col("place") % capacity
    skip = F.col("skip")
    split_offsets = F.array_compact(
        F.array(
            F.lit(0), F.when(F.col("length") > remaining_capacity, remaining_capacity)
        )
    )
    position = F.col("place") + skip
    length = F.least(F.col("length") - skip, capacity - position % capacity)
    token_bytes = TOKEN_ID.itemsize
    ids = F.substring(
        "ids", (token_bytes * skip + 1).cast("int"), (token_bytes * length).cast("int")
    )
    return chunks.withColumn("skip", F.explode(split_offsets)).select(
        "doc_id",
        (F.col("start") + skip).alias("start"),
        length.alias("length"),
        "doc_tokens",
        ids.alias("ids"),
        F.call_function("div", position, F.lit(capacity)).alias("sequence_id"),
        (position % capacity).alias("offset"),
    )


def _chunk_documents(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    running_counts: np.ndarray,
) -> pa.RecordBatch:
    """Split documents into chunks, numbered per length from `running_counts` (updated in place)."""
    capacity = len(running_counts) - 1
    doc_lengths = np.diff(doc_offsets)
    chunks_per_doc = -(-doc_lengths // capacity)
    doc_index = offsets_to_row_indices(lengths_to_offsets(chunks_per_doc))
    start = concat_ranges(np.zeros_like(chunks_per_doc), chunks_per_doc) * capacity
    length = np.minimum(doc_lengths[doc_index] - start, capacity)
    counts = np.bincount(length, minlength=len(running_counts))
    serial = np.empty_like(length)
    serial[np.argsort(length, kind="stable")] = concat_ranges(running_counts, counts)
    running_counts += counts
    partition_id = np.full_like(length, TaskContext.get().partitionId())
    columns = [
        doc_ids.take(doc_index),
        start,
        length,
        doc_lengths[doc_index],
        build_binary_column(ids, lengths_to_offsets(length)),
    ]
    return pa.record_batch(
        [*columns, partition_id, serial], [*_CHUNK_COLUMNS, "task", "serial"]
    )
