"""Byte-level BPE in Spark expressions, for vocabularies given as ranked byte strings.

Each task groups several megabytes of documents into one row that holds their distinct words. BPE
merges run once per distinct word, and the documents are reassembled from the results, so no text
is shuffled. Common words that nearly every task would see are encoded once up front and cached.

Only pre-tokenization runs in Python, whose Unicode tables are as recent as those of the common
tokenizers, while the JVM's may be years older.
"""

import base64
import heapq
import json
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.llm.arrays import (
    Batches,
    lengths_to_offsets,
    rebatch_by_size,
    to_bytes_and_offsets,
    build_list_column,
    whole,
)
from pestlake.llm.expressions import concat_pieces, let
from pestlake.llm.tokenizing import decode_strings, split_chunks

Ranks = Mapping[bytes, int]

# The split pattern that the byte-level rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The Spark merge expression is quadratic in word length. Longer words are pre-split into tokens.
LONG_WORD_BYTES = 256

GROUP_BYTES = 16 << 20
_BATCH_BYTES = 1 << 20
_CHUNKS_PER_BATCH = 1 << 14

# Sample fraction and size limits for the common-word cache.
_COMMON_SHARE = 1 / 8
_COMMON_TEXT_BYTES = 128 << 20
_MAX_COMMON_WORDS = 1_500_000
_MAX_COMMON_WORD_BYTES = 24

_WORDS_SCHEMA = "words array<struct<done: boolean, parts: array<int>>>"
_DOCS_SCHEMA = "docs array<struct<doc_id: long, words: array<int>>>"

# Each word part is an integer with three bit fields: the rank of its merge with the next part, its
# starting byte offset, and its token rank. The minimum value therefore identifies the next merge.
_FIELD_BITS = 20
_NO_RANK = (1 << _FIELD_BITS) - 1
_MERGE_RANK_SHIFT = 2 * _FIELD_BITS
_HASH_MULTIPLIER = 40_503


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` vocabulary file, which has one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Tokenize `text` and return `doc_id` and token `ids` for every row, regardless of its id.

    Each match of `SPLIT_PATTERN` is encoded independently, and there are no special tokens. Null or
    empty text yields no ids. Texts and words are never truncated. `group_bytes` affects only
    performance, not the result.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary must rank every single byte")
    if max(ranks.values()) >= _NO_RANK:
        raise ValueError(f"ranks must be below {_NO_RANK}")
    text_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    word_token_ids = _merge_words(F.col("words"), ranks)
    word_cache = _build_word_cache(text_df, dict(ranks), word_token_ids, group_bytes)
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), word_cache)
    )

    def group_docs(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", group_bytes):
            yield _build_group_row(batch, *broadcast_lookups.value)
            pa.default_memory_pool().release_unused()

    def assemble_docs(encoded_words: Column) -> Column:
        def assemble_doc(doc: Column) -> Column:
            ids = F.flatten(
                F.transform(doc["words"], lambda word_idx: encoded_words[word_idx])
            )
            return F.struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return F.transform("docs", assemble_doc)

    groups_df = text_df.mapInArrow(group_docs, f"{_WORDS_SCHEMA}, {_DOCS_SCHEMA}")
    return groups_df.select(F.inline(let(word_token_ids, assemble_docs)))


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes using this vocabulary. Null input returns null."""
    pieces = {rank: piece for piece, rank in ranks.items()}
    return concat_pieces(
        ids, (pieces.get(rank, b"") for rank in range(max(pieces) + 1))
    )


def _build_word_cache(
    text_df: DataFrame, ranks: Ranks, word_token_ids: Column, group_bytes: int
) -> pa.Table:
    """Build a `word` to `ids` cache of all tokens and common words, so groups skip merging them."""
    token_ids = pa.array([[rank] for rank in ranks.values()], pa.list_(pa.int32()))
    tokens = pa.table({"word": list(ranks), "ids": token_ids})
    text_bytes = text_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if text_bytes <= group_bytes:
        return tokens

    def extract_distinct_words(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", group_bytes):
            chunks, _ = _dictionary_encode_chunks(batch)
            yield pa.record_batch(
                {"word": _split_words(chunks.dictionary, ranks).values.unique()}
            )

    def group_words(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "word", group_bytes):
            words = batch["word"].unique()
            yield _to_single_row_batch(
                words=_init_word_parts(words, ranks, tokens), word=words
            )

    common_df = (
        text_df.sample(min(_COMMON_SHARE, _COMMON_TEXT_BYTES / text_bytes), seed=0)
        .mapInArrow(extract_distinct_words, "word binary")
        .filter(F.length("word") <= _MAX_COMMON_WORD_BYTES)
        .repartition(text_df.sparkSession.sparkContext.defaultParallelism, "word")
        .mapInArrow(group_words, f"{_WORDS_SCHEMA}, word array<binary>")
        .select(F.inline(F.arrays_zip("word", word_token_ids.alias("ids"))))
        .limit(_MAX_COMMON_WORDS)
    )
    return pa.concat_tables(
        [tokens, common_df.toArrow().cast(tokens.schema)]
    ).combine_chunks()


def _merge_words(words: Column, ranks: Ranks) -> Column:
    """Return the token ids of each word. `parts` holds final ids if `done`, otherwise byte ranks.

    Spark map lookups are linear scans, so the literal rank map is hash-bucketed into small maps.
    Within a bucket, the left part of a pair uniquely determines the right.
    """
    mask = (1 << max(ranks.values()).bit_length()) - 1
    buckets: list[list[dict]] = [[] for _ in range(mask + 1)]
    for piece, rank in ranks.items():
        for split_idx in range(1, len(piece)):
            left, right = ranks.get(piece[:split_idx]), ranks.get(piece[split_idx:])
            if left is not None and right is not None:
                buckets[(left * _HASH_MULTIPLIER ^ right) & mask].append(
                    {"k": left, "v": rank}
                )

    def parse_buckets(buckets_json: Column) -> Column:
        entries = F.from_json(buckets_json, "array<array<struct<k: long, v: long>>>")
        return F.transform(entries, lambda bucket: F.map_from_entries(bucket))

    def encode_words(rank_table: Column) -> Column:
        def lookup_merge_rank(left: Column, right: Column) -> Column:
            bucket = rank_table[
                (left * _HASH_MULTIPLIER).bitwiseXOR(right).bitwiseAND(mask)
            ]
            return F.shiftleft(
                F.coalesce(bucket[left], F.lit(_NO_RANK)), _MERGE_RANK_SHIFT
            )

        def encode_word(word: Column) -> Column:
            merged = let(
                word["parts"], lambda parts: _merge_word(parts, lookup_merge_rank)
            )
            return F.when(word["done"], word["parts"]).otherwise(merged)

        return F.transform(words, encode_word)

    # A single JSON string is much faster to send with each task than the equivalent nested table.
    return let(
        let(F.lit(json.dumps(buckets, separators=(",", ":"))), parse_buckets),
        encode_words,
    )


def _merge_word(
    word: Column, lookup_merge_rank: Callable[[Column, Column], Column]
) -> Column:
    """Merge the lowest-ranked pair of adjacent parts, leftmost first, until no merges remain."""

    def get_token_rank(part: Column) -> Column:
        return part.bitwiseAND(_NO_RANK)

    def init_part(rank: Column, offset: Column) -> Column:
        fields = F.shiftleft(offset, _FIELD_BITS).bitwiseOR(rank)
        return lookup_merge_rank(rank.cast("long"), F.get(word, offset + 1)).bitwiseOR(
            fields
        )

    def merge_pair(parts: Column, best: Column, best_idx: Column) -> Column:
        """Merge `best`, at index `best_idx`, with the next part and re-rank both adjacent pairs."""
        rank = F.shiftright(best, _MERGE_RANK_SHIFT)
        fields = best.bitwiseAND(_NO_RANK << _FIELD_BITS).bitwiseOR(rank)
        merged = lookup_merge_rank(
            rank, get_token_rank(F.get(parts, best_idx + 2))
        ).bitwiseOR(fields)

        def update_part(next_part: Column, idx: Column) -> Column:
            part = parts[idx]
            offset_and_rank = part.bitwiseAND((1 << _MERGE_RANK_SHIFT) - 1)
            return (
                F.when(idx > best_idx, next_part)
                .when(idx == best_idx, merged)
                .when(
                    next_part == best,
                    lookup_merge_rank(get_token_rank(part), rank).bitwiseOR(
                        offset_and_rank
                    ),
                )
                .otherwise(part)
            )

        return F.transform(F.slice(parts, 2, LONG_WORD_BYTES), update_part)

    def merge_best_pair(parts: Column, _: Column) -> Column:
        def apply_merge(best: Column) -> Column:
            best_idx = F.array_position(parts, best).cast("int") - 1
            merged = let(best_idx, lambda best_idx: merge_pair(parts, best, best_idx))
            return F.when(best < _NO_RANK << _MERGE_RANK_SHIFT, merged).otherwise(parts)

        return let(F.array_min(parts), apply_merge)

    def to_token_ids(parts: Column) -> Column:
        return F.transform(parts, lambda part: get_token_rank(part).cast("int"))

    return F.aggregate(
        word, F.transform(word, init_part), merge_best_pair, to_token_ids
    )


def _build_group_row(
    table: pa.Table, ranks: Ranks, word_cache: pa.Table
) -> pa.RecordBatch:
    """Build one row with the distinct words in `table` and each document as indices into them."""
    chunks, chunk_offsets = _dictionary_encode_chunks(table)
    chunk_words = _split_words(chunks.dictionary, ranks)
    words = chunk_words.values.dictionary_encode()
    word_indices = build_list_column(
        words.indices, chunk_words.offsets.to_numpy()
    ).take(chunks.indices)
    doc_words = build_list_column(
        word_indices.values, word_indices.offsets.to_numpy()[chunk_offsets]
    )
    docs = pa.StructArray.from_arrays(
        [whole(table["doc_id"]), doc_words], ["doc_id", "words"]
    )
    return _to_single_row_batch(
        words=_init_word_parts(words.dictionary, ranks, word_cache), docs=docs
    )


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    list_columns = [
        build_list_column(values, [0, len(values)]) for values in columns.values()
    ]
    return pa.record_batch(list_columns, list(columns))


def _dictionary_encode_chunks(table: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    batches = rebatch_by_size(table.to_batches(), "text", _BATCH_BYTES)
    chunks, offsets = zip(
        *(split_chunks(batch["text"]) for batch in batches), strict=True
    )
    encoded_chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    return encoded_chunks, lengths_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _split_words(chunks: pa.Array, ranks: Ranks) -> pa.Array:
    split = regex.compile(SPLIT_PATTERN).findall
    batches = []
    for start in range(0, len(chunks) + 1, _CHUNKS_PER_BATCH):
        words = [
            (
                split(chunk)
                if 4 * len(chunk) <= LONG_WORD_BYTES
                else _split_long_words(split(chunk), ranks)
            )
            for chunk in decode_strings(chunks.slice(start, _CHUNKS_PER_BATCH))
        ]
        batches.append(pa.array(words, pa.list_(pa.binary())))
    return pa.concat_arrays(batches)


def _init_word_parts(words: pa.Array, ranks: Ranks, word_cache: pa.Table) -> pa.Array:
    """Initialize each word's parts to its cached token ids, or its byte ranks on a cache miss."""
    data, offsets = to_bytes_and_offsets(words)
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    cache_hits = word_cache.filter(pc.is_in(word_cache["word"], words))
    ids = whole(cache_hits["ids"]).take(pc.index_in(words, whole(cache_hits["word"])))
    parts = pc.if_else(
        ids.is_valid(), ids, build_list_column(byte_ranks[data], offsets)
    )
    return pa.StructArray.from_arrays([ids.is_valid(), parts], ["done", "parts"])


def _split_long_words(words: list[str], ranks: Ranks) -> list[bytes]:
    """Convert words to bytes, splitting those longer than `LONG_WORD_BYTES` into their tokens."""
    pieces = []
    for word in map(str.encode, words):
        keep_whole = len(word) <= LONG_WORD_BYTES or word in ranks
        pieces.extend([word] if keep_whole else _merge_by_heap(word, ranks))
    return pieces


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[bytes]:
    """Apply the same merges as `_merge_words` in O(n log n) time using a min-heap."""
    start_to_end = {start: start + 1 for start in range(len(word))}
    end_to_start = {end: start for start, end in start_to_end.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        start = end_to_start.get(boundary)
        end = start_to_end.get(boundary)
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, end = heapq.heappop(heap)
        boundary = start_to_end.get(start)
        if start_to_end.get(boundary) == end:
            del start_to_end[boundary], end_to_start[boundary]
            start_to_end[start], end_to_start[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in pairwise([*start_to_end, len(word)])]
