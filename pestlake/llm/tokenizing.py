"""Tokenize text inside Spark tasks, caching the token ids of previously seen words."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pestlake.llm.arrays import (
    ArrowColumn,
    build_binary_column,
    lengths_to_offsets,
    rebatch_by_size,
    to_bytes_and_offsets,
    concat_ranges,
)
from pestlake.llm.words import pack_bytes, mix64

# Token ids are serialized as packed little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_BATCH_BYTES = 1 << 19
_CHUNKS_PER_TEXT = 128
_TEXTS_PER_CALL = 64

# Each worker's chunk cache uses 24 MB for slots and about 16 MB for token ids.
_MEMORY_SLOTS = 1 << 20
_MEMORY_IDS = 1 << 22
_MAX_CACHED_CHUNK_BYTES = 15

# Lookup tables for bytes that cannot start a UTF-8 whitespace character, and ASCII alphanumerics.
_IS_VISIBLE_START_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])

Tokens = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer's JSON definition, so that only the driver needs the file.

    Returns a function that tasks call to get the encoder, which each worker caches across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def split_chunks(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks and return them with per-text chunk offsets.

    Splits occur before a space or around a newline when a visible character follows, and between an
    alphanumeric character and a period or comma. The standard byte-level pre-tokenizer regex starts
    a new match at each such position and looks no further ahead, so chunks can be pre-tokenized and
    encoded independently.
    """
    data, byte_offsets = to_bytes_and_offsets(texts)
    current_bytes = data[:-1]
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[byte_offsets] = True
    space_pos = np.flatnonzero(
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    )
    space_pos = space_pos[
        _IS_VISIBLE_START_BYTE[next_bytes[space_pos]] & ~is_boundary[space_pos + 1]
    ]
    before_punct = np.flatnonzero((next_bytes == ord(".")) | (next_bytes == ord(",")))
    is_boundary[space_pos] = True
    is_boundary[space_pos[current_bytes[space_pos] == ord("\n")] + 1] = True
    is_boundary[before_punct[_IS_ALPHANUMERIC[current_bytes[before_punct]]] + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_column(data, boundaries), np.searchsorted(
        boundaries, byte_offsets
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a binary column to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in column.to_numpy(zero_copy_only=False)
    ]


class Encoder:
    """A `Tokenizer` wrapper that adds no special tokens and encodes their strings as plain text."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            self._byte_lengths() if self._is_plain_byte_level() else None
        )
        self._memory = _ChunkCache()

    def encode(
        self, batches: Iterable[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Tokenize `text` in small batches, yielding (batch, token ids, row offsets) in order.

        `eos_id` is appended to each text's token ids. A null text is treated as empty.
        """
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            if self._token_bytes is None:
                ids, offsets = self._encode_texts(
                    build_binary_column(*to_bytes_and_offsets(batch["text"]))
                )
            else:
                chunks, chunk_offsets = split_chunks(batch["text"])
                ids, offsets = self._memory.recall(chunks, self._encode_chunks)
                offsets = offsets[chunk_offsets]
            yield batch, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )

    def _encode_chunks(self, chunks: pa.Array) -> Tokens:
        """Encode chunks concatenated into longer texts, then split the ids by byte offset."""
        data, offsets = to_bytes_and_offsets(chunks)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_concat = (data[starts] == 0x20) & _IS_VISIBLE_START_BYTE[second_bytes]
        can_concat[::_CHUNKS_PER_TEXT] = False
        ids, _ = self._encode_texts(
            build_binary_column(data, np.append(starts[~can_concat], len(data)))
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_texts(self, texts: pa.Array) -> Tokens:
        ids, counts = [np.empty(0, TOKEN_ID)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = decode_strings(texts.slice(start, _TEXTS_PER_CALL))
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID)
            )
            counts.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_offsets(counts)

    def _is_plain_byte_level(self) -> bool:
        """Return whether only the standard regex splits text and tokens map exactly to its bytes."""
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
            and model["type"] == "BPE"
            and not any(
                map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"])
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(token["special"] for token in config["added_tokens"])
        )

    def _byte_lengths(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


class _ChunkCache:
    """A direct-mapped cache of token ids for short chunks.

    Each slot stores the full chunk as its key, and a collision evicts the previous entry.
    """

    def __init__(self) -> None:
        self._forget()

    def recall(self, chunks: pa.Array, encode: Callable[[pa.Array], Tokens]) -> Tokens:
        """Return the chunks' token ids and offsets, calling `encode` for cache misses."""
        if self._used > _MEMORY_IDS:
            self._forget()
        data, offsets = to_bytes_and_offsets(chunks)
        data = np.pad(data, (0, 16))
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        head = pack_bytes(data, starts, sizes)
        tail = pack_bytes(data, starts + 8, sizes - 8) | sizes.view(np.uint64) << 56
        slots = (mix64(head + mix64(tail)) & _MEMORY_SLOTS - 1).view(np.int64)
        cached_head, cached_tail, locations = self._slots.take(slots, axis=0).T
        too_long = sizes > _MAX_CACHED_CHUNK_BYTES
        misses = np.flatnonzero(
            (cached_head != head) | (cached_tail != tail) | too_long
        )

        distinct = chunks.take(misses).dictionary_encode()
        locations[misses] = self._keep(*encode(distinct.dictionary))[
            distinct.indices.to_numpy()
        ]
        cacheable = misses[~too_long[misses]]
        self._slots[slots[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], locations[cacheable]]
        )
        id_starts = (locations >> 32).view(np.int64)
        counts = (locations & 0xFFFF_FFFF).view(np.int64)
        return self._ids.take(concat_ranges(id_starts, counts)), lengths_to_offsets(
            counts
        )

    def _keep(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append `ids` to the buffer and return each row's location as `offset << 32 | length`."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets)).view(np.uint64)

    def _forget(self) -> None:
        self._slots = np.zeros((_MEMORY_SLOTS, 3), np.uint64)
        self._ids, self._used = np.empty(_MEMORY_IDS, TOKEN_ID), 0
