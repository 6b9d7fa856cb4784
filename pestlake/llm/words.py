"""Finding and hashing the words of many texts at once, for work inside tasks."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

from pestlake.llm.arrays import ArrowColumn, to_bytes_and_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one onto values that look random."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive values, made in log(length) steps."""
    width = 1
    while step := min(width, length - width):
        hashes = mix64(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every `length` consecutive values."""
    width = 1
    while step := min(width, length - width):
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def pack_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number. `data` must end in eight spare bytes."""
    eight_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return eight_at[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Which of `shards` equal ranges each hash lies in; sorted hashes are sorted by shard too."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.int64)


@dataclass(frozen=True)
class WordOffsets:
    """Where the words of a column of texts lie in its bytes."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> Self:
        """Split at the space and at U+0009 to U+000D. A null text has no words."""
        data, byte_bounds = to_bytes_and_offsets(texts)
        inside = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[byte_bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        padded = np.pad(self.data, (0, 8))
        lengths = self.ends - self.starts
        hashes = (lengths + ((seed + 1) << 32)).astype(np.uint64) * _GOLDEN_RATIO_64
        hashes = mix64(hashes ^ pack_bytes(padded, self.starts, lengths))
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            part = pack_bytes(padded, self.starts[longer] + done, left)
            hashes[longer] = mix64(hashes[longer] ^ part)
            longer = longer[left > 8]
        for word in longer:
            spelling = self.data[self.starts[word] : self.ends[word]]
            hashes[word] = xxhash.xxh3_64_intdigest(spelling, seed)
        return hashes
