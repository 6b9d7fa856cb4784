"""Adaptive range coder for a block of token ids, mixing context models of order 0, 1 and 2.

Order 0 assigns each id a frequency from its running count. Orders 1 and 2 store, for each context
of one or two preceding ids, the id that last followed it and its consecutive hit count. The models
are mixed by adding a weight to the frequency of each predicted id. The weights are also adaptive:
they track each prediction's hit rate for every combination of confidence levels.

The block is split into lanes that advance in lockstep, so each step is a few vectorized operations.
Each lane has its own interval, all lanes update one shared model, and the model resets every block.
"""

import struct

import numpy as np

MAX_LANES = 8192
_MIN_LANE_LENGTH = 256

# Block layout: number of ids, lanes and alphabet size; 8 bytes of state per lane; 32-bit words.
_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FULL_RANGE = (1 << 63) - 1
_RENORMALIZE_THRESHOLD = 1 << 31
_WORD_MASK = (1 << 32) - 1

_MAX_ALPHABET = 1 << 22
_MAX_WEIGHT = 1 << 28
_CONTEXT_BITS = 18
_CONTEXT_MULTIPLIER = 0x9E3779B1
_CONFIDENCE_LEVELS = 4
_PREDICTION_STATES = 2 * _CONFIDENCE_LEVELS**2
_NEXT_CONFIDENCE = np.minimum(np.arange(_CONFIDENCE_LEVELS) + 1, _CONFIDENCE_LEVELS - 1)


class _AdaptiveModel:
    """Probability model for encoder and decoder. Each step calls `predict`, `interval`, `learn`."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._base_total = max(1 << 19, 4 * alphabet_size)
        self._counts = np.zeros(alphabet_size, np.int64)
        # Hit counts per prediction state: neither, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((_PREDICTION_STATES, 4), np.int64)
        # Each entry is packed as (predicted id << 2) | confidence.
        self._order1 = np.zeros(alphabet_size, np.int64)
        self._order2 = np.zeros(1 << _CONTEXT_BITS, np.int64)
        self._context1 = self._context2 = np.zeros(n_lanes, np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._reweigh()

    def predict(self) -> np.ndarray:
        """Mix the predictions for each lane's next id and return the total frequency per lane."""
        entry1 = self._order1.take(self._context1)
        entry2 = self._order2.take(self._context2)
        self._guess1, self._confidence1 = entry1 >> 2, entry1 & 3
        self._guess2, self._confidence2 = entry2 >> 2, entry2 & 3
        predictions_agree = self._guess1 == self._guess2
        self._situation = (
            (self._confidence2 << 3) + (self._confidence1 << 1) + predictions_agree
        )
        self._weight1 = self._weights1.take(self._situation)
        self._weight2 = self._weights2.take(self._situation)
        return self._weight1 + self._weight2 + self._starts[-1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's cumulative frequency and frequency in the mixed distribution."""
        self._hit1, self._hit2 = self._guess1 == ids, self._guess2 == ids
        cum_freq = self._starts.take(ids)
        freq = self._sizes.take(ids)
        cum_freq += self._weight1 * (self._guess1 < ids) + self._weight2 * (
            self._guess2 < ids
        )
        freq += self._weight1 * self._hit1 + self._weight2 * self._hit2
        return cum_freq, freq

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each target value."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        # Subtract the part of each weight below the target to map it onto the order-0 distribution.
        order2_first = self._guess2 < self._guess1
        start1 = self._starts.take(self._guess1) + self._weight2 * order2_first
        start2 = self._starts.take(self._guess2) + self._weight1 * ~order2_first
        weight_below1 = np.minimum(np.maximum(target - start1, 0), self._weight1)
        weight_below2 = np.minimum(np.maximum(target - start2, 0), self._weight2)
        return self._id_at.take(target - weight_below1 - weight_below2).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id. If lanes share a context, the last write wins."""
        entry = ids << 2
        self._order1[self._context1] = (
            entry + _NEXT_CONFIDENCE.take(self._confidence1) * self._hit1
        )
        self._order2[self._context2] = (
            entry + _NEXT_CONFIDENCE.take(self._confidence2) * self._hit2
        )
        self._context2 = (self._context1 * _CONTEXT_MULTIPLIER >> 7 ^ ids) & len(
            self._order2
        ) - 1
        self._context1 = ids
        self._recent.append(
            (ids, (self._situation << 2) + (self._hit1 + self._hit2 * np.uint8(2)))
        )
        self._steps += 1
        # Estimates converge as counts grow, so recompute them at increasing intervals.
        if 3 * len(self._recent) >= self._steps:
            self._reweigh()

    def _reweigh(self) -> None:
        if self._recent:
            ids, outcomes = map(np.concatenate, zip(*self._recent, strict=True))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=4 * _PREDICTION_STATES
            ).reshape(-1, 4)
            self._recent.clear()
        # Smoothing: spread mass uniformly over all ids in proportion to the first-occurrence rate.
        available_mass = self._base_total - len(self._counts)
        total_count = max(1, self._counts.sum())
        smoothing_mass = (
            available_mass * max(1, np.count_nonzero(self._counts)) // total_count
        )
        self._sizes = (
            1
            + smoothing_mass // len(self._counts)
            + self._counts * (available_mass - smoothing_mass) // total_count
        )
        self._starts = np.concatenate([[0], np.cumsum(self._sizes)])
        self._id_at = None
        misses, order1_hits, order2_hits, joint_hits = self._outcomes.T
        self._weights1, self._weights2 = (
            np.minimum(self._starts[-1] * (hits + 1) // (misses + 2), _MAX_WEIGHT)
            for hits in (order1_hits, order2_hits + joint_hits)
        )


def compress(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids, each below 2 ** 22."""
    alphabet_size = int(ids.max()) + 1
    if alphabet_size > _MAX_ALPHABET:
        raise ValueError(f"token ids must be below {_MAX_ALPHABET}")
    n_lanes = min(MAX_LANES, len(ids) // _MIN_LANE_LENGTH + 1)
    steps = np.ascontiguousarray(
        np.pad(ids, (0, -len(ids) % n_lanes)).reshape(n_lanes, -1).T
    )
    model = _AdaptiveModel(alphabet_size, n_lanes)
    range_width = np.full(n_lanes, _FULL_RANGE)
    increments = []
    for step_ids in steps:
        step_ids = step_ids.astype(np.int64)
        scale = range_width // model.predict()
        cum_freq, freq = model.interval(step_ids)
        range_width = scale * freq
        renorm_lanes = np.flatnonzero(range_width < _RENORMALIZE_THRESHOLD)
        range_width[renorm_lanes] <<= 32
        increments.append((scale * cum_freq, renorm_lanes))
        model.learn(step_ids)

    # Sum the lower-bound increments in reverse so all carries propagate before a word is written.
    code, words = np.zeros(n_lanes, np.int64), []
    for increment, renorm_lanes in reversed(increments):
        renorm_code = code[renorm_lanes]
        words.append((renorm_code & _WORD_MASK).astype("<u4"))
        code[renorm_lanes] = renorm_code >> 32
        code += increment
    header = struct.pack(_HEADER, len(ids), n_lanes, alphabet_size)
    return b"".join([header, code.astype("<i8"), *reversed(words)])


def decompress(block: bytes) -> np.ndarray:
    """Decode a block written by `compress` into little-endian uint32 token ids."""
    n_tokens, n_lanes, alphabet_size = struct.unpack_from(_HEADER, block)
    code = np.frombuffer(block, "<i8", n_lanes, _HEADER_BYTES).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + 8 * n_lanes)
    model = _AdaptiveModel(alphabet_size, n_lanes)
    range_width = np.full(n_lanes, _FULL_RANGE)
    steps = np.empty((-(-n_tokens // n_lanes), n_lanes), "<u4")
    for step_ids in steps:
        scale = range_width // model.predict()
        step_ids[:] = ids = model.locate(code // scale)
        cum_freq, freq = model.interval(ids)
        code -= scale * cum_freq
        range_width = scale * freq
        renorm_lanes = np.flatnonzero(range_width < _RENORMALIZE_THRESHOLD)
        range_width[renorm_lanes] <<= 32
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
        model.learn(ids)
    return steps.T.ravel()[:n_tokens]
