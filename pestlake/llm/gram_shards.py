"""Task-side n-gram counting and weight estimation for one shard of a language model.

N-grams are sharded by their last two tokens, which co-locates them with their suffixes. A shard
lacks only the global totals of its contexts and unigrams. It sends its partial statistics for
these to the shard of each key, and receives the aggregated values back in request order.

Count and weight arrays have one row per model: the full-corpus model and, for cross-validation,
one for each of two folds. A fold's model only scores the other fold, so it stores weights only for
n-grams that occur in both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from pestlake.llm.arrays import (
    Batches,
    build_binary_column,
    lengths_to_offsets,
    rebatch_by_size,
    offsets_to_row_indices,
    find_run_offsets,
)
from pestlake.llm.blocks import (
    get_partition_id,
    pack_messages,
    unpack_senders,
    unpack_field,
)
from pestlake.llm.words import WordOffsets, mix64, hash_to_shard

UNITS_PER_NAT = 1 << 20
BATCH_BYTES = 2 << 20

# Tokenize text in chunks small enough for their arrays to stay in the CPU cache.
_CHUNK_BYTES = 256 << 10

# Per order: the number of n-grams with adjusted counts 1 to 4, the distinct count, and the total.
COUNT_STATS_FIELDS = (1, 2, 3, 4, "grams", "total")

# Per model, a key's statistics hold its context total, the number of continuations with counts 1, 2
# and 3+, and its adjusted unigram count. The last field is the raw count, for any n-gram order.
_TOTAL = 0
_FOLLOWERS = slice(1, 4)
_ADJUSTED = 4
_COUNT = -1
_STATS_PER_MODEL = 5

# Nearly all counts fit in a byte. This sentinel means the count is the next overflow value.
_LARGE = 255


@dataclass(frozen=True)
class ShardRange:
    """One of `count` contiguous shard ranges, which are shuffled sequentially."""

    number: int
    count: int

    def holds(self, keys: np.ndarray, num_shards: int) -> np.ndarray:
        """Return a mask of the keys whose shard is in this range."""
        in_range = np.arange(num_shards) * self.count // num_shards == self.number
        return in_range.take(hash_to_shard(keys, num_shards))


def tokenize_batch(batch: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and offsets, padding each text with `order - 1` BOS tokens and an EOS."""
    chunks = rebatch_by_size(
        batch.select(["text", "language"]).to_batches(), "text", _CHUNK_BYTES
    )
    tokens, lengths = zip(
        *(_tokenize_chunk(chunk, order) for chunk in chunks), strict=True
    )
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))


def _tokenize_chunk(chunk: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordOffsets.of(chunk["text"])
    hashes = words.hashes()
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = False
    idx = np.flatnonzero(is_repeat)
    runs = find_run_offsets(idx - np.arange(len(idx)))
    hashes[idx] += (idx + 1 - np.repeat(idx[runs[:-1]], np.diff(runs))).view(np.uint64)

    lengths = words.counts + order
    offsets = lengths_to_offsets(lengths)
    tokens = np.zeros(offsets[-1], np.uint64)
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[1:] - 1] = False
    for bos_idx in range(order - 1):
        tokens[offsets[:-1] + bos_idx], is_word[offsets[:-1] + bos_idx] = (
            bos_idx + 1,
            False,
        )
    tokens[is_word] = hashes
    tokens ^= np.repeat(chunk["language"].to_numpy().view(np.uint64), lengths)
    return mix64(tokens), lengths


def extended(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute n-gram keys by rotating each context key one bit and XORing in the last token."""
    return (keys << 1 | keys >> 63) ^ tokens


def rebatch_by_language(batches: Batches) -> Iterator[pa.Table]:
    """Yield tables that each contain a single `language` and a bounded amount of `text`."""
    for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
        sorted_batch = batch.sort_by("language")
        for start, stop in pairwise(
            find_run_offsets(sorted_batch["language"].to_numpy())
        ):
            yield sorted_batch.slice(start, stop - start)


def shared(rows: pa.Table | pa.RecordBatch, column: str):
    """Return the value of a column that is constant across all rows."""
    return rows[column][0].as_py()


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of small non-negative integers."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def pack_by_destination(
    source: pa.Table, to: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Pack `fields` into one message from `source` per destination, preserving row order."""
    sort_idx = stable_argsort(to)
    for name, values in fields.items():
        row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
        fields[name] = values.take(sort_idx, axis=0).ravel().view(f"V{row_bytes}")
    messages = pack_messages(
        to[sort_idx],
        get_partition_id(source) if "to" in source.column_names else 0,
        **fields,
    )
    return messages.append_column(
        "language", pa.repeat(source["language"][0], len(messages))
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the per-key sums of each row of `values`."""
    keys, codes = _factorize(keys)
    return keys, _scatter_add(codes, values, len(keys))


def match_key_indices(
    queries: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching keys in `queries` and in `known`."""
    # Most keys have no match, and a filter on their low bits rejects nearly all of those.
    occupied = np.zeros(8 << len(known).bit_length(), bool)
    occupied[known.view(np.int64) & len(occupied) - 1] = True
    candidates = np.flatnonzero(
        occupied.take(queries.view(np.int64) & len(occupied) - 1)
    )
    keys, (known_codes, query_codes) = _factorize_groups([known, queries[candidates]])
    indices = np.full(len(keys), -1)
    indices[known_codes] = np.arange(len(known))
    indices = indices[query_codes]
    return candidates[indices >= 0], indices[indices >= 0]


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: np.dtype = np.int64
) -> np.ndarray:
    """Sum each row of `values` over the segments given by `offsets`. Segments may be empty."""
    prefix_sums = np.zeros((len(values), values.shape[1] + 1), dtype)
    values.cumsum(axis=1, dtype=dtype, out=prefix_sums[:, 1:])
    return np.diff(prefix_sums.take(offsets, axis=1))


@dataclass(frozen=True)
class _NgramLevel:
    """A shard's distinct n-grams of one order. `runs` holds the offsets of each suffix group."""

    keys: np.ndarray
    contexts: np.ndarray | None = None
    runs: np.ndarray | None = None

    def inherited(self, suffix_values: np.ndarray) -> np.ndarray:
        """Map each n-gram to the value of its suffix in the next lower order."""
        return np.repeat(suffix_values, np.diff(self.runs))


@dataclass(frozen=True)
class NgramTrainer:
    """Training stages, in execution order. `count_type` must be wide enough for any total."""

    order: int
    count_type: np.dtype
    cross_validated: bool

    @property
    def models(self) -> int:
        """The number of models trained at once."""
        return 3 if self.cross_validated else 1

    def deal(self, shard_range: ShardRange, batches: Batches) -> Batches:
        """Route the highest-order `grams` to their shards, with their counts per fold (`part`)."""
        for batch in rebatch_by_language(batches):
            tokens, offsets = tokenize_batch(batch, self.order)
            ngrams = np.lib.stride_tricks.sliding_window_view(tokens, self.order)
            starts = np.flatnonzero(
                shard_range.holds(_hash_ngram(ngrams.T[-2:]), shared(batch, "shards"))
            )
            row = offsets_to_row_indices(np.searchsorted(starts, offsets))
            has_words = np.diff(offsets) > self.order
            is_valid = (starts + self.order <= offsets[row + 1]) & has_words[row]
            ngrams = ngrams[starts[is_valid]]
            fold = batch["part"].to_numpy()[row[is_valid]]
            sort_idx = np.argsort(_hash_ngram(ngrams.T))
            ngrams = ngrams.take(sort_idx, axis=0)
            runs = find_run_offsets(*ngrams.T)
            counts = sum_segments(
                fold[sort_idx] == np.arange(self._parts)[:, None], runs
            )
            ngrams = ngrams.take(runs[:-1], axis=0)
            to = hash_to_shard(_hash_ngram(ngrams.T[-2:]), shared(batch, "shards"))
            yield from self._with_counts(batch, to, counts, grams=ngrams).to_batches()

    def count(self, messages: pa.Table) -> pa.Table:
        """Aggregate a shard's distinct `grams` into one row, sorted from last token to first.

        Tokens are dictionary-encoded as indices into the shard's `words`. The dictionary is sorted
        by descending frequency, then by value, and delta-encoded to keep indices and deltas small.
        """
        vocab, ngrams = _factorize(unpack_field(messages, "grams", np.uint64))
        vocab_order = np.argsort(vocab)
        frequencies = np.bincount(ngrams)
        vocab_order = vocab_order[
            stable_argsort(frequencies.max() - frequencies[vocab_order])
        ]
        vocab = _to_byte_planes(np.diff(vocab[vocab_order], prepend=np.uint64(0)))
        ngrams = (
            _invert_permutation(vocab_order)
            .astype(np.int32)[ngrams]
            .reshape(-1, self.order)
        )
        # NumPy uses radix sort for 16-bit keys, which is several times faster.
        sort_idx = np.lexsort(ngrams.view(np.uint16).T)
        ngrams = ngrams.take(sort_idx, axis=0)
        runs = find_run_offsets(*ngrams.T)
        counts = sum_segments(
            self._counts(messages, self._parts).take(sort_idx, axis=1), runs
        )
        shard = self._with_counts(
            messages, np.full(len(runs) - 1, get_partition_id(messages)), counts
        )
        shard = _with_arrays(
            shard, words=vocab, grams=_to_byte_planes(ngrams.take(runs[:-1], axis=0).T)
        )
        _, adjusted = self._level_counts(shard, self._levels(shard))
        return self._with_census(shard, dict(enumerate(adjusted[1:], 2)))

    def ask(self, shard_range: ShardRange, batches: Batches) -> Batches:
        """Send each counted shard's partial statistics to the shards of their `keys`."""
        for shard in (shard for batch in batches for shard in _iter_rows(batch)):
            levels = self._levels(shard)
            counts, adjusted = self._level_counts(shard, levels)
            key_groups = _get_cross_shard_keys(levels)
            in_range = [
                np.flatnonzero(shard_range.holds(keys, shared(shard, "shards")))
                for keys in key_groups
            ]
            keys, code_groups = _factorize_groups(
                [keys[idx] for keys, idx in zip(key_groups, in_range, strict=True)]
            )
            context_start = len(key_groups) - self.order + 1

            stats = np.zeros((self._tally_width, len(keys)), self.count_type)
            by_model = self._by_model(stats)
            by_model[:, _ADJUSTED, code_groups[0]] = adjusted[0][:, in_range[0]]
            for raw_counts, idx, codes in zip(
                counts[:context_start], in_range, code_groups, strict=False
            ):
                stats[_COUNT, codes] = raw_counts[idx]
            for level, idx, codes in zip(
                adjusted[1:],
                in_range[context_start:],
                code_groups[context_start:],
                strict=True,
            ):
                for model_stats, model_counts in zip(
                    by_model, level.take(idx, axis=1), strict=True
                ):
                    np.add.at(model_stats[_TOTAL], codes, model_counts)
                    bins = (
                        np.minimum(model_counts, 3).astype(np.int64) * len(keys) + codes
                    )
                    continuations = np.bincount(bins, minlength=4 * len(keys)).reshape(
                        4, len(keys)
                    )
                    model_stats[_FOLLOWERS] += continuations[1:].astype(self.count_type)
            to = hash_to_shard(keys, shared(shard, "shards"))
            yield from self._with_counts(shard, to, stats, keys=keys).to_batches()

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return summed statistics. Each key is `owned` by one sender, which computes its weight."""
        stats = self._counts(requests, self._tally_width)
        to = unpack_senders(requests, "keys", np.uint64)
        keys, codes = _factorize(unpack_field(requests, "keys", np.uint64))
        totals = _scatter_add(codes, stats, len(keys))

        # Only a shard that counted an n-gram can compute its gain over backoff and needs its counts.
        has_count = stats[_COUNT] > 0
        priority = np.where(has_count, to, ~to)
        max_priority = np.full(len(keys), ~to.max())
        np.maximum.at(max_priority, codes, priority)
        owned = priority == max_priority[codes]
        in_both_folds = self._in_both(stats) | owned & self._in_both(totals)[codes]
        stats = totals.take(codes, axis=1)
        stats[_COUNT] *= owned
        self._by_model(stats)[:, _ADJUSTED] *= has_count
        self._by_model(stats)[1:] *= in_both_folds
        responses = self._with_counts(requests, to, stats, owned=owned)
        return self._with_census(responses, {1: self._by_model(totals)[:, _ADJUSTED]})

    def weigh(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute a shard's model rows in the format read by `entries`.

        One row holds the weights of the multi-token n-grams, whose keys are derived from `words`
        and `grams`. Unigrams and BOS tokens belong to other shards and are sent there in `loose`.
        """
        levels = self._levels(shard)
        responses = responses.sort_by("sender")
        counts, adjusted = self._level_counts(shard, levels)
        keys, code_groups = _factorize_groups(_get_cross_shard_keys(levels))
        request_order = stable_argsort(hash_to_shard(keys, shared(shard, "shards")))
        response_idx = _invert_permutation(request_order)
        keys, code_groups = keys[request_order], [
            response_idx[idx] for idx in code_groups
        ]
        context_start = len(code_groups) - self.order + 1
        ngram_indices = code_groups[:context_start]
        context_indices = code_groups[context_start:]

        stats = self._counts(responses, self._tally_width)
        key_weights = np.zeros((self.models, len(keys)), np.int32)
        top_order_weights = np.zeros(adjusted[-1].shape, np.int32)
        for model, estimates in enumerate(shared(shard, "estimates")):
            if estimates["total"]:
                model_stats = self._by_model(stats)[model]
                model_counts = [x[model] for x in adjusted]
                model_weights = _compute_model_weights(
                    levels,
                    model_counts,
                    ngram_indices,
                    context_indices,
                    model_stats,
                    estimates,
                )
                key_weights[model], top_order_weights[model] = model_weights

        is_outgoing = unpack_field(responses, "owned", np.bool_).copy()
        routing_keys = keys.copy()
        for idx in ngram_indices[1:]:
            is_outgoing[idx] = False
        for level, (suffix_idx, idx) in zip(
            levels[3:], pairwise(context_indices[1:]), strict=True
        ):
            routing_keys[idx] = level.inherited(routing_keys[suffix_idx])
        entries = np.empty(np.count_nonzero(is_outgoing), self._entry_type)
        entries["key"], entries["count"] = keys[is_outgoing], stats[_COUNT, is_outgoing]
        entries["weights"] = key_weights[:, is_outgoing].T
        rows = pack_by_destination(
            shard,
            hash_to_shard(routing_keys[is_outgoing], shared(shard, "shards")),
            loose=entries,
        )

        weights = np.hstack(
            [
                *(key_weights.take(idx, axis=1) for idx in ngram_indices[1:]),
                top_order_weights,
            ]
        )
        # A unigram model stores every entry in `loose` and uses this row only for its schema.
        first_level = min(1, self.order - 1)
        in_both_folds = np.hstack(adjusted[first_level:]).all(axis=0)
        row = _with_arrays(
            shard.select(["to", "sender", "language", "words", "grams"]),
            weights=_to_byte_planes(
                np.concatenate([weights[0], *weights[1:, in_both_folds]])
            ),
            counts=_to_byte_planes(np.concatenate(counts[first_level:])),
            in_both=np.packbits(in_both_folds),
        )
        return pa.concat_tables([rows, row[:first_level]], promote_options="default")

    def entries(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode n-gram keys and weights from model rows."""
        loose_entries = unpack_field(rows, "loose", self._entry_type)
        parts = [(loose_entries["key"], loose_entries["weights"].T)]
        for shard in _iter_rows(rows.filter(rows["grams"].is_valid())):
            keys = np.concatenate([level.keys for level in self._levels(shard)[1:]])
            in_both_folds = np.flatnonzero(
                np.unpackbits(unpack_field(shard, "in_both", np.uint8))
            )
            stored = _from_byte_planes(shard, "weights", np.int32)
            weights = np.zeros((self.models, len(keys)), np.int32)
            weights[0] = stored[: len(keys)]
            weights[1:, in_both_folds] = stored[len(keys) :].reshape(
                self.models - 1, len(in_both_folds)
            )
            parts.append((keys, weights))
        return tuple(map(np.hstack, zip(*parts, strict=True)))

    def entry_counts(self, rows: pa.Table) -> np.ndarray:
        """Decode raw n-gram counts from model rows, in the same order as `entries`."""
        shards = _iter_rows(rows.select(["counts"]).drop_null())
        counts = (
            _from_byte_planes(shard, "counts", self.count_type) for shard in shards
        )
        return np.concatenate(
            [unpack_field(rows, "loose", self._entry_type)["count"], *counts]
        )

    @property
    def _parts(self) -> int:
        return 2 if self.cross_validated else 1

    @property
    def _tally_width(self) -> int:
        return self.models * _STATS_PER_MODEL + 1

    @property
    def _entry_type(self) -> np.dtype:
        weights = ("weights", np.int32, (self.models,))
        return np.dtype([("key", np.uint64), weights, ("count", self.count_type)])

    def _by_model(self, stats: np.ndarray) -> np.ndarray:
        return stats[:_COUNT].reshape(self.models, _STATS_PER_MODEL, stats.shape[1])

    def _in_both(self, stats: np.ndarray) -> np.ndarray:
        fold_stats = self._by_model(stats)[1:]
        return (fold_stats[:, _TOTAL] | fold_stats[:, _ADJUSTED]).all(axis=0)

    def _with_counts(
        self, source: pa.Table, to: np.ndarray, counts: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Pack `fields` and the columns of `counts`: one byte per count, overflow in `large`."""
        clipped = np.minimum(
            counts, _LARGE, out=np.empty(counts.shape, np.uint8), casting="unsafe"
        )
        messages = pack_by_destination(source, to, counts=clipped.T, **fields)
        sort_idx = stable_argsort(to)
        overflow_idx = np.flatnonzero(
            unpack_field(messages, "counts", np.uint8) == _LARGE
        )
        column, row = np.divmod(overflow_idx, len(counts))
        overflow = counts[row, sort_idx[column]].astype(self.count_type)
        offsets = np.searchsorted(column, find_run_offsets(to[sort_idx]))
        last_column = messages.num_columns - 1
        return messages.add_column(
            last_column, "large", build_binary_column(overflow, offsets)
        )

    def _counts(self, messages: pa.Table, num_rows: int) -> np.ndarray:
        clipped = unpack_field(messages, "counts", np.uint8)
        counts = clipped.reshape(-1, num_rows).T.astype(self.count_type, order="C")
        column, row = np.divmod(np.flatnonzero(clipped == _LARGE), num_rows)
        counts[row, column] = unpack_field(messages, "large", self.count_type)
        return counts

    def _levels(self, shard: pa.Table) -> list[_NgramLevel]:
        """Build one level per n-gram order, starting with unigrams."""
        token_ids = _from_byte_planes(shard, "grams", np.int32).reshape(self.order, -1)
        ngrams = _from_byte_planes(shard, "words", np.uint64).cumsum().take(token_ids)
        higher_levels = []
        for _ in range(1, self.order):
            runs = find_run_offsets(*ngrams[1:])
            contexts = _hash_ngram(ngrams[:-1])
            higher_levels.insert(
                0, _NgramLevel(extended(contexts, ngrams[-1]), contexts, runs)
            )
            ngrams = ngrams[1:].take(runs[:-1], axis=1)
        return [_NgramLevel(ngrams[0]), *higher_levels]

    def _level_counts(
        self, shard: pa.Table, levels: list[_NgramLevel]
    ) -> tuple[list, list]:
        """Return raw and adjusted counts per level. Unigram counts cover only this shard."""
        top_order_counts = self._counts(shard, self._parts)
        if self.cross_validated:
            top_order_counts = np.vstack(
                [top_order_counts[0] + top_order_counts[1], top_order_counts]
            )
        counts = [top_order_counts[0]]
        adjusted = [top_order_counts]
        for level in levels[:0:-1]:
            counts.insert(
                0, sum_segments(counts[0][None], level.runs, self.count_type)[0]
            )
            # Lower orders use continuation counts: the number of distinct preceding words.
            adjusted.insert(
                0, sum_segments(adjusted[0] > 0, level.runs, self.count_type)
            )
        return counts, adjusted

    def _with_census(
        self, messages: pa.Table, adjusted: dict[int, np.ndarray]
    ) -> pa.Table:
        """Attach statistics of `adjusted` (keyed by order) to the first message as `census`."""
        count_stats = np.zeros(
            (self.models, self.order, len(COUNT_STATS_FIELDS)), np.int64
        )
        for order, by_model in adjusted.items():
            for model, counts in enumerate(by_model):
                count_of_counts = [
                    np.count_nonzero(counts == k) for k in COUNT_STATS_FIELDS[:4]
                ]
                count_stats[model, order - 1] = [
                    *count_of_counts,
                    np.count_nonzero(counts),
                    int(counts.sum()),
                ]
        column = [count_stats.tolist(), *[None] * (len(messages) - 1)]
        arrow_type = pa.list_(pa.list_(pa.list_(pa.int64())))
        return messages.append_column("census", pa.array(column, arrow_type))


def _compute_model_weights(
    levels: list[_NgramLevel],
    adjusted: list[np.ndarray],
    ngram_indices: list[np.ndarray],
    context_indices: list[np.ndarray],
    stats: np.ndarray,
    estimates: dict,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one model's weights for the keys in `stats` and for the highest-order n-grams.

    `ngram_indices` and `context_indices` hold each level's column indices into `stats`.
    """
    discounts = np.array(estimates["discounts"])
    unk_log_prob = estimates["unknown"]

    # Backoff weight: the probability mass a context leaves to the lower order; 1 if it is unseen.
    backoff = np.ones(stats.shape[1])
    totals = stats[_TOTAL]
    for length in range(1, len(levels)):
        idx = np.concatenate([ngram_indices[length - 1], context_indices[length - 1]])
        idx = idx[totals[idx] > 0]
        discount_mass = (
            stats[_FOLLOWERS].take(idx, axis=1) * discounts[length][:, None]
        ).sum(axis=0)
        backoff[idx] = discount_mass / totals[idx]

    discounted_prob = (
        _apply_discounts(stats[_ADJUSTED, ngram_indices[0]], discounts[0])
        / estimates["total"]
    )
    probability = discounted_prob + np.exp(unk_log_prob)
    gains = [_quantize_nats(np.log(probability) - unk_log_prob)]
    for length, context_idx in enumerate(context_indices, 1):
        discounted_prob = _apply_discounts(
            adjusted[length], discounts[length]
        ) / np.maximum(totals[context_idx], 1)
        backoff_prob = backoff[context_idx] * levels[length].inherited(probability)
        probability = discounted_prob + backoff_prob
        gains.append(_quantize_nats(np.log1p(discounted_prob / backoff_prob)))

    weights = _quantize_nats(np.log(backoff))
    for idx, gain in zip(ngram_indices, gains, strict=False):
        weights[idx] += gain
    return weights, gains[-1]


def _get_cross_shard_keys(levels: list[_NgramLevel]) -> list[np.ndarray]:
    """Return keys that depend on other shards: unigrams, potential contexts, and contexts."""
    ngram_levels = levels[:-1] or levels
    return [level.keys for level in ngram_levels] + [
        level.contexts for level in levels[1:]
    ]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance, and each key's index among them."""
    codes, distinct = pd.factorize(keys)
    return distinct, codes


def _factorize_groups(groups: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, codes = _factorize(np.concatenate(groups))
    return keys, np.split(
        codes, lengths_to_offsets([len(group) for group in groups])[1:-1]
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros((len(values), size), values.dtype)
    for total, row in zip(sums, values, strict=True):
        np.add.at(total, indices, row)
    return sums


def _iter_rows(rows: pa.Table | pa.RecordBatch) -> Iterator[pa.Table | pa.RecordBatch]:
    return (rows.slice(row, 1) for row in range(len(rows)))


def _with_arrays(row: pa.Table, **fields: np.ndarray) -> pa.Table:
    for name, values in fields.items():
        row = row.append_column(name, build_binary_column(values, [0, values.size]))
    return row


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle values (all first bytes, then all second bytes, etc.) to improve compression."""
    return values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()


def _from_byte_planes(row: pa.Table, field: str, dtype: np.dtype) -> np.ndarray:
    planes = unpack_field(row, field, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(dtype)


def _hash_ngram(columns: np.ndarray) -> np.ndarray:
    return reduce(extended, columns)


def _apply_discounts(adjusted: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return adjusted - np.append(0, discounts).take(
        np.minimum(adjusted, 3).astype(np.intp)
    )


def _quantize_nats(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * UNITS_PER_NAT).astype(np.int32)
