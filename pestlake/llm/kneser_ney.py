"""Interpolated modified Kneser-Ney language models, one per language, trained and applied in Spark.

The estimates follow Chen and Goodman (1998). The model is stored so that a text's log-probability
is a plain sum over its n-grams that appear in the model: an n-gram's weight is its gain over
backing off, plus its own back-off cost as the context of the next word. Scoring is therefore one
inner join and a sum. Weights are integers, so the result does not depend on summation order.

A token is a word paired with the number of identical words immediately before it. A run of one word
is thus scored by how rare that run is in the training text, not as a sequence of common words.

The n-grams of a text are several times its size. They are therefore shuffled as packed messages
(see `blocks`) in several passes, or waves. Each pass handles one key range, and its shuffle files
are cleaned up before the next begins.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pestlake.llm.arrays import (
    Batches,
    build_binary_column,
    lengths_to_offsets,
    rebatch_by_size,
    offsets_to_row_indices,
    find_run_offsets,
)
from pestlake.llm.blocks import select_docs_with_id, message_schema, unpack_field
from pestlake.llm.gram_shards import (
    COUNT_STATS_FIELDS,
    BATCH_BYTES,
    UNITS_PER_NAT,
    NgramTrainer,
    ShardRange,
    pack_by_destination,
    rebatch_by_language,
    extended,
    match_key_indices,
    sum_segments,
    shared,
    stable_argsort,
    sum_by_key,
    tokenize_batch,
)
from pestlake.llm.words import mix64, hash_to_shard
from pestlake.operators.lookups import lookup_join
from pestlake.runtime import SMALL_BATCH_SETTINGS, ScratchStorage, default_settings

ORDER = 3

# Used for counts of 1, 2 and 3+ when the training text is too small to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Broadcast the weights of at most this many frequent n-grams, which keeps hot keys out of
# the join.
MAX_BROADCAST_NGRAMS = 1 << 19

# Each pass rescans its input, so more passes trade time for disk space. Aggregation shares the disk
# with neither the text nor the model, whereas scoring needs both the full corpus and the full model.
TRAINING_PASSES = 4
SCORING_PASSES = 12
_AGGREGATION_PASSES = 3
_WAVE_TEXT_BYTES = 16 << 20

_SHARD_GRAMS = 1 << 19
_TEXT_BYTES_PER_NGRAM = 4
_JOIN_TEXT_BYTES = 16 << 20

# A packed row can be several megabytes. By default, Parquet buffers 100 and keeps copies as statistics.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#language": "true",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored as the tables `grams` and `languages` (language, shards, unknown).

    Each row of `grams` holds packed n-grams from one shard of a `language`, decoded by
    `training.entries`. `unknown` holds each model's log-probability of an out-of-vocabulary word,
    which is the baseline for every token's score.
    """

    training: NgramTrainer
    grams: DataFrame
    languages: DataFrame
    half: Column | None


def language_key() -> Column:
    """Hash `lang` to a numeric key. Null is treated as a separate language."""
    return F.xxhash64(F.col("lang").cast("string")).alias("language")


def train(
    docs: DataFrame,
    scratch: ScratchStorage,
    order: int = ORDER,
    max_waves: int = TRAINING_PASSES,
    half: Column | None = None,
    when_read: Callable[[], None] | None = None,
) -> LanguageModel:
    """Train a model for each `lang` on the `text` of every row, and store it in `scratch`.

    Each text is one sequence; texts without words are ignored. N-grams that end in the same two
    words are counted in one task; for trigrams, the language's vocabulary size bounds their number.
    `docs` is scanned once up front and once per pass. `max_waves` never changes the result.
    `when_read` is called once `docs` is no longer needed, so that a stored copy can be released.

    For cross-validation, `half` assigns each `doc_id` to fold 0 or 1. The same passes then also
    train a model on each fold, and store the weights needed to score the other fold.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    with ExitStack() as stack:
        stack.enter_context(default_settings(spark, _LARGE_ROW_PARQUET_OPTIONS))
        temp_storage = stack.enter_context(ScratchStorage(spark))
        fold = F.lit(0) if half is None else half
        texts = docs.select(
            language_key(), F.col("text").cast("string"), fold.alias("part")
        )
        sizes = texts.groupBy("language").agg(F.sum(_text_bytes()).alias("bytes"))
        sizes, text_bytes = temp_storage.save_counted(sizes.coalesce(1), F.col("bytes"))
        waves = _plan_shard_ranges(text_bytes, max_waves)
        # Every pass counts the same number of shards, and no text has more tokens than bytes.
        shards_per_wave = F.ceil(
            F.col("bytes") / (_SHARD_GRAMS * _TEXT_BYTES_PER_NGRAM * len(waves))
        )
        layout = sizes.select(
            "language", (shards_per_wave * len(waves)).alias("shards")
        )
        training = NgramTrainer(order, np.min_scalar_type(text_bytes), half is not None)

        texts = lookup_join(texts, layout, ["language"], "text")
        stores = [stack.enter_context(ScratchStorage(spark)) for _ in waves]
        wave_counts = [
            stores[wave.number].save(_count_ngrams(texts, training, wave))
            for wave in waves
        ]
        if when_read:
            when_read()

        all_counts = lookup_join(
            _union_by_name(wave_counts), layout, ["language"], "to"
        )
        aggregation_waves = _plan_shard_ranges(
            text_bytes, min(max_waves, _AGGREGATION_PASSES)
        )
        totals = _union_by_name(
            [
                temp_storage.save(_total(all_counts, training, wave))
                for wave in aggregation_waves
            ]
        )
        count_stats = all_counts.select("language", "census").union(
            totals.select("language", "census")
        )
        languages = scratch.save(
            _estimate_parameters(count_stats, order)
            .join(layout, "language")
            .coalesce(1)
        )

        totals, grams = (
            lookup_join(totals.drop("census"), layout, ["language"], "to"),
            [],
        )
        for wave, shards, store in zip(waves, wave_counts, stores, strict=True):
            wave_totals = totals.filter(
                f"`to` * {wave.count} DIV shards = {wave.number}"
            )
            shards = lookup_join(shards.drop("census"), languages, ["language"], "to")
            grams.append(
                scratch.save(
                    _compute_shard_weights(shards, wave_totals.drop("shards"), training)
                )
            )
            store.release()
    languages = languages.select("language", "shards", "estimates.unknown")
    return LanguageModel(training, _union_by_name(grams), languages, half)


def score(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    max_waves: int = SCORING_PASSES,
) -> DataFrame:
    """Return `doc_id`, `language`, `n_words` and `log_perplexity` for each document's full `text`.

    The end of the text counts as a token. The perplexity is null if there are no words or no model
    for `lang`. Rows with the same id and language are scored as one document, and rows without an
    id are dropped. `max_broadcast_ngrams` and `max_waves` affect performance, never the result.
    `docs` is scanned once up front and once per pass.

    A cross-validated model adds `held_out`, the log-perplexity under the other fold's model.
    It is only meaningful for documents in the training set.
    """
    spark = docs.sparkSession
    training = model.training
    result_storage = ScratchStorage(spark)
    texts = select_docs_with_id(docs, [language_key()])
    broadcast_model = spark.sparkContext.broadcast(
        _collect_frequent_ngrams(model, max_broadcast_ngrams)
    )
    broadcast_sums = texts.withColumn("bytes", _text_bytes()).mapInArrow(
        partial(_score_broadcast_ngrams, training, broadcast_model),
        f"{_sum_schema(training)}, bytes long, words long, ends long",
    )
    partial_sums = [result_storage.save(broadcast_sums)]

    # Replicate each model shard according to corpus size, and partition documents across replicas.
    sizes = partial_sums[0].groupBy("language").agg(F.sum("bytes").alias("bytes"))
    num_blocks = F.ceil(F.col("bytes") / _JOIN_TEXT_BYTES)
    byte_offset = F.sum("bytes").over(Window.orderBy("language")) - F.col("bytes")
    layout = sizes.join(model.languages, "language").withColumns(
        {
            "blocks": num_blocks,
            "copies": F.ceil(num_blocks / F.col("shards")),
            "before": byte_offset,
        }
    )
    layout, text_bytes = result_storage.save_counted(layout.coalesce(1), F.col("bytes"))
    texts = lookup_join(texts, layout, ["language"], "doc_id", "inner").drop("unknown")
    grams = lookup_join(model.grams, layout, ["language"], "to", "inner").drop(
        "unknown", "counts"
    )
    for wave in _plan_shard_ranges(text_bytes, max_waves):
        key_range = _key_range(wave, text_bytes)
        # Literal bounds are pushed down, so the scan can skip the models of other languages.
        active_languages = layout.withColumns(key_range).filter("low < high")
        min_language, max_language = active_languages.agg(
            F.min("language"), F.max("language")
        ).first()
        join_inputs = texts, grams.filter(
            F.col("language").between(min_language, max_language)
        )
        filtered_inputs = (
            df.withColumns(key_range).filter("low < high") for df in join_inputs
        )
        partial_sums.append(
            result_storage.save(
                _look_up_sharded_weights(*filtered_inputs, training, broadcast_model)
            )
        )
    broadcast_model.destroy()

    weight_columns = _weight_names(training)
    aggregations = (
        F.sum(name).alias(name) for name in (*weight_columns, "words", "ends")
    )
    sums = _union_by_name(partial_sums).groupBy("doc_id", "language").agg(*aggregations)
    means = [
        F.col(name) / UNITS_PER_NAT / (F.col("words") + F.col("ends"))
        for name in weight_columns
    ]
    full_score, *fold_scores = (
        F.when(F.col("words") > 0, -(F.col("unknown")[model_index] + mean))
        for model_index, mean in enumerate(means)
    )
    scores = [full_score.alias("log_perplexity")]
    if fold_scores:
        scores.append(
            F.when(model.half == 0, fold_scores[1])
            .otherwise(fold_scores[0])
            .alias("held_out")
        )
    return lookup_join(sums, layout, ["language"], "doc_id").select(
        "doc_id", "language", F.col("words").alias("n_words"), *scores
    )


def _weight_names(training: NgramTrainer) -> list[str]:
    return [f"weight_{model_index}" for model_index in range(training.models)]


def _weights_by_name(
    training: NgramTrainer, weights: np.ndarray
) -> dict[str, np.ndarray]:
    return dict(zip(_weight_names(training), weights, strict=True))


def _sum_schema(training: NgramTrainer) -> str:
    return ", ".join(
        f"{name} long" for name in ("doc_id", "language", *_weight_names(training))
    )


def _text_bytes() -> Column:
    """Return the size of `text` in bytes, plus one for the end marker."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def _plan_shard_ranges(text_bytes: int, max_ranges: int) -> list[ShardRange]:
    if max_ranges < 1:
        raise ValueError("there must be at least one wave")
    num_ranges = min(max_ranges, text_bytes // _WAVE_TEXT_BYTES + 1)
    return [ShardRange(index, num_ranges) for index in range(num_ranges)]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _language_message_schema(*fields: str, census: bool = False) -> str:
    count_stats_field = ", census array<array<array<long>>>"
    return f"{message_schema(*fields)}, language long" + census * count_stats_field


def _group_by_destination(messages: DataFrame) -> GroupedData:
    return messages.groupBy("language", "to")


def _count_ngrams(
    texts: DataFrame, training: NgramTrainer, wave: ShardRange
) -> DataFrame:
    """Return one row per shard in `wave`, with its highest-order n-grams and their counts."""
    partial_counts = texts.mapInArrow(
        partial(training.deal, wave),
        _language_message_schema("counts", "grams", "large"),
    )
    schema = _language_message_schema("words", "grams", "counts", "large", census=True)
    return _group_by_destination(partial_counts).applyInArrow(
        lambda messages: training.count(messages), schema
    )


def _total(shards: DataFrame, training: NgramTrainer, wave: ShardRange) -> DataFrame:
    """Aggregate the context and word totals in `wave` into messages for the shards that use them."""
    requests = shards.drop("census").mapInArrow(
        partial(training.ask, wave), _language_message_schema("counts", "keys", "large")
    )
    schema = _language_message_schema("counts", "owned", "large", census=True)
    return _group_by_destination(requests).applyInArrow(
        lambda messages: training.answer(messages), schema
    )


def _compute_shard_weights(
    shards: DataFrame, totals: DataFrame, training: NgramTrainer
) -> DataFrame:
    cogrouped = _group_by_destination(shards).cogroup(_group_by_destination(totals))
    schema = _language_message_schema(
        "words", "grams", "weights", "counts", "in_both", "loose"
    )
    return cogrouped.applyInArrow(
        lambda shard, messages: training.weigh(shard, messages), schema
    )


def _estimate_parameters(census: DataFrame, order: int) -> DataFrame:
    """Compute `estimates` per language and model: `discounts` by order, word `total` and `unknown`."""
    census = census.select("language", F.posexplode("census").alias("model", "census"))
    stats_by_order = [
        {
            name: F.sum(F.col("census")[level][index])
            for index, name in enumerate(COUNT_STATS_FIELDS)
        }
        for level in range(order)
    ]
    unigrams = stats_by_order[0]
    models = census.groupBy("language", "model").agg(
        F.array(*map(_compute_discounts, stats_by_order)).alias("discounts"),
        F.array(
            unigrams[1], unigrams[2], unigrams["grams"] - unigrams[1] - unigrams[2]
        ).alias("having"),
        unigrams["grams"].alias("words"),
        unigrams["total"].alias("total"),
    )
    # Distribute the discounted mass uniformly over the vocabulary plus one unknown word.
    discounted_mass = sum(
        F.col("having")[index] * F.col("discounts")[0][index] for index in range(3)
    )
    unknown_probability = F.try_divide(discounted_mass, F.col("total")) / (
        F.col("words") + 1
    )
    estimate = F.struct(
        "model", "discounts", "total", F.log(unknown_probability).alias("unknown")
    )
    return models.groupBy("language").agg(
        F.sort_array(F.collect_list(estimate)).alias("estimates")
    )


def _compute_discounts(having: dict[int | str, Column]) -> Column:
    """Compute the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    ratio = F.try_divide(having[1], having[1] + 2 * having[2])
    estimates = {
        k: k - (k + 1) * ratio * F.try_divide(having[k + 1], having[k])
        for k in (1, 2, 3)
    }
    is_valid = reduce(
        and_, [(value > 0) & (value < k) for k, value in estimates.items()]
    )
    return F.when(is_valid, F.array(*estimates.values())).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )


@dataclass(frozen=True)
class _BroadcastModel:
    """The part of a model broadcast to every task: at most 34 MB, regardless of model size."""

    keys: np.ndarray
    weights: np.ndarray

    def knows(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that are present in the hash table."""
        return self._slot_keys.take(self._slots(keys)) == keys

    def weights_of(self, known_keys: np.ndarray) -> np.ndarray:
        """Look up each model's weights for keys that are present in the hash table."""
        return self.weights.take(
            self._slot_places.take(self._slots(known_keys)), axis=0
        ).T

    @property
    def _size(self) -> int:
        return 2 << max(2 * len(self.keys) - 1, 1).bit_length()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & self._size - 1

    @cached_property
    def _slot_keys(self) -> np.ndarray:
        """The last key hashed to each slot. Empty slots hold a sentinel that cannot hash there."""
        keys = ~np.arange(self._size, dtype=np.uint64)
        keys[self._slots(self.keys)] = self.keys
        return keys

    @cached_property
    def _slot_places(self) -> np.ndarray:
        indices = np.zeros(self._size, np.int32)
        indices[self._slots(self.keys)] = np.arange(len(self.keys))
        return indices


def _collect_frequent_ngrams(model: LanguageModel, limit: int) -> _BroadcastModel:
    """Collect at most `limit` frequent n-grams to the driver, sorted by ascending count."""
    weight_columns = _weight_names(model.training)
    schema = ", ".join(
        ["key long", "count long", *(f"{name} int" for name in weight_columns)]
    )
    with default_settings(model.grams.sparkSession, SMALL_BATCH_SETTINGS):
        filter_frequent = partial(
            _filter_ngrams_above_count,
            _find_count_threshold(model, limit),
            model.training,
        )
        frequent = (
            model.grams.mapInArrow(filter_frequent, schema)
            .limit(limit)
            .toArrow()
            .sort_by("count")
        )
    weights = np.stack([frequent[name].to_numpy() for name in weight_columns], axis=1)
    return _BroadcastModel(frequent["key"].to_numpy().view(np.uint64), weights)


def _filter_ngrams_above_count(
    least: int, training: NgramTrainer, batches: Batches
) -> Batches:
    for table in map(pa.table, batches):
        (keys, weights), counts = training.entries(table), training.entry_counts(table)
        # Keep the start markers: they have a zero count but are contexts in every text.
        indices = np.flatnonzero((counts > least) | (counts == 0))
        columns = {
            "key": keys[indices].view(np.int64),
            "count": counts[indices].astype(np.int64),
        }
        yield pa.record_batch(
            columns | _weights_by_name(training, weights.take(indices, axis=1))
        )


def _find_count_threshold(model: LanguageModel, limit: int) -> int:
    """Find the lowest count that at most `limit` n-grams exceed. There are few distinct counts."""
    partial_histograms = model.grams.select("counts", "loose").mapInArrow(
        partial(_build_count_histogram, model.training), "count long, grams long"
    )
    histogram = partial_histograms.groupBy("count").agg(F.sum("grams").alias("grams"))
    running_total = F.sum("grams").over(Window.orderBy(F.desc("count")))
    over_limit = histogram.withColumn("at_least", running_total).filter(
        F.col("at_least") > limit
    )
    return over_limit.agg(F.max("count")).first()[0] or 1


def _build_count_histogram(training: NgramTrainer, batches: Batches) -> Batches:
    """Yield the number of n-grams with each `count`, excluding singletons."""
    for table in map(pa.table, batches):
        counts = training.entry_counts(table)
        counts, frequencies = np.unique(counts[counts != 1], return_counts=True)
        yield pa.record_batch({"count": counts.astype(np.int64), "grams": frequencies})


def _keys_by_length(tokens: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, yield the offset of the first n-gram's last token, and the n-gram keys."""
    yield 0, (keys := tokens)
    for end_offset in range(1, order):
        # An n-gram spanning two texts has an end marker before its last token, so it matches no model.
        yield end_offset, (keys := extended(keys[:-1], tokens[end_offset:]))


def _score_broadcast_ngrams(
    training: NgramTrainer, held: Broadcast, batches: Batches
) -> Batches:
    """Yield each text's `words` and `ends` counts, and the summed weights of its broadcast n-grams."""
    broadcast_model = held.value
    for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
        tokens, doc_offsets = tokenize_batch(batch, training.order)
        weight_sums = 0
        for end_offset, keys in _keys_by_length(tokens, training.order):
            matched_indices = np.flatnonzero(broadcast_model.knows(keys))
            matched_weights = broadcast_model.weights_of(keys[matched_indices])
            weight_sums += sum_segments(
                matched_weights,
                np.searchsorted(matched_indices, doc_offsets - end_offset),
            )
        columns = {name: batch[name].to_numpy() for name in ("doc_id", "language")}
        sizes = {
            "bytes": batch["bytes"].to_numpy(),
            "words": np.diff(doc_offsets) - training.order,
            "ends": np.ones(len(batch), np.int64),
        }
        yield pa.record_batch(columns | _weights_by_name(training, weight_sums) | sizes)


def _key_range(wave: ShardRange, text_bytes: int) -> dict[str, Column]:
    """Return the range [`low`, `high`) of the upper 32 bits of a language's keys in `wave`.

    The languages' key spaces are concatenated, each scaled to its text size, and a pass covers one
    contiguous range. A text is thus tokenized only in the passes that overlap its language.
    """
    bounds = {}
    for name, wave_index in (("low", wave.number), ("high", wave.number + 1)):
        fraction = (text_bytes * wave_index // wave.count - F.col("before")) / F.col(
            "bytes"
        )
        bounds[name] = F.floor(
            F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0)) * (1 << 32)
        )
    return bounds


def _look_up_sharded_weights(
    texts: DataFrame, grams: DataFrame, training: NgramTrainer, held: Broadcast
) -> DataFrame:
    """Sum the weights of each document's non-broadcast n-grams in the key range."""
    build_requests = partial(_build_lookup_requests, training.order, held)
    requests = texts.mapInArrow(
        build_requests, _language_message_schema("keys", "doc_ids", "lengths")
    )
    # A shard that spans the boundary between two passes is included in both.
    shard_in_range = "`to` BETWEEN shiftright(low * shards, 32) AND shiftright((high - 1) * shards, 32)"
    first_replica = F.col("to") * F.col("copies")
    replica_ids = F.explode(
        F.sequence(first_replica, first_replica + F.col("copies") - 1)
    )
    replicated_shards = grams.filter(shard_in_range).withColumn("to", replica_ids)
    cogrouped = _group_by_destination(requests).cogroup(
        _group_by_destination(replicated_shards)
    )
    responses = cogrouped.applyInArrow(
        lambda messages, shard: _join_shard(training, messages, shard),
        _language_message_schema("doc_ids", "weights"),
    )
    return _group_by_destination(responses).applyInArrow(
        lambda messages: _sum_block(training, messages), _sum_schema(training)
    )


def _build_lookup_requests(order: int, held: Broadcast, batches: Batches) -> Batches:
    """Route the `keys` missing from the broadcast model to a replica of their shard.

    Keys are grouped by document, and `lengths` gives the number of keys for each of the `doc_ids`.
    """
    broadcast_model = held.value
    for batch in rebatch_by_language(batches):
        tokens, doc_offsets = tokenize_batch(batch, order)
        min_key = shared(batch, "low") << 32
        max_key = (shared(batch, "high") << 32) - 1
        lookups = []
        for end_offset, keys in _keys_by_length(tokens, order):
            # Longer n-grams are sharded by their last two tokens.
            if end_offset < 2:
                end_positions = (
                    np.flatnonzero((keys >= min_key) & (keys <= max_key)) + end_offset
                )
                shard_keys = keys[end_positions - end_offset]
            in_bounds = slice(np.searchsorted(end_positions, end_offset), None)
            keys = keys[end_positions[in_bounds] - end_offset]
            misses = np.flatnonzero(~broadcast_model.knows(keys))
            row_indices = offsets_to_row_indices(
                np.searchsorted(end_positions[in_bounds][misses], doc_offsets)
            )
            lookups.append((keys[misses], shard_keys[in_bounds][misses], row_indices))

        keys, shard_keys, row_indices = map(np.concatenate, zip(*lookups, strict=True))
        doc_ids = batch["doc_id"].to_numpy()
        replicas = shared(batch, "copies")
        destinations = (
            hash_to_shard(shard_keys, shared(batch, "shards")) * replicas
            + _hash_partition_doc_ids(doc_ids, replicas)[row_indices]
        )
        sort_order = stable_argsort(row_indices)
        sort_order = sort_order[stable_argsort(destinations[sort_order])]
        keys = keys[sort_order]
        destinations = destinations[sort_order]
        row_indices = row_indices[sort_order]
        run_offsets = find_run_offsets(destinations, row_indices)
        lengths = np.diff(run_offsets).astype(np.uint32)
        starts = run_offsets[:-1]
        messages = pack_by_destination(
            batch,
            destinations[starts],
            doc_ids=doc_ids[row_indices[starts]],
            lengths=lengths,
        )
        column_index = messages.column_names.index("doc_ids")
        yield from messages.add_column(
            column_index,
            "keys",
            build_binary_column(keys, find_run_offsets(destinations)),
        ).to_batches()


def _join_shard(
    training: NgramTrainer, requests: pa.Table, grams: pa.Table
) -> pa.Table:
    """Look up the requested keys in this shard, and route each document's summed weights to its block."""
    model_keys, weights = training.entries(grams)
    request_indices, entry_indices = match_key_indices(
        unpack_field(requests, "keys", np.uint64), model_keys
    )
    run_offsets = np.searchsorted(
        request_indices,
        lengths_to_offsets(unpack_field(requests, "lengths", np.uint32)),
    )
    weights = sum_segments(weights.take(entry_indices, axis=1), run_offsets)
    has_match = np.diff(run_offsets) > 0
    doc_ids, weights = sum_by_key(
        unpack_field(requests, "doc_ids", np.int64)[has_match], weights[:, has_match]
    )
    source, num_blocks = (
        (grams, shared(grams, "blocks")) if len(grams) else (requests, 1)
    )
    return pack_by_destination(
        source,
        _hash_partition_doc_ids(doc_ids, num_blocks),
        doc_ids=doc_ids,
        weights=weights.T,
    )


def _sum_block(training: NgramTrainer, responses: pa.Table) -> pa.Table:
    weights = (
        unpack_field(responses, "weights", np.int64).reshape(-1, training.models).T
    )
    doc_ids, weights = sum_by_key(unpack_field(responses, "doc_ids", np.int64), weights)
    language = pa.repeat(responses["language"][0], len(doc_ids))
    return pa.table(
        {"doc_id": doc_ids, "language": language} | _weights_by_name(training, weights)
    )


def _hash_partition_doc_ids(doc_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    return hash_to_shard(mix64(doc_ids.view(np.uint64)), num_partitions)
