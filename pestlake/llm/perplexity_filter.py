"""Quality classifier that rejects documents with high perplexity under a model of trusted text."""

import warnings
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pestlake.llm import kneser_ney
from pestlake.llm.blocks import select_docs_with_id
from pestlake.llm.expressions import WORD_PATTERN
from pestlake.llm.jaccard_join import join_similar_documents
from pestlake.operators.lookups import lookup_join
from pestlake.operators.ordered import top_k
from pestlake.runtime import ScratchStorage, scratch_scope

OUTLIER_FENCE = 3.0
MIN_DISTINCT_SCORES = 8

_DOCUMENT_KEY = ["doc_id", "language"]

# Quantiles are computed from a log-perplexity histogram with this many bins per nat.
_BINS_PER_NAT = 1000

# Join the corpus to the trusted ids in batches, so shuffle files never hold all of it at once.
_JOIN_PARTS = 2


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id` of documents labelled high quality, and never low quality or toxic."""
    is_trusted = (F.min("quality") == 1) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0)
    return (
        labels.groupBy("doc_id")
        .agg(is_trusted.alias("good"))
        .filter("good")
        .select("doc_id")
    )


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    order: int = kneser_ney.ORDER,
    max_trusted_documents: int | None = None,
    fence: float = OUTLIER_FENCE,
) -> DataFrame:
    """Score each document's `text` with a model of its `lang` and flag high-perplexity outliers.

    Documents in `trusted_ids` are deduplicated to one per group of exact and near duplicates. All
    remaining ones are used both to train their language's model and to set its threshold by 2-fold
    cross-validation: each fold is scored by a model of the other, and the threshold is
    Q3 + `fence` * IQR of these log-perplexities. Untrusted documents therefore cannot affect it,
    however many are low quality or duplicates. For a quick trial, set `max_trusted_documents` to
    sample at most that many per language by hash.

    A language with fewer than 2 * `MIN_DISTINCT_SCORES` training documents has too few to hold out.
    Its quartiles fall back to all of its non-training documents, with a warning, since many
    low-quality documents among them would inflate the threshold.

    Returns `doc_id`, `lang`, `n_words`, `perplexity`, `max_perplexity`, `trained_on` and `kept`.
    Documents without words have no perplexity and are rejected. Null `lang` is a separate language.
    A language with no trusted text or fewer than `MIN_DISTINCT_SCORES` scores has no threshold, and
    its documents are kept. The threshold is inclusive. Rows with the same id and language form one
    document, rows with a null id are dropped, and text is never truncated.
    """
    result_storage = ScratchStorage(docs.sparkSession)
    input_df = select_docs_with_id(docs, [F.col("lang").cast("string")])
    doc_languages = input_df.select(
        "doc_id", "lang", kneser_ney.language_key()
    ).distinct()
    with ScratchStorage(docs.sparkSession) as scratch, ScratchStorage(
        docs.sparkSession
    ) as training_storage:
        with ScratchStorage(docs.sparkSession) as selection_storage:
            texts = _materialize_trusted_texts(input_df, trusted_ids, selection_storage)
            training_keys = _deduplicate_trusted(texts, scratch)
            if max_trusted_documents is not None:
                hash_order = [F.xxhash64("doc_id"), "doc_id"]
                sampled = top_k(
                    training_keys,
                    ["language"],
                    hash_order,
                    max_trusted_documents,
                    "rank",
                )
                training_keys = scratch.save(sampled.drop("rank"))
            texts = training_storage.save(_select_texts(texts, training_keys))

        with scratch_scope():
            model_storage = ScratchStorage(docs.sparkSession)
            fold = F.pmod(F.xxhash64("doc_id"), F.lit(2))
            model = kneser_ney.train(
                texts,
                model_storage,
                order,
                kneser_ney.TRAINING_PASSES,
                fold,
                training_storage.release,
            )
            scored = kneser_ney.score(input_df, model).join(
                doc_languages, _DOCUMENT_KEY
            )
            training_flags = training_keys.withColumn("trained_on", F.lit(True)).hint(
                "merge"
            )
            scores = result_storage.save(
                scored.join(training_flags, _DOCUMENT_KEY, "left").fillna(False)
            )

        thresholds = scratch.save(
            _compute_score_thresholds(
                _compute_held_out_scores(scores, training_keys, scratch), fence
            )
        )
        non_training_scores = scores.filter(~F.col("trained_on"))
        fallback_scores = lookup_join(
            non_training_scores, thresholds, ["language"], "doc_id"
        ).filter(F.col("limit").isNull())
        fallback_thresholds, n_fallback_languages = scratch.save_counted(
            _compute_score_thresholds(fallback_scores, fence)
        )
        thresholds = result_storage.save(thresholds.union(fallback_thresholds))

    if n_fallback_languages:
        warnings.warn(
            f"{n_fallback_languages} language(s) have too few trusted documents to hold out; their limits come"
            " from the unfiltered documents and may let junk through",
            stacklevel=2,
        )
    within_threshold = F.coalesce(
        F.col("log_perplexity") <= F.col("limit"), F.lit(True)
    )
    return lookup_join(scores, thresholds, ["language"], "doc_id").select(
        "doc_id",
        "lang",
        "n_words",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp("limit").alias("max_perplexity"),
        "trained_on",
        ((F.col("n_words") > 0) & within_threshold).alias("kept"),
    )


def _materialize_trusted_texts(
    docs: DataFrame, trusted_ids: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Materialize the rows with a trusted `doc_id`, so the corpus is shuffled only once."""
    ids = trusted_ids.select("doc_id")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_JOIN_PARTS))
    joined = (
        docs.filter(bucket == n).join(ids, "doc_id", "left_semi")
        for n in range(_JOIN_PARTS)
    )
    return reduce(DataFrame.union, map(scratch.save, joined))


def _deduplicate_trusted(texts: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return the lowest trusted `doc_id` per `language` and near-duplicate group."""
    texts = texts.filter(F.col("text").rlike(WORD_PATTERN))
    with scratch_scope():
        components = join_similar_documents(texts).members.select(
            "doc_id", "component_id"
        )
        members = (
            texts.select("doc_id", kneser_ney.language_key())
            .distinct()
            .join(components, "doc_id")
        )
        representatives = members.groupBy("language", "component_id").agg(
            F.min("doc_id").alias("doc_id")
        )
        return scratch.save(representatives.drop("component_id"))


def _select_texts(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    return docs.select("*", kneser_ney.language_key()).join(
        doc_keys, _DOCUMENT_KEY, "left_semi"
    )


def _compute_held_out_scores(
    scores: DataFrame, training_keys: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Return out-of-fold scores for languages with enough training documents."""
    counts = scratch.save(training_keys.groupBy("language").count().coalesce(1))
    with_counts = lookup_join(
        scores.filter("trained_on"), counts, ["language"], "doc_id"
    )
    eligible = with_counts.filter(F.col("count") >= 2 * MIN_DISTINCT_SCORES)
    return eligible.select("language", F.col("held_out").alias("log_perplexity"))


def _compute_score_thresholds(scores: DataFrame, fence: float) -> DataFrame:
    """Compute each language's `limit` from a histogram whose size is independent of corpus size."""
    score_bin = F.ceil(F.col("log_perplexity") * _BINS_PER_NAT).alias("step")
    distinct_scores = scores.select("language", "log_perplexity").dropna().distinct()
    language_window = Window.partitionBy("language")
    histogram = distinct_scores.groupBy("language", score_bin).count()
    histogram = histogram.withColumns(
        {
            "reached": F.sum("count").over(language_window.orderBy("step")),
            "total": F.sum("count").over(language_window),
        }
    )
    q1, q3 = (
        F.min(F.when(F.col("reached") >= quantile * F.col("total"), F.col("step")))
        for quantile in (0.25, 0.75)
    )
    threshold = (q3 + fence * (q3 - q1)) / _BINS_PER_NAT
    eligible = histogram.filter(F.col("total") >= MIN_DISTINCT_SCORES)
    return eligible.groupBy("language").agg(threshold.alias("limit")).coalesce(1)
