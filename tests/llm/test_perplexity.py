import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pestlake import runtime
from pestlake.llm import kneser_ney
from pestlake.llm.perplexity_filter import classify_by_perplexity, get_trusted_ids
from pestlake.llm.queries import read_corpus_table
from pestlake.runtime import ScratchStorage
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, random_text, words


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(
            ngram for text in filter(words, texts) for ngram in self.grams(text)
        )
        counts_by_order = {order: raw_counts}
        for length in range(order - 1, 0, -1):
            counts_by_order[length] = Counter(
                ngram[1:] for ngram in counts_by_order[length + 1]
            )
        self.vocabulary = [token for (token,) in counts_by_order[1]]
        self.discounts = {
            length: self.estimate(counts) for length, counts in counts_by_order.items()
        }
        self.followers = defaultdict(dict)
        for counts in counts_by_order.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def grams(self, text):
        tokens = [token for _, run in groupby(words(text)) for token in enumerate(run)]
        padded = [*range(self.order - 1), *tokens, "end"]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(tokens) + 1)
        ]

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(discounts, 1)):
                return [0, *discounts]
        return [0, *kneser_ney.FALLBACK_DISCOUNTS]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def log_perplexity(self, text):
        ngrams = self.grams(text)
        return -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)


def make_skewed_text(seed, length):
    """Generate synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(f"w{int(400 ** rng.random())}" for _ in range(length))


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_SHARD_GRAMS", 300)
    monkeypatch.setattr(kneser_ney, "_JOIN_TEXT_BYTES", 200)
    training = {
        "a": [make_skewed_text(n, 300) for n in range(25)],
        None: ["x y y y z", "", None, "x y"],
    }
    references = {
        lang: ReferenceKneserNeyModel(texts, order) for lang, texts in training.items()
    }
    context = references["a"].grams(training["a"][0])[5][:-1]
    tokens = [*references["a"].vocabulary, "unseen"]
    assert sum(
        references["a"].probability((*context, token)) for token in tokens
    ) == pytest.approx(1)

    texts = [
        *EDGE_CASE_TEXTS,
        "x y y y y z",
        training["a"][0],
        *(make_skewed_text(n, n) for n in range(50, 60)),
    ]
    pairs = [(text, lang) for text in texts for lang in ("a", None, "untrained")]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    expected = {
        doc_id: (
            references[lang].log_perplexity(text)
            if words(text) and lang in references
            else None
        )
        for doc_id, text, lang in rows
    }
    trusted_rows = [
        (0, text, lang) for lang, texts in training.items() for text in texts
    ]
    model = kneser_ney.train(
        documents(spark, trusted_rows, "lang string"), ScratchStorage(spark), order
    )
    for resident_ngrams in (0, 200):
        scores = kneser_ney.score(
            documents(spark, rows, "lang string"), model, resident_ngrams
        )
        actual = dict(scores.select("doc_id", "log_perplexity").collect())
        assert actual == pytest.approx(expected, abs=1e-5)


def test_scores_match_reference_model_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_WAVE_TEXT_BYTES", 100)
    monkeypatch.setattr(kneser_ney, "_SHARD_GRAMS", 1500)
    monkeypatch.setattr(kneser_ney, "_JOIN_TEXT_BYTES", 500)
    texts = [make_skewed_text(n % 30, 300) for n in range(35)]
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(texts)], "lang string"
    )
    model = kneser_ney.train(
        docs.filter("doc_id NOT BETWEEN 5 AND 9"), ScratchStorage(spark), 4, 3
    )
    scores = kneser_ney.score(docs, model, 50, 2).select("doc_id", "log_perplexity")
    reference = ReferenceKneserNeyModel(texts[:5] + texts[10:], 4)
    expected = dict(enumerate(map(reference.log_perplexity, texts)))
    assert dict(scores.collect()) == pytest.approx(expected, abs=1e-5)


def test_peak_training_storage_is_under_twice_key_and_weight_size(
    spark, monkeypatch, tmp_path
):
    stored_bytes = []
    original_save = ScratchStorage.save
    dir_ids = iter(range(1000))

    def save_spy(scratch, df):
        saved_df = original_save(scratch, df)
        stored_bytes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        return saved_df

    monkeypatch.setattr(
        runtime, "work_folder", lambda *_: f"{tmp_path}/{next(dir_ids)}"
    )
    monkeypatch.setattr(ScratchStorage, "save", save_spy)
    texts = [random_text(n, 1000, vocabulary=2000) for n in range(100)]
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(texts)], "lang string"
    )
    kneser_ney.train(docs, ScratchStorage(spark))
    ngram_count = sum(map(len, ReferenceKneserNeyModel(texts, 3).followers.values()))
    assert max(stored_bytes) / ngram_count < 2 * (8 + 4)


def test_stored_model_is_smaller_than_raw_keys(spark, monkeypatch, tmp_path):
    dir_ids = iter(range(1000))
    monkeypatch.setattr(
        runtime, "work_folder", lambda *_: f"{tmp_path}/{next(dir_ids)}"
    )
    texts = [random_text(n, 1000, vocabulary=2000) for n in range(100)]
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(texts)], "lang string"
    )
    kneser_ney.train(docs, ScratchStorage(spark))
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert (
        0
        < stored_bytes
        < 8 * sum(map(len, ReferenceKneserNeyModel(texts, 3).followers.values()))
    )


@pytest.mark.parametrize(("order", "waves"), [(1, 2), (2, 1), (4, 4)])
def test_single_training_run_produces_out_of_fold_scores(
    spark, monkeypatch, order, waves
):
    monkeypatch.setattr(kneser_ney, "_WAVE_TEXT_BYTES", 100)
    monkeypatch.setattr(kneser_ney, "_SHARD_GRAMS", 1500)
    monkeypatch.setattr(kneser_ney, "_JOIN_TEXT_BYTES", 2000)
    # A few n-grams occur hundreds of times, and one language appears in only one fold.
    rows = [
        (n, make_skewed_text(n, 300) + " x y" * 300 * (n < 6), "aab"[n % 3])
        for n in range(40)
    ]
    rows.append((40, "on its own", None))
    docs = documents(spark, rows, "lang string")
    with ScratchStorage(spark) as scratch:
        model = kneser_ney.train(
            scratch.save(docs),
            ScratchStorage(spark),
            order,
            waves,
            F.col("doc_id") % 2,
            scratch.release,
        )
    actual = kneser_ney.score(docs, model, 50, 3).orderBy("doc_id").collect()

    for (doc_id, text, lang), scores in zip(rows, actual, strict=True):
        same_lang_texts = {
            n: other_text for n, other_text, other_lang in rows if other_lang == lang
        }
        other_fold = [
            other_text
            for n, other_text in same_lang_texts.items()
            if n % 2 != doc_id % 2
        ]
        expected = [
            (
                ReferenceKneserNeyModel(texts, order).log_perplexity(text)
                if texts
                else None
            )
            for texts in (same_lang_texts.values(), other_fold)
        ]
        assert [scores.log_perplexity, scores.held_out] == pytest.approx(
            expected, abs=1e-5
        )


def test_classifies_edge_case_rows(spark):
    clean = [(n, make_skewed_text(n, 200), "a") for n in range(60)]
    duplicates = [(n, clean[50][1], "a") for n in range(1000, 1200)]
    rejected = [(100, random_text(1, 200), "a"), (101, "w1 " * 200, "a")]
    rejected += [(102, None, "a"), (103, " ", "b")]
    accepted = [
        (200, make_skewed_text(0, 100_000), "a"),
        (201, "no model", "b"),
        (202, "no language", None),
    ]
    rows = [*clean, *duplicates, *rejected, *accepted, clean[55], (None, "no id", "a")]
    trusted_ids = spark.range(40).toDF("doc_id")
    actual = classify_by_perplexity(
        documents(spark, rows, "lang string"), trusted_ids, max_trusted_documents=30
    ).collect()
    assert len(actual) == len(rows) - 2
    assert sorted(row.doc_id for row in actual if not row.kept) == [100, 101, 102, 103]
    assert sum(row.trained_on for row in actual) == 30


def test_threshold_is_robust_to_low_quality_text_and_near_duplicates(spark):
    # Synthetic low-quality text and near-duplicates. Half of the near-duplicates are trusted.
    clean = [(n, make_skewed_text(n, 200), "a") for n in range(150)]
    low_quality = [(n, random_text(n, 200), "a") for n in range(150, 300)]
    near_duplicates = [(n, edited(clean[0][1], n, 1), "a") for n in range(300, 450)]
    trusted_ids = spark.range(450).filter("id < 80 OR id >= 375").toDF("doc_id")
    baseline, mixed = (
        classify_by_perplexity(
            documents(spark, rows, "lang string"), trusted_ids
        ).collect()
        for rows in (clean, clean + low_quality + near_duplicates)
    )
    assert sorted(row.doc_id for row in mixed if not row.kept) == list(range(150, 300))
    assert {row.max_perplexity for row in mixed} == {baseline[0].max_perplexity}


def test_language_with_too_few_trusted_documents_is_filtered_with_warning(spark):
    rows = [
        *((n, make_skewed_text(n, 200), "a") for n in range(60)),
        (60, random_text(1, 200), "a"),
    ]
    trusted_ids = spark.range(10).toDF("doc_id")
    with pytest.warns(UserWarning, match="too few trusted documents"):
        actual = classify_by_perplexity(
            documents(spark, rows, "lang string"), trusted_ids
        ).collect()
    assert [row.doc_id for row in actual if not row.kept] == [60]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "lang string")
    assert classify_by_perplexity(docs, docs).count() == 0


def test_trusted_ids_require_consistent_positive_labels(spark):
    rows = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
        (1, 1, 0),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert sorted(get_trusted_ids(labels).collect()) == [(1,), (2,)]


def test_predicts_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 2 == 0
    trusted_ids = get_trusted_ids(labels.filter(~is_held_out))
    predictions_df = classify_by_perplexity(
        read_corpus_table(spark, data_dir), trusted_ids
    )
    eval_df = predictions_df.filter("n_words >= 50").join(
        labels.filter(is_held_out), "doc_id"
    )
    pass_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97
    assert pass_rates[0] < 0.15


def test_model_and_threshold_use_all_trusted_documents(spark):
    texts = [make_skewed_text(n, 25) for n in range(1401)]
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(texts)], "lang string"
    )
    trusted_ids = spark.range(1400).toDF("doc_id")
    actual = classify_by_perplexity(docs, trusted_ids).orderBy("doc_id").collect()
    assert [row.trained_on for row in actual] == [True] * 1400 + [False]
    expected = ReferenceKneserNeyModel(texts[:-1], 3).log_perplexity(texts[-1])
    assert math.log(actual[-1].perplexity) == pytest.approx(expected, abs=1e-5)

    folds = dict(
        trusted_ids.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(2))).collect()
    )
    models = [
        ReferenceKneserNeyModel([texts[n] for n in folds if folds[n] != fold], 3)
        for fold in (0, 1)
    ]
    scores = sorted(models[fold].log_perplexity(texts[n]) for n, fold in folds.items())
    q1, q3 = scores[349], scores[1049]
    assert math.log(actual[0].max_perplexity) == pytest.approx(
        4 * q3 - 3 * q1, abs=0.005
    )
