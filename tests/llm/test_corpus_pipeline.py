import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from pestlake.llm import kneser_ney
from tests.llm.corpora import documents, edited, random_text

EXTRA_COLUMNS_DDL = "lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    labels = spark.range(20).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_packed_sequences_reflect_all_stages(spark, folder, tokenizer):
    clean_texts = {
        doc_id: random_text(doc_id, 200, vocabulary=40) for doc_id in range(50)
    }
    unique_text = random_text(60, 200, vocabulary=40)
    # Synthetic low-quality text, duplicates and a fake credential.
    injected_texts = {
        100: random_text(100, 200).upper(),
        101: clean_texts[30],
        102: edited(clean_texts[31], 0, 1),
        103: f"{unique_text} {clean_texts[32]}",
        104: f"{random_text(61, 900, vocabulary=40)} password=hunter2hunter2",
        105: None,
        106: " ",
        107: random_text(62, 50_000, vocabulary=40),
        None: clean_texts[33],
    }
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    rows += [rows[40], (108, "no language", None, "web", 11)]
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{folder}/documents.parquet"
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    redacted = injected_texts[104].replace("hunter2hunter2", "[REDACTED]")
    expected = clean_texts | {
        103: f"{unique_text} ",
        104: redacted,
        107: injected_texts[107],
        108: "no language",
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


def test_all_stages_handle_empty_input(spark, folder):
    docs = documents(spark, [], EXTRA_COLUMNS_DDL)
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        assert result.count() == 0
        assert (
            result.dtypes == docs.select(DOCUMENT_COLUMNS).dtypes or name == "packing"
        )


def test_quality_stage_trains_on_all_trusted_documents(spark, tmp_path, monkeypatch):
    labels = spark.range(1400).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    # The last document is synthetic low-quality text.
    texts = [
        *(random_text(n, 30, vocabulary=40) for n in range(1400)),
        random_text(0, 30).upper(),
    ]
    docs = documents(
        spark,
        [(n, text, "en", None, None) for n, text in enumerate(texts)],
        EXTRA_COLUMNS_DDL,
    )
    training_sizes = []
    original_train = kneser_ney.train

    def train_spy(df, *args):
        training_sizes.append(df.count())
        return original_train(df, *args)

    monkeypatch.setattr(kneser_ney, "train", train_spy)
    filtered_df = corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    assert max(training_sizes) == 1400
    assert filtered_df.filter("doc_id = 1400").isEmpty()
