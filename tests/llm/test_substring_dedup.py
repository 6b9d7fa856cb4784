import hashlib

import pytest

from pestlake.llm import queries
from pestlake.llm.substring_dedup import remove_duplicate_passages
from pestlake.runtime import default_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    run_reference_sql,
    stored_rows,
    words,
)


def brute_force(rows, window):
    """Return the document ID, original word count and retained words for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens = words(text)
        for start in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tuple(tokens[start : start + window]), doc_id)
    result = []
    for doc_id, text in rows:
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window + 1):
            if first_doc_ids[tuple(tokens[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        retained = [word for i, word in enumerate(tokens) if i not in removed_positions]
        result.append((doc_id, len(tokens), retained))
    return sorted(result)


@pytest.mark.parametrize(
    ("window", "sketch_width", "vocabulary"),
    [(50, None, 1000), (50, 2, 1000), (6, None, 4), (1, 9, 9000)],
)
def test_matches_brute_force(spark, many_tasks, window, sketch_width, vocabulary):
    passage = random_text(0, 120, vocabulary)
    texts = [
        f"{random_text(n, 7 * n, vocabulary)}\n{edited(passage, n, n % 3)}"
        for n in range(1, 30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        "echo " * 300,
        "echo " * 60,
    ]
    rows = [((-1) ** i * i << 33, text) for i, text in enumerate(texts)]
    rows += [rows[3], (rows[4][0], "another text with that id")]
    deduped_rows = remove_duplicate_passages(
        documents(spark, rows), window, sketch_width=sketch_width, block_bytes=4000
    ).collect()
    actual = sorted((row.doc_id, row.n_words, words(row.text)) for row in deduped_rows)
    assert actual == brute_force(rows, window)
    for row in deduped_rows:
        assert row.n_removed == row.n_words - len(words(row.text))
        assert row.n_removed == sum(span.end - span.start for span in row.spans)


def test_preserves_whitespace_nulls_and_passthrough_columns(spark):
    rows = [
        (1, "a b c d", "x"),
        (2, " new\n\ta  b\nc end\n", None),
        (3, None, "z"),
        (4, "a b", "w"),
        (5, "p q r p q r", "v"),
        (None, "a b c", "u"),
    ]
    docs = documents(spark, rows, "lang string")
    deduped_rows = (
        remove_duplicate_passages(docs, 3, carry=["lang", "block"])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.spans, row.lang) for row in deduped_rows] == [
        ("a b c d", [], "x"),
        (" new\n\tend\n", [(1, 4)], None),
        (None, [], "z"),
        ("a b", [], "w"),
        ("p q r p q r", [], "v"),
    ]
    assert {row.block for row in deduped_rows} == {"unrelated"}


def test_detects_duplicate_passage_at_end_of_long_text(spark):
    passage = random_text(1, 50)
    rows = [
        (1, passage),
        (2, f"{random_text(2, 300_000)} {passage}"),
        (3, passage.partition(" ")[2]),
    ]
    deduped_df = remove_duplicate_passages(documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: 50,
        3: 0,
    }


def test_handles_block_split_across_arrow_batches(spark):
    rows = [(doc_id, random_text(doc_id, 60)) for doc_id in range(40)]
    with default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2000}):
        deduped_df = remove_duplicate_passages(documents(spark, rows))
        assert sorted(deduped_df.select("doc_id", "text").collect()) == rows


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0


def test_query_shuffles_text_once_and_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(data_dir)]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in brute_force(rows, 50)
    ]
    result = queries.substring_dedup(spark, data_dir)
    assert sorted(map(tuple, result.collect())) == expected
    assert run_reference_sql(data_dir, "substring_dedup") == expected
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
