import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pestlake.llm import queries, tokenizing
from pestlake.llm.range_coder import compress, decompress
from pestlake.llm.token_files import (
    CorruptBlockError,
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from pestlake.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, stored_rows


def expected_rows(rows, tokenizer):
    start, result = 0, []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        result.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return result


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(0, 70_000) | st.integers(0, 3), min_size=1, max_size=700))
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decompress(compress(np.array(ids, "<u4"))).tolist() == ids


def make_second_order_sequence(size):
    """Generate token IDs that are predictable from the previous two IDs, but not from one alone."""
    rng = np.random.default_rng(0)
    return np.tile(rng.integers(0, 256, 2000), size // 2000)


@pytest.mark.parametrize(
    ("ids", "most_bits"),
    [
        (np.zeros(400_000, int), 0.3),
        (np.random.default_rng(0).choice([5, 50_000], 400_000, p=[0.9, 0.1]), 1.0),
        (np.arange(400_000) % 4099, 1.0),
        (make_second_order_sequence(400_000), 2.0),
        (np.random.default_rng(0).integers(0, 4096, 400_001), 12.7),
    ],
    ids=["constant", "order 0", "order 1", "order 2", "random"],
)
def test_range_coder_meets_compression_target_for_each_context_order(ids, most_bits):
    block = compress(ids.astype("<u4"))
    assert np.array_equal(decompress(block), ids)
    assert 8 * len(block) / len(ids) < most_bits


def test_detects_corruption_at_any_offset():
    block = encode_block(
        np.array([4, 9]), np.array([3, 2]), np.array([1, 2, 3, 4, 5], "<u4")
    )
    assert [part.tolist() for part in decode_block(block)] == [
        [4, 9],
        [3, 2],
        [1, 2, 3, 4, 5],
    ]
    for i in range(len(block)):
        # Simulate corruption by truncating the block or flipping a bit.
        for corrupted in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_SLOTS", 256)
    monkeypatch.setattr(tokenizing, "_MEMORY_IDS", 100_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    alphabet = "ab   sté'l1.,\0\n\n\t\x1c\x85   　漢😀!"
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(5000)
    ]
    long_texts = [random_text(n, 60_000, 900) for n in range(9)]
    for texts in (
        [*EDGE_CASE_TEXTS, *fuzz_texts],
        fuzz_texts[::-1],
        [None],
        long_texts,
    ):
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        actual = [
            part.tolist()
            for _, ids, offsets in encoder.encode([batch], 7)
            for part in np.split(ids, offsets[1:-1])
        ]
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        assert actual == [[*encoding.ids, 7] for encoding in encodings]


def test_round_trip_orders_documents_by_id(
    spark, many_tasks, tmp_path, tokenizer, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 10 * n) for n in range(25)),
        random_text(99, 60_000),
    ]
    rows = [((-1) ** i * i << 33, text) for i, text in enumerate(texts)]
    rows += [rows[12], (rows[13][0], "another text with that id")]
    docs = documents(spark, [*rows, (None, "no id")])
    write_token_files(docs, str(tmp_path), tokenizer_path, 2, block_tokens=500)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert list(map(tuple, actual)) == expected_rows(rows, tokenizer)

    write_token_files(docs.limit(0), str(tmp_path), tokenizer_path, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, data_root, tokenizer):
    data_dir = f"{data_root}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(data_dir)]
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(rows, tokenizer)
    ]
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, data_dir).collect()))
        == expected
    )
