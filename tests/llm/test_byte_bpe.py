import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from pestlake.llm import byte_bpe, queries
from pestlake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, stored_rows


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, texts, ranks, **options):
    encoded_df = byte_bpe.encode(documents(spark, enumerate(texts)), ranks, **options)
    rows = encoded_df.withColumn(
        "decoded", byte_bpe.decode(F.col("ids"), ranks)
    ).collect()
    encode = make_reference_encoder(ranks)
    for row, text in zip(sorted(rows), texts, strict=True):
        assert row.ids == encode(text), text
        assert row.decoded == (text or "").encode()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    alphabet = "ab sté'l1 \n\t\x1c\x85  　​漢😀\U0001e4d0\U00011f04!"
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)
    ]
    long_words = ["a" * size for size in (255, 256, 257, 100_000)] + [
        "漢字" * 700,
        " " * 999,
    ]
    assert_round_trip(
        spark,
        [*EDGE_CASE_TEXTS, *fuzz_texts, *long_words, random_text(1, 50_000, 500)],
        ranks,
    )


@pytest.mark.parametrize("group_bytes", [byte_bpe.GROUP_BYTES, 500])
def test_merges_by_rank_then_left_to_right(spark, group_bytes):
    merged = [b"abab", b"bb", b"aa", b"ab", b"aab", b"bba", b"baba", b"aaaaa"]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + merged)
    }
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in [*range(1, 12)] * 30 + [300, 900]
    ]
    assert_round_trip(spark, texts, ranks, group_bytes=group_bytes)


def test_encodes_rows_with_duplicate_or_null_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, "a"), (1, "a"), (None, "b")]), ranks
    )
    assert encoded_df.collect() == [(1, [97]), (1, [97]), (None, [98])]
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})


def test_bpe_round_trip_query_matches_tiktoken(spark, data_root, ranks):
    folder = f"{data_root}/sf0.001"
    encode = make_reference_encoder(ranks)
    expected = []
    for row in stored_rows(folder):
        ids = encode(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, folder).collect())
    ) == sorted(expected)
