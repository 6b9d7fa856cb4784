import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pestlake.llm import queries
from pestlake.llm.packing import (
    assemble_sequences,
    find_minimum_slack_patterns,
    pack_documents,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, stored_rows


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def filled_lengths(pieces, capacity):
    """Return the token count of each sequence, asserting there are no gaps or overlaps."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert list(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=8))
def test_each_pattern_minimizes_slack_over_remaining_lengths(histogram):
    remaining = Counter(histogram)
    for lengths, n_sequences in find_minimum_slack_patterns(histogram, 40):
        longest, *others = sorted(remaining.elements(), reverse=True)
        subset_sums = {longest}
        for length in others:
            subset_sums |= {
                total + length for total in subset_sums if total + length <= 40
            }
        assert (lengths[0], sum(lengths)) == (longest, max(subset_sums))
        remaining.subtract(lengths * n_sequences)
        assert n_sequences > 0 and min(remaining.values()) >= 0
    assert not +remaining


def test_pattern_count_does_not_grow_with_corpus_size():
    rng = np.random.default_rng(0)
    histogram = {
        length: int(rng.integers(10**9, 2 * 10**9)) for length in range(1, 1024)
    }
    assert len(list(find_minimum_slack_patterns(histogram, 1024))) < 4 * 1024


def test_edge_case_rows_have_each_token_packed_once(
    spark, many_tasks, tokenizer, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n % 50) for n in range(300)),
        random_text(0, 30_000),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    docs = documents(spark, rows).repartition(3)
    pieces = pack_documents(
        docs, tokenizer_path, 0, capacity=64, max_padding=1
    ).collect()
    assert Counter(row[:5] for row in pieces) == Counter(
        expected_pieces(rows, tokenizer, 64)
    )
    token_counts = filled_lengths(pieces, 64)
    assert sum(token_counts) > 0.99 * 64 * len(token_counts)


def test_duplicates_too_long_to_share_a_sequence_split_at_most_once(
    spark, tokenizer, tokenizer_path
):
    rows = [(n, "so" + " on" * 38) for n in range(100)]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path, 0, capacity=64
    ).collect()
    assert filled_lengths(pieces, 64) == [64] * 62 + [32]
    for doc_id, *_, ids in expected_pieces(rows, tokenizer, 64):
        doc_pieces = sorted(piece for piece in pieces if piece.doc_id == doc_id)
        assert (
            len(doc_pieces) <= 2 and b"".join(piece.ids for piece in doc_pieces) == ids
        )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    rows = [
        make_piece(0, 2, 50_000),
        make_piece(0, 0, 1, 200),
        make_piece(1, 0, 5, 6, 7, 8),
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces, pad_id=9, capacity=6).collect())
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) for row in sequences
    ] == [
        ([1, 200, 50_000, 9, 9, 9], [0, 2]),
        ([5, 6, 7, 8], [0]),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, 0).count() == 0


def test_query_packs_all_documents_with_high_utilization(spark, data_root, tokenizer):
    data_dir = f"{data_root}/sf0.01"
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(data_dir)]
    encoded_docs = {
        doc_id: ids for doc_id, *_, ids in expected_pieces(rows, tokenizer, 1 << 30)
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        ids = np.frombuffer(encoded_docs[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(ids) // 4 for doc_id, ids in encoded_docs.items()
    }
    token_counts = filled_lengths(pieces, 1024)
    assert sum(token_counts) > 0.995 * 1024 * len(token_counts)
