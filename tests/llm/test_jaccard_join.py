import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pestlake.llm import queries
from pestlake.llm.jaccard_join import DOCUMENT_WEIGHT, join_similar_documents
from pestlake.llm.voronoi import JoinConfig, Region, build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    edited,
    random_text,
    run_reference_sql,
    stored_rows,
)


def shingles(text, length=5):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    return {tuple(tokens[start : start + length]) for start in starts}


def exact_similar_pairs(sets, threshold=Fraction(3, 4)):
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * len(sets[a] | sets[b])
    }


def brute_force(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = exact_similar_pairs(sets)
    roots = reference_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted((n, len(sets[n]), roots[n], degrees[n]) for n in sets)


def make_near_duplicate_corpus():
    """Build exact duplicates, tight and loose clusters, a similarity chain and texts sharing a passage."""
    passage = random_text(1, 120)
    tokens = random_text(2, 900).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "äö äö",
        "ÄÖ ÄÖ",
        *[random_text(3, 30)] * 25,
    ]
    texts += [edited(random_text(4, 200), n, 1 + n % 3) for n in range(70)]
    texts += [edited(random_text(5, 100), n, 1 + n % 5) for n in range(70)]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 800, 9)]
    texts += [
        f"{passage} {random_text(100 + n % 12, 5 + n % 12 * 3)} {n}" for n in range(90)
    ]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("all_links", [False, True])
def test_splitting_large_regions_preserves_edges(spark, all_links):
    rows = make_near_duplicate_corpus()
    result = join_similar_documents(
        documents(spark, rows),
        all_links=all_links,
        pivots=3,
        tile_weight=20 * DOCUMENT_WEIGHT,
        block_bytes=20_000,
    )
    members = sorted(map(tuple, result.members.drop("representative").collect()))
    assert members == [row[: 3 + all_links] for row in brute_force(rows)]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10)])
@pytest.mark.parametrize("pivots", [1, 2, 8])
def test_recursive_join_within_task_is_exact(threshold, pivots):
    texts = [text for _, text in make_near_duplicate_corpus() if shingles(text)]
    texts += [random_text(n, 4 + n % 9, vocabulary=3) for n in range(150)]
    random.Random(pivots).shuffle(texts)
    expected = exact_similar_pairs(
        {n: shingles(text, 2) for n, text in enumerate(texts)}, threshold
    )
    for all_links in (True, False):
        config = JoinConfig(2, threshold, pivots, all_links)
        region = Region(*build_shingle_sets(pa.array(texts), 2), config)
        region.join(np.arange(len(texts)))
        edges = {tuple(sorted(pair)) for pair in region.links().T.tolist()}
        assert reference_components(range(len(texts)), edges) == reference_components(
            range(len(texts)), expected
        )
        assert edges == expected or not all_links


def test_threshold_is_inclusive_and_edge_case_rows_are_retained(spark):
    tokens = random_text(1, 104).split()
    long_text = random_text(2, 200_000)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:79])),
        (3, " ".join(tokens[-78:])),
    ]
    rows += [
        (4, long_text),
        (5, edited(long_text, 0, 3000)),
        (5, "short"),
        (6, "Short"),
    ]
    rows += [(7, None), (7, None), (None, "short")]
    members = join_similar_documents(documents(spark, rows)).members
    assert sorted(members.select("doc_id", "component_id").collect()) == list(
        zip([1, 2, 3, 4, 5, 5, 6, 7, 7], [1, 1, 3, 4, 4, 4, 4, 7, 7])
    )


def test_empty_input_returns_no_rows(spark):
    assert join_similar_documents(documents(spark, [])).members.count() == 0


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force(
        (row["doc_id"], row["text"]) for row in stored_rows(data_dir)
    )
    actual = queries.jaccard_groups(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == [row[:3] for row in expected]
    assert sorted(map(tuple, actual)) == run_reference_sql(data_dir, "jaccard_groups")
