import numpy as np
import pytest

from pestlake.llm import queries
from pestlake.llm.nn_descent import SearchConfig, find_near_duplicates
from tests.llm.corpora import (
    reference_components,
    stored_rows,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df)


def exact_similar_pairs(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_match = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] < ids)
    )
    return {(ids[a], ids[b]) for a, b in zip(*np.nonzero(is_match))}


def brute_force(rows):
    edges = exact_similar_pairs(rows)
    roots = reference_components([row[0] for row in rows], edges)
    degrees = np.bincount(np.array(list(edges), int).ravel(), minlength=max(roots) + 1)
    return sorted((n, degrees[n], root, n == root) for n, root in roots.items())


def make_clustered_vectors(seed):
    """Generate singletons, pairs, a cluster far larger than a neighbour list, duplicates and a chain."""
    rng = np.random.default_rng(seed)
    vectors = list(rng.standard_normal((600, 24)))
    for size in [2] * 60 + [5, 11, 160]:
        vectors += list(rng.standard_normal(24) + 0.1 * rng.standard_normal((size, 24)))
    vectors += [vectors[-1]] * 30
    vectors += [
        np.pad([np.cos(angle), np.sin(angle)], (0, 22))
        for angle in np.arange(0, 3, 0.09)
    ]
    ids = rng.permutation(len(vectors))
    labels = rng.random(len(vectors)) < 0.2
    return [
        (int(n), v.tolist(), int(label)) for n, v, label in zip(ids, vectors, labels)
    ]


def test_nn_descent_reaches_full_recall_from_poor_initial_graph(spark):
    rows = make_clustered_vectors(1)
    config = SearchConfig(
        max_neighbours=1000, projections=3, leaf=16, tile=64, target_recall=1.0
    )
    result = find_near_duplicates(embeddings(spark, rows), search=config)
    assert result.recall == 1.0
    assert sorted(row[:4] for row in result.vectors.collect()) == brute_force(rows)


def test_dense_cluster_edges_are_counted_exactly_without_materializing(spark):
    rng = np.random.default_rng(3)
    # Two tight clusters connected to each other, and a loose cluster around the first.
    vectors = [
        np.pad([np.cos(angle), np.sin(angle)], (0, 22))
        + spread * rng.standard_normal(24)
        for angle, spread, size in [(0, 0.002, 700), (0.17, 0.002, 300), (0, 0.03, 200)]
        for _ in range(size)
    ]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors + vectors[::50])]
    result = find_near_duplicates(
        embeddings(spark, rows), search=SearchConfig(tile=128)
    )
    assert sorted(row[:4] for row in result.vectors.collect()) == brute_force(rows)
    assert (
        result.links.count()
        <= SearchConfig.max_neighbours * len(rows)
        < len(exact_similar_pairs(rows)) / 8
    )


def test_boundary_vectors_are_connected_to_dense_cluster(spark):
    rng = np.random.default_rng(4)
    cluster = np.eye(24)[0] + 0.002 * rng.standard_normal((700, 24))
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    vectors, step = list(cluster), np.arccos(0.98) - 1e-5
    # Each chain starts with a vector that matches only the cluster's outermost member.
    for direction in np.eye(24)[1:7]:
        member = cluster[np.argmax(cluster @ direction)]
        tangent = direction - (direction @ member) * member
        tangent /= np.linalg.norm(tangent)
        vectors += [
            np.cos(n * step) * member + np.sin(n * step) * tangent for n in (1, 2)
        ]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    rows.append((len(rows), rows[700][1], 1))
    result = find_near_duplicates(
        embeddings(spark, rows), search=SearchConfig(leaf=64, tile=128)
    )
    assert sorted(row[:4] for row in result.vectors.collect()) == brute_force(rows)
    assert result.recall == 1.0


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(5)
    cluster = np.eye(24)[0] + 0.002 * rng.standard_normal((600, 24))
    pairs = np.repeat(rng.standard_normal((300, 24)), 2, axis=0)
    pairs += 0.1 * rng.standard_normal(pairs.shape)
    rows = [
        (n, vector.tolist(), n // 600) for n, vector in enumerate([*cluster, *pairs])
    ]
    config = SearchConfig(
        neighbours=1, max_neighbours=4, projections=1, leaf=16, max_iterations=1
    )
    with pytest.warns(UserWarning, match="audited recall"):
        result = find_near_duplicates(embeddings(spark, rows), search=config)
    pair_recall = result.links.filter("id >= 600").count() / len(
        exact_similar_pairs(rows[600:])
    )
    assert result.recall == pytest.approx(pair_recall)


def test_unconverged_search_warns_and_has_no_false_positives(spark, many_tasks):
    rows = make_clustered_vectors(2)
    config = SearchConfig(neighbours=1, projections=1, leaf=2, max_iterations=1)
    with pytest.warns(UserWarning, match="audited recall"):
        result = find_near_duplicates(embeddings(spark, rows), search=config)
    assert 0 < result.recall < 0.98
    assert {row[:2] for row in result.links.collect()} < exact_similar_pairs(rows)


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid * 2] + [([1.0, 0.0], None)] * 2
    singletons += [
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
        ([-1.0, 0.0], 1),
        ([1.0, 0.21], 1),
    ]
    matching = [(100, [1e300, 0.0], 1), (101, [1e-300, -0.0], 1), (102, [3.0, 0.0], 1)]
    rows = (
        [(n, *row) for n, row in enumerate(singletons)]
        + matching * 2
        + [(None, [1.0, 0.0], 1)]
    )
    actual = find_near_duplicates(embeddings(spark, rows)).vectors.collect()
    expected = [(n, 0, n, True) for n in range(len(singletons))]
    expected += [(n, 2, 100, n == 100) for n in (100, 101, 102)]
    assert sorted(row[:4] for row in actual) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(embeddings(spark, [])).vectors.count() == 0


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [tuple(row.values()) for row in stored_rows(data_dir, "embeddings")]
    actual = queries.embedding_dedup(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == brute_force(rows)
