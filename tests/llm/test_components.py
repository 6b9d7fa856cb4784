import random
from itertools import pairwise

from pestlake.llm.components import connected_components
from pestlake.runtime import ScratchStorage
from tests.llm.corpora import reference_components


def test_path_star_and_random_graphs_match_reference_across_partitions(
    spark, many_tasks
):
    rng = random.Random(3)
    edges = [*pairwise(range(-60, 0)), *pairwise(rng.sample(range(100), 100))]
    edges += [(999, leaf) for leaf in range(600, 999)] + [(5000, 5000), (7, 8), (8, 7)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(260)
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8)
    actual = connected_components(edges_df, ScratchStorage(spark), links_per_step=100)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )
