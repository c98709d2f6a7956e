import math
from collections import defaultdict

import numpy as np
import pytest

from playtally.llm.kmeans_tree import KMeansTree
from playtally.llm.neighbours import SearchSettings, nearest_neighbours
from playtally.llm.queries import embedding_neighbours, read_table
from tests.llm.support import make_documents, with_clashing_columns
from tests.support import get_data_dir, get_physical_plan

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_id: int, k: int = 10):
    return sorted(
        (math.dist(vectors[query_id], v), i)
        for i, v in vectors.items()
        if i != query_id
    )[:k]


def compute_recall(result, vectors: dict, query_ids) -> float:
    """Validate ranks and scores, then return recall@10 against a brute-force search."""
    hits_by_query = defaultdict(list)
    for row in sorted(result):
        assert (
            row.rank == len(hits_by_query[row.query_id]) + 1
            and row.vec_id != row.query_id
        )
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        hits_by_query[row.query_id].append((row.score, row.vec_id))
    assert set(hits_by_query) == set(query_ids)
    assert all(
        hits == sorted(set(hits)) and len(hits) == min(10, len(vectors) - 1)
        for hits in hits_by_query.values()
    )
    return np.mean(
        [
            i in {i for _, i in hits_by_query[query_id]}
            for query_id in query_ids
            for _, i in brute_force_neighbours(vectors, query_id)
        ]
    )


def test_traversal_visits_each_leaf_once_and_assigned_leaf_early():
    sample = np.random.default_rng(0).normal(size=(2000, 4))
    tree = KMeansTree.fit(sample, branching=4, leaf_size=20, seed=0)
    visit_orders = [list(tree.leaves_near(vector)) for vector in sample[:100]]
    assert all(
        len(set(order)) == len(order) == tree.leaf_count for order in visit_orders
    )
    assert (
        np.median(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.leaves_of(sample))
            ]
        )
        == 0
    )


def test_clustered_vectors_meet_recall_target_with_few_leaf_visits(spark, no_broadcast):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=4000)] * 3 + rng.normal(
        size=(4000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_documents(spark, vectors.items(), SCHEMA)
    settings = SearchSettings(
        leaf_rows=40,
        branching=4,
        block_rows=16,
        sample_rows=1500,
        calibration_queries=60,
    )
    result = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), settings
    ).collect()
    assert compute_recall(result, vectors, range(0, 4000, 20)) >= 0.93
    assert result[0].leaf_visits < 25 and result[0].measured_recall >= 0.95


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    points = np.random.default_rng(2).normal(size=(300, 3)) + 1e4
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 2.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (3, vectors[3]),
        (None, vectors[0]),
        *enumerate(invalid_vectors, 1000),
    ]
    embeddings_df = with_clashing_columns(make_documents(spark, rows, SCHEMA))
    queries_df = embeddings_df.filter("vec_id is null or vec_id < 30 or vec_id >= 1000")
    result = nearest_neighbours(
        embeddings_df, queries_df, SearchSettings(recall=1, leaf_rows=20, block_rows=16)
    ).collect()
    assert compute_recall(result, vectors, range(30)) == 1


@pytest.mark.parametrize("count", [0, 1, 4])
def test_small_input_returns_all_other_vectors(spark, count):
    embeddings_df = make_documents(
        spark, [(vec_id, [1.0, float(vec_id)]) for vec_id in range(count)], SCHEMA
    )
    assert nearest_neighbours(embeddings_df, embeddings_df).count() == count * (
        count - 1
    )


def test_embedding_neighbours_query_meets_recall_target(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    result = embedding_neighbours(spark, data_dir)
    assert compute_recall(result.collect(), vectors, query_ids) >= 0.9
    assert "Broadcast" not in get_physical_plan(result)
