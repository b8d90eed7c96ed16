"""Test approximate nearest neighbour search against exact brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import run_duckdb_query
from tests.llm.made_up import create_test_df
from tillhouse.llm.neighbours import (
    CollisionIndex,
    nearest_embeddings,
    nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows, vectors):
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    for query_id, neighbours in neighbours_by_query.items():
        distances = {
            n: math.dist(v, vectors[query_id])
            for n, v in vectors.items()
            if n != query_id
        }
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[row.vec_id] for row in neighbours), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert neighbours_by_query.keys() == {n for n in vectors if n % 100 == 0}
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = dict(
        run_duckdb_query(sample_dir, "SELECT vec_id, embedding FROM embeddings")[1]
    )
    assert (
        compute_recall(nearest_embeddings(spark, sample_dir).collect(), vectors) >= 0.9
    )


def test_recall_with_multiple_shards_and_query_blocks(spark):
    points = np.random.default_rng(0).normal(size=(300, 16)).tolist()
    vectors = dict(zip(range(-3000, 3000, 20), points, strict=True))
    df = create_test_df(spark, vectors.items(), VECTORS_SCHEMA)
    result = nearest_neighbours(df, df.filter("vec_id % 100 = 0"), shard_rows=40)
    assert compute_recall(result.collect(), vectors) >= 0.9


@pytest.mark.parametrize("scale", [1e-20, 1, 1e20])
def test_search_verifies_few_candidates_at_any_vector_magnitude(scale):
    candidate_counts = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            candidate_counts.append(len(indices))
            return np.asarray(self)[indices]

    vectors = np.random.default_rng(1).normal(size=(4000, 24)) * scale
    index = CollisionIndex(vectors, projections=96, recall=0.95, seed=0)
    hits = 0
    index._vectors = vectors.view(AccessTrackingArray)
    for query_idx in range(30):
        indices, _ = index.search(
            vectors[query_idx], 10, barred=np.arange(4000) == query_idx
        )
        expected = np.linalg.norm(vectors - vectors[query_idx], axis=1).argsort()[1:11]
        hits += len(np.intersect1d(indices, expected))
    assert hits / 300 >= 0.95
    assert sum(candidate_counts) / 30 < 400


def test_edge_cases_and_ties(spark):
    invalid_embeddings = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    vectors = [
        (7, [1, 1]),
        (5, [1, 1]),
        (0, [1, 1]),
        (3, [4, 5]),
        (2, [-2, -3]),
        (5, [1, 1]),
    ]
    vectors += [
        (None, [1, 1]),
        (9, [1, 1, 1]),
        (0, [1, 1]),
        *enumerate(invalid_embeddings, 10),
    ]
    df = create_test_df(spark, vectors, VECTORS_SCHEMA)
    result = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 9"))
    assert sorted(result.collect()) == [
        (0, 1, 5, 0),
        (0, 2, 7, 0),
        (0, 3, 2, 5),
        (0, 4, 3, 5),
    ]


def test_empty_input(spark):
    df = create_test_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []
