"""Approximate nearest neighbour search by collision counting (Huang et al., VLDB 2015).

Each shard of vectors is indexed as one sorted array per random projection. A query defines a window
around its own projected value in each array, and a vector counts one collision for every window it
falls in. Widening the windows is equivalent to rehashing with wider buckets. Vectors that reach the
collision threshold are verified by exact distance. The search stops once the search radius covers
the farthest of the top-k neighbours found.

Every query block is cogrouped with every shard, so each task holds at most one of each at a time.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillhouse.llm.corpus import read_embeddings

# Window half-width in search radii. This value best separates near vectors from distant ones.
_RADIUS_MULTIPLIER = 1.5

# The radius doubles until vectors approach the collision threshold, then grows by this factor.
_RADIUS_GROWTH_FACTOR = 1.25


class CollisionIndex:
    """LSH index that finds each true nearest neighbour with probability at least ``recall``."""

    def __init__(self, vectors: np.ndarray, projections: int, recall: float, seed: int):
        self._vectors = vectors
        self._directions = np.random.default_rng(seed).normal(
            size=(projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        sort_indices = np.argsort(projected, axis=1)
        self._entries = sort_indices.ravel()
        # Complex numbers sort by real part first, so one searchsorted call covers all projections.
        self._keys = _tag_with_row_index(
            np.take_along_axis(projected, sort_indices, axis=1)
        ).ravel()
        self._threshold = _collision_threshold(projections, recall)
        median_std = np.median(projected.std(axis=1))
        self._first_radius = max(
            median_std / 256, np.abs(projected).max() / 2**40, math.ulp(0)
        )

    def search(self, query: np.ndarray, k: int, barred: np.ndarray) -> tuple:
        """Return indices and distances of the top ``k`` matches, excluding the ``barred`` mask."""
        centres = (self._directions @ query)[:, None]
        radius = self._first_radius
        windows = np.searchsorted(
            self._keys, _tag_with_row_index(centres.repeat(2, axis=1))
        )
        collisions = np.zeros(len(barred), np.int64)
        is_pending = ~barred
        neighbours = np.zeros(0, np.int64)
        distances = np.zeros(0)
        while is_pending.any():
            bounds = centres + [
                -_RADIUS_MULTIPLIER * radius,
                _RADIUS_MULTIPLIER * radius,
            ]
            expanded_windows = np.searchsorted(self._keys, _tag_with_row_index(bounds))
            collisions += np.bincount(
                self._between(windows, expanded_windows), minlength=len(barred)
            )
            windows = expanded_windows

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            candidate_distances = np.linalg.norm(
                self._vectors[candidates] - query, axis=1
            )
            neighbours = np.append(neighbours, candidates)
            distances = np.append(distances, candidate_distances)
            top_k = np.lexsort((neighbours, distances))[:k]
            neighbours = neighbours[top_k]
            distances = distances[top_k]

            kth_distance = distances[-1] if len(top_k) == k else math.inf
            if kth_distance <= radius:
                break
            should_double = (
                2 * collisions.max(where=is_pending, initial=0) < self._threshold
            )
            radius = min(
                kth_distance, radius * (2 if should_double else _RADIUS_GROWTH_FACTOR)
            )
        return neighbours, distances

    def _between(self, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Return the entries that are in the outer windows but not in the inner windows."""
        starts = [*outer[:, 0].tolist(), *inner[:, 1].tolist()]
        ends = [*inner[:, 0].tolist(), *outer[:, 1].tolist()]
        return np.concatenate(
            [self._entries[start:end] for start, end in zip(starts, ends, strict=True)]
        )


def _tag_with_row_index(projected: np.ndarray) -> np.ndarray:
    return np.arange(len(projected))[:, None] + 1j * projected


def _collision_threshold(projections: int, recall: float) -> int:
    """Return the highest collision count an in-radius vector reaches with probability >= ``recall``."""
    collision_prob = math.erf(_RADIUS_MULTIPLIER / math.sqrt(2))
    miss_cdf = accumulate(
        math.comb(projections, misses)
        * (1 - collision_prob) ** misses
        * collision_prob ** (projections - misses)
        for misses in range(projections)
    )
    return sum(prob >= recall for prob in miss_cdf)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    projections: int = 96,
    seed: int = 0,
    shard_rows: int = 8192,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by double-precision Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and the exact distance as ``score``; ties are broken by the smaller id. A query never
    matches its own id. Each true neighbour is found with a probability of at least ``recall``,
    regardless of the data distribution; more ``projections`` mean fewer candidates to verify.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or that have a
    component that is null, non-finite or above 1e150 in magnitude. Only vectors of the same
    dimension are compared. Each id appears at most once per query, even if either input has
    duplicates. If there are fewer than ``k`` candidates, all are returned. Other columns are
    ignored, and empty input produces empty output.
    """
    if k < 1 or not 0 < recall < 1 or not 0 < projections <= 1000:
        raise ValueError(
            "k must be positive, recall between 0 and 1, and projections 1 to 1000"
        )
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    n_shards, n_blocks = (df.count() // shard_rows + 1 for df in (vectors, queries))

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(query_block):
            ids, matrix = _deduplicate_by_id(shard)
            index = CollisionIndex(matrix, projections, recall, seed)
            for query_id, query in zip(*_deduplicate_by_id(query_block), strict=True):
                indices, distances = index.search(query, k, barred=ids == query_id)
                results.append(
                    (np.full(len(indices), query_id), ids[indices], distances)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        return df.selectExpr(
            "size(embedding) AS length",
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            "bigint(vec_id) AS id",
            "embedding AS vector",
        ).groupBy("length", "shard", "block")

    shards = bucket_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
    query_blocks = bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    candidates = shards.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) <= 1e150)"
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the first vector for each."""
    ids, first_indices = np.unique(table["id"], return_index=True)
    matrix = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    return ids, matrix[first_indices].astype(np.float64)
