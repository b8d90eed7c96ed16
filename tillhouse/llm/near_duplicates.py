"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Count shingle frequencies across the corpus and apply prefix filtering. Two similar sets must
   share one of their rarest shingles (their prefix), so a document whose prefix shingles occur
   nowhere else is pruned immediately.
2. Deduplicate the sets. Shingles that occur only once affect nothing but the set size, so sets that
   are otherwise equal are merged. This covers exact duplicates and any number of templated copies.
3. Assign each set to the block of its most frequent prefix shingle. A hot shingle with too many
   sets for one task is split into several blocks. Two blocks are compared only if they share a
   prefix shingle, and only on the sets that contain one.
4. Join each block pair using signature trees. Matching pairs are never shuffled: each task emits
   only each set's link count and the representative of its local component.
5. Merge local components that share a set.

Counting links requires comparing every block pair in a cluster of near duplicates whose shared
shingles differ. That work is distributed across tasks, but is quadratic in the cluster size.
Computing only the components is much cheaper: an initial pass assigns the sets of hot shingles to a
few random blocks each and self-joins every block. These blocks overlap, which connects a cluster of
any size, so its blocks no longer need to be compared with each other.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import read_documents
from tillhouse.llm.shards import (
    FrequencyLookup,
    Shard,
    pack_shards,
    map_shards_with_key_counts,
)
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.llm.signature_trees import find_similar_pairs
from tillhouse.llm.steps import run_steps
from tillhouse.llm.texts import flatten_to_bytes
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import join_dimensions
from tillhouse.sources.scratch import materialize

_SHARD_BYTES = 4 << 20
_SHINGLES_PER_BYTE = 1 / 6

# Minimum weight of a set, in shingles. This also limits the number of sets per block.
_MIN_WEIGHT = 256

# Up to this many blocks, comparing all block pairs costs no more than the initial pass would.
_BLOCK_COUNT_THRESHOLD = 4


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``n_links`` (the number of other rows directly linked). There are no false
    negatives. Shingles are compared by 64-bit hash. ``block_shingles`` only controls task size.
    Disabling ``count_links`` gives the same components, but omits ``n_links`` and skips comparisons
    between sets already known to be connected.

    Texts that are null or have no words have no shingles or links; long texts are compared in full.
    Duplicate rows are all returned and are linked to each other. Rows with a null ``doc_id`` are
    dropped, only ``doc_id`` and ``text`` are read, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def compute_components() -> DataFrame:
        profiles = materialize(
            _build_shingle_profiles(docs, shingle_words, threshold_ratio)
        )
        sets = materialize(_deduplicate_sets(profiles, threshold_ratio))
        components = _assign_components(
            sets, _find_edges(sets, threshold_ratio, block_shingles, count_links)
        )
        doc_digests = profiles.select("doc_id", "n_shingles", "digest")
        result_df = join_dimensions(
            doc_digests, {"digest": components}, spread_by=["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return result_df if count_links else result_df.drop("n_links")

    return run_steps(docs.sparkSession, compute_components)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``jaccard_groups`` component, with the smallest id and all its columns."""
    components = jaccard_groups(docs, shingle_words, threshold, count_links=False)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "semi"
    ).dropDuplicates(["doc_id"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_groups(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle count, plus its shared shingles and prefix unless pruned."""

    def extract_keys(shard: Shard) -> np.ndarray:
        return build_shingle_sets(shard.data, shard.bounds, shingle_words)[0]

    def profile_shard(shard: Shard, frequency_lookup: FrequencyLookup) -> pa.Table:
        hashes, offsets = build_shingle_sets(shard.data, shard.bounds, shingle_words)
        frequency_levels = frequency_lookup(hashes)
        digests, prefixes, sets = [], [], []
        for start, end in pairwise(offsets.tolist()):
            doc_hashes = hashes[start:end]
            doc_levels = frequency_levels[start:end]
            prefixes.append(_shared_prefix(doc_hashes, doc_levels, threshold))
            sets.append(
                None if prefixes[-1] is None else doc_hashes[doc_levels > 0].tobytes()
            )
            digests.append(
                sets[-1] and xxhash.xxh3_128_digest(sets[-1], seed=len(doc_hashes))
            )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(sets, pa.binary()),
            }
        )

    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "0 AS offset", "text"
    )
    return map_shards_with_key_counts(
        pack_shards(texts, _SHARD_BYTES),
        extract_keys,
        _SHINGLES_PER_BYTE,
        profile_shard,
        "doc_id long, n_shingles long, digest binary, prefix array<long>, shingles binary",
    )


def _shared_prefix(
    hashes: np.ndarray, frequency_levels: np.ndarray, threshold: Fraction
) -> np.ndarray | None:
    """Return the prefix shingles that also occur elsewhere, or None if there are none.

    The prefix consists of the rarest shingles: one more than a similar set could be missing.
    """
    size = len(hashes)
    max_missing = (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    n_singletons = size - np.count_nonzero(frequency_levels)
    if size == 0 or n_singletons > max_missing:
        return None
    return hashes[
        np.argsort(frequency_levels, kind="stable")[n_singletons : max_missing + 1]
    ].view(np.int64)


def _deduplicate_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate sets by digest, counting ``copies`` and each copy's ``inner_links`` to the rest."""
    first_value_aggs = [
        first(name).alias(name) for name in ("n_shingles", "prefix", "shingles")
    ]
    intersection_size = expr("length(shingles) DIV 8")
    union_size = 2 * col("n_shingles") - intersection_size
    is_similar = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            *first_value_aggs,
        )
        .withColumn("inner_links", when(is_similar, col("copies") - 1).otherwise(0))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _find_edges(
    sets: DataFrame, threshold: Fraction, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return the local components of all compared block pairs.

    With ``count_links``, each link is covered exactly once. Otherwise, only enough links are
    covered to produce the same connected components.
    """
    candidates = materialize(_find_candidates(sets))
    initial_pairs = (
        None
        if count_links
        else materialize(_plan_initial_block_pairs(candidates, block_shingles))
    )
    if initial_pairs is None or initial_pairs.isEmpty():
        unclustered_df = candidates.withColumn("family", lit(None).cast("long"))
        return _join_blocks(
            sets, _plan_block_pairs(unclustered_df, block_shingles), threshold
        )
    initial_links = _join_blocks(sets, initial_pairs, threshold)
    block_pairs = _plan_block_pairs(
        _with_large_components(candidates, initial_links, block_shingles),
        block_shingles,
    )
    return initial_links.unionByName(_join_blocks(sets, block_pairs, threshold))


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return sets that share prefix shingles, listing those in ``tokens``, most frequent first."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    set_tokens = sets.select("set_id", weight, explode("prefix").alias("token"))
    token_counts = (
        set_tokens.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_tokens = join_dimensions(
        set_tokens, {"token": token_counts}, spread_by=["set_id"]
    ).filter("holders > 1")
    ranked_tokens = sort_array(collect_list(struct("holders", "token")), asc=False)
    return shared_tokens.groupBy("set_id", "weight").agg(
        ranked_tokens["token"].alias("tokens")
    )


def _assign_blocks(keyed_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Salt each blocking key (``home``) into ``n_blocks`` blocks and add each set's ``block``."""
    block_counts = keyed_sets.groupBy("home").agg(
        ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    return (
        join_dimensions(
            keyed_sets,
            {"home": block_counts.filter("n_blocks > 1")},
            spread_by=["set_id"],
        )
        .fillna({"n_blocks": 1})
        .withColumn(
            "block", expr("xxhash64(home, pmod(xxhash64(home, set_id), n_blocks))")
        )
    )


def _plan_initial_block_pairs(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set with a hot token to up to three blocks, each paired only with itself.

    Two blocks are keyed on the set's first token. The third is keyed on its second token, to match
    near duplicates that do not contain the first.
    """
    blocking_keys_expr = (
        "explode(array_append(slice(tokens, 1, 2), xxhash64(tokens[0]))) AS home"
    )
    assignments = _assign_blocks(
        candidates.selectExpr("set_id", "weight", blocking_keys_expr), block_shingles
    )
    return assignments.filter(f"n_blocks > {_BLOCK_COUNT_THRESHOLD}").selectExpr(
        "set_id", "block", "block AS other"
    )


def _with_large_components(
    candidates: DataFrame, links: DataFrame, block_shingles: int
) -> DataFrame:
    """Add ``family``: the set's component id if the component exceeds one block, otherwise null."""
    members = materialize(
        candidates.join(_merge_components(links).drop("links"), "set_id", "left")
    )
    large_components = (
        members.groupBy("component")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > block_shingles)
        .selectExpr("component", "component AS family")
    )
    return join_dimensions(
        members, {"component": large_components}, spread_by=["set_id"]
    )


def _plan_block_pairs(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each set's ``block`` with every ``other`` block it must be compared against.

    A large component (``family``) has dedicated blocks, which are paired only with blocks outside
    that component. All other blocks are also paired with themselves.
    """
    blocking_key = expr("if(family IS NULL, tokens[0], xxhash64(family))")
    block_tokens = _assign_blocks(
        candidates.withColumn("home", blocking_key), block_shingles
    ).select("set_id", "family", "block", explode("tokens").alias("token"))
    join_key = xxhash64("token", "family").alias("key")
    eligible_blocks_expr = "filter(holders, h -> family IS NULL OR NOT (h.family <=> family)).block AS others"
    block_lookup = (
        block_tokens.groupBy("token")
        .agg(sort_array(collect_set(struct("block", "family"))).alias("holders"))
        .filter("size(holders) > 1")
        .withColumn("family", explode(array_distinct("holders.family")))
        .select(join_key, expr(eligible_blocks_expr))
    )
    keyed_sets = block_tokens.select("set_id", "family", "block", join_key)
    other_blocks_expr = (
        "coalesce(others, if(family IS NULL, array(block), array())) AS others"
    )
    return (
        join_dimensions(keyed_sets, {"key": block_lookup}, spread_by=["set_id"])
        .selectExpr("set_id", "block", other_blocks_expr)
        .groupBy("set_id", "block")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
        .select("set_id", "block", explode("others").alias("other"))
    )


def _join_blocks(
    sets: DataFrame, meetings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each block pair in ``meetings``; return matched sets' link counts and local components."""

    def join_block_pair(block_pair: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(block_pair["shingles"])
        set_ids, copies, sizes, is_left = (
            block_pair[name].to_numpy()
            for name in ("set_id", "copies", "n_shingles", "on_left")
        )
        left_mask = None if is_left.all() else is_left
        a, b = find_similar_pairs(
            data.view(np.uint64), offsets // 8, sizes, threshold, left_mask
        )
        link_counts = np.bincount(a, copies[b], len(copies)) + np.bincount(
            b, copies[a], len(copies)
        )
        linked_indices = np.flatnonzero(link_counts)
        component_ids = _min_connected_ids(set_ids, a, b)[linked_indices]
        return pa.table(
            {
                "set_id": set_ids[linked_indices],
                "leader": component_ids,
                "links": link_counts[linked_indices].astype(np.int64),
            }
        )

    members = meetings.join(sets, "set_id").selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block <= other AS on_left",
        "set_id",
        "copies",
        "n_shingles",
        "shingles",
    )
    output_schema = "set_id long, leader long, links long"
    return materialize(
        members.groupBy("low", "high").applyInArrow(join_block_pair, output_schema)
    )


def _min_connected_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component, given edges between indices ``a`` and ``b``."""
    roots = np.arange(len(ids))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _merge_components(links: DataFrame) -> DataFrame:
    """Merge local components, returning each linked set's total ``links`` and ``component`` id."""
    linked_sets = materialize(
        links.groupBy("set_id").agg(
            F.min("leader").alias("node"),
            collect_set("leader").alias("leaders"),
            F.sum("links").alias("links"),
        )
    )
    components = connected_components(
        linked_sets.selectExpr("node AS a", "explode(leaders) AS b")
    )
    return join_dimensions(
        linked_sets, {"node": components}, spread_by=["set_id"]
    ).selectExpr("set_id", "links", "coalesce(component, node) AS component")


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` whose documents have links."""
    labelled_sets = sets.join(_merge_components(links), "set_id", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(component, set_id) AS component",
        "coalesce(links, 0) + inner_links AS n_links",
    )
    labelled_sets = materialize(labelled_sets.filter("n_links > 0"))
    component_ids = labelled_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    result_df = join_dimensions(
        labelled_sets, {"component": component_ids}, spread_by=["digest"]
    )
    return result_df.select("digest", "component_id", "n_links")
