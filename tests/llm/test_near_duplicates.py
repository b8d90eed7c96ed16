"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import run_duckdb_query, collect_row_counts
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tillhouse.llm import near_duplicates, signature_trees
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.near_duplicates import jaccard_groups, near_duplicate_groups
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.llm.signature_trees import find_similar_pairs
from tillhouse.llm.texts import flatten_to_bytes

WORD_STRATEGY = st.sampled_from(
    ["a", "A", "b", "É", "é", "\0", "abcdefgh", "abcdefghi", " ", "\n", "\x1c"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(WORD_STRATEGY, max_size=25).map("".join), max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, offsets = build_shingle_sets(
        *flatten_to_bytes(pa.array(texts, pa.string())), width
    )
    hashed_sets = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    reference_sets = [plain.shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    for a, b in combinations(range(len(texts)), 2):
        assert len(hashed_sets[a] & hashed_sets[b]) == len(
            reference_sets[a] & reference_sets[b]
        )


def find_sorted_pairs(sets, threshold, left_mask=None):
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    sizes = np.array(list(map(len, sets)))
    pair_indices = find_similar_pairs(
        tokens, sizes_to_offsets(sizes), sizes, threshold, left_mask
    )
    return sorted(tuple(sorted(pair)) for pair in zip(*pair_indices))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_signature_trees_find_all_similar_pairs(sets, threshold):
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert find_sorted_pairs(sets, threshold) == expected
    even_mask = np.arange(len(sets)) % 2 == 0
    assert find_sorted_pairs(sets, threshold, even_mask) == [
        (a, b) for a, b in expected if (a + b) % 2
    ]


def test_signature_trees_prune_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    may_reach = signature_trees._may_reach

    def may_reach_spy(left, right, a, b, threshold):
        comparison_counts.append(len(a))
        return may_reach(left, right, a, b, threshold)

    monkeypatch.setattr(signature_trees, "_may_reach", may_reach_spy)
    sets = [set(range(100 * (n // 2), 100 * (n // 2) + 50)) for n in range(400)]
    assert find_sorted_pairs(sets, Fraction(4, 5)) == [
        (n, n + 1) for n in range(0, 400, 2)
    ]
    assert sum(comparison_counts) < 0.02 * 400 * 399 / 2


def test_sample_documents_match_reference(spark, sample_dir):
    docs = run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents")[1]
    expected = Counter(plain.reference_jaccard_groups(docs, 4, 0.85))
    assert collect_row_counts(near_duplicate_groups(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count_links", [True, False])
def test_edge_cases_transitive_matches_and_multi_block_clusters(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(near_duplicates, "_SHARD_BYTES", 3000)
    rng = random.Random(1)
    base_words = generate_text(1, 70).split()
    chain_words = [f"w{n}" for n in range(200)]

    def generate_variant():
        edit_positions = rng.sample(range(len(base_words)), rng.randrange(3))
        return " ".join(
            rng.choice("xy") if n in edit_positions else w
            for n, w in enumerate(base_words)
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_variant() for _ in range(60)),
        *(" ".join(chain_words[start : start + 50]) for start in range(0, 150, 3)),
        *(f"{generate_text(2, 40)} {generate_text(n, n)}" for n in range(3, 20)),
        # Templated texts that match directly, only transitively via the bare template, or not at all.
        *(f"{generate_text(5, 43)} a{n}" for n in range(9)),
        *(
            generate_text(6, 43),
            *(f"{generate_text(6, 43)} a{n} b{n} c{n} d{n} e{n}" for n in range(9)),
        ),
        *(f"{generate_text(7, 43)} e{n} d{n} c{n} b{n} a{n}" for n in range(9)),
        # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
        *(" ".join(f"t{n}" for n in range(size)) for size in (23, 20)),
        *(" ".join(f"u{n}" for n in range(size)) for size in (22, 19)),
        *(
            "One two",
            "one\tTWO ",
            "one two three",
            generate_text(4, 60_000),
            generate_text(4, 58_000),
        ),
    ]
    docs = list(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    docs.append(docs[-3])
    df = create_test_df(spark, [*docs, (None, "one two")])
    result = jaccard_groups(df, 4, 0.85, block_shingles=2000, count_links=count_links)
    expected = plain.reference_jaccard_groups(docs, 4, 0.85)
    assert collect_row_counts(result) == Counter(
        row if count_links else row[:3] for row in expected
    )


def test_large_cluster_is_connected_without_pairwise_block_joins(spark, monkeypatch):
    assignment_counts = []
    join_blocks = near_duplicates._join_blocks

    def join_blocks_spy(sets, assignments, threshold):
        assignment_counts.append(assignments.count())
        return join_blocks(sets, assignments, threshold)

    monkeypatch.setattr(near_duplicates, "_join_blocks", join_blocks_spy)
    # Many variants share each edit, so no two collapse to the same shingle set. They fill 40 blocks.
    base_text = generate_text(8, 120)
    variants = [f"head{a} {base_text} tail{b}" for a in range(20) for b in range(20)]
    # The first outlier matches exactly one variant; the second matches none.
    outliers = [
        f"head3 {base_text} tail7 {generate_text(9, 29)}",
        f"head3 {base_text} tail7 {generate_text(10, 30)}",
    ]
    docs = list(enumerate([*outliers, *variants]))
    result = jaccard_groups(
        create_test_df(spark, docs), block_shingles=2560, count_links=False
    )
    component_ids = dict(result.select("doc_id", "component_id").collect())
    assert component_ids == dict.fromkeys(range(len(docs)), 0) | {1: 1}
    assert sum(assignment_counts) < 6 * len(docs)


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input(spark, count_links):
    assert (
        jaccard_groups(create_test_df(spark, []), count_links=count_links).collect()
        == []
    )
