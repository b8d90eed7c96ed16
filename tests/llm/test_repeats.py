"""Test suffix arrays and substring deduplication against brute-force reference implementations."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import run_duckdb_query, collect_row_counts
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tillhouse.llm.repeats import remove_duplicate_substrings, repeated_passages
from tillhouse.llm.suffixes import (
    _sort_by_key,
    compute_lcp_array,
    merge_runs,
    build_suffix_array,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"ab" * 20, b"\0" * 30]
)


@settings(deadline=None, database=None)
@given(st.lists(FRAGMENT_STRATEGY, max_size=20).map(b"".join), st.integers(1, 120))
def test_suffix_and_lcp_arrays_match_reference(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array, rank = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert rank[suffix_array].tolist() == list(range(len(text)))
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        compute_lcp_array(data, suffix_array, rank, limit)[suffix_array].tolist()
        == expected_lcp
    )


def test_sorts_keys_too_wide_to_pack():
    keys, positions = _sort_by_key(
        np.array([2**63, 5, 2**50], np.uint64), np.arange(3), 22
    )
    assert (keys.tolist(), positions.tolist()) == ([5, 2**50, 2**63], [1, 2, 0])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.binary(min_size=2, max_size=2), min_size=1).map(sorted), min_size=1
    )
)
def test_merged_runs_are_sorted(runs):
    rows = [row for run in runs for row in run]
    strings = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 2)
    order = merge_runs(strings, np.repeat(np.arange(len(runs)), list(map(len, runs))))
    assert [rows[idx] for idx in order] == sorted(rows)


def test_sample_documents_match_reference(spark, sample_dir):
    docs = dict(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents")[1])
    expected = Counter()
    for doc_id, (spans, remaining_bytes) in plain.reference_remove_repeats(
        docs.items(), 100
    ).items():
        size = len(docs[doc_id].encode())
        expected[
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        ] += 1
    assert collect_row_counts(repeated_passages(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("length", [100, 20])
def test_edge_cases_and_duplicate_substrings_across_shards(spark, length):
    rng = random.Random(length)
    source_text = generate_text(0, 300, "ol")
    boilerplate = generate_text(1, 40)[: length - 3]

    def sample_excerpt():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(3 * length)]

    at_threshold = generate_text(2, 60)[:length]
    too_short = generate_text(3, 60)[: length - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        *(sample_excerpt() + sample_excerpt() for _ in range(60)),
        *(
            f"{generate_text(n, 9)}{boilerplate}{generate_text(-n - 99, 9)}"
            for n in range(4, 90)
        ),
        *(
            at_threshold,
            at_threshold,
            too_short,
            too_short,
            f"<{at_threshold}>",
            at_threshold[: length // 2],
            at_threshold[length // 2 :],
        ),
        *(
            "a" * (length + 1),
            "\0" * 5000,
            "ab" * 4000,
            "é" * 300,
            generate_text(5, 3000) * 2,
        ),
    ]
    docs = list(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    expected = plain.reference_remove_repeats(docs, length)
    rows = [*docs, *docs[-2:], docs[20], (None, source_text)]

    result = remove_duplicate_substrings(
        create_test_df(spark, rows), length, shard_bytes=600
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows[:-1])
    for row in result:
        assert (list(map(tuple, row.spans)), row.kept) == expected[row.doc_id]


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_test_df(spark, [])).collect() == []
