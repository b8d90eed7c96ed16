"""Test min-cost flow against exhaustive search, and sampling against per-source targets."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import run_duckdb_query, collect_row_counts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tillhouse.llm.mixing import (
    cycling_weights,
    mix_sources,
    plan_mixture,
    source_mixture,
)
from tillhouse.llm.quotas import allocate_capped_budget, solve_min_cost_flow

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCE_PATTERNS = [("a",), ("a", "b"), ("b", "c")]


def test_excess_budget_is_redistributed_within_caps():
    sizes = {"a": 1, "b": 12, "c": 87, "d": 0}
    weights = {"a": 2, "b": 1, "c": 1, "d": 5}
    assert allocate_capped_budget(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 36,
        "c": 61,
        "d": 0,
    }
    assert allocate_capped_budget(sizes, {"a": 1}, 100, 3) == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
    }


@settings(deadline=None, database=None, max_examples=40)
@given(st.tuples(*[st.integers(0, 2)] * 3), st.tuples(*[st.integers(0, 5)] * 3))
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    sizes, quotas = dict(zip(SOURCE_PATTERNS, sizes)), dict(zip("abc", quotas))
    arcs = [(pattern, source) for pattern in SOURCE_PATTERNS for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in outflow) or any(
            inflow[s] > quotas[s] for s in inflow
        ):
            return -1, 0
        # Each word costs the cumulative epochs consumed, measured in eighths and rounded up.
        return outflow.total(), sum(
            -8 * n // sizes[p] for p in outflow for n in range(1, outflow[p] + 1)
        )

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    actual_score = score_flow([flow[pattern][source] for pattern, source in arcs])
    assert actual_score == max(map(score_flow, product(range(5), repeat=len(arcs))))


def test_sample_mixture_meets_source_targets(spark, sample_dir):
    query = r"SELECT doc_id, len(regexp_extract_all(text, '[^ \t-\r]+')) FROM documents"
    mixture = source_mixture(spark, sample_dir)
    rows = mixture.collect()
    rows_by_source = defaultdict(list)
    assert Counter(row[:2] for row in rows) == Counter(
        run_duckdb_query(sample_dir, query)[1]
    )
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        rows_by_source[row.source].append(row)
    weights = cycling_weights(sorted(rows_by_source))
    total_words = sum(row.size for row in rows)
    for source, source_rows in rows_by_source.items():
        target = total_words * weights[source] / sum(weights.values())
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_overlapping_sources_meet_quotas_without_duplicating_documents(spark):
    memberships = (
        [["news"]] * 100 + [["web", "news", "web"]] * 100 + [["web"]] * 100 + [[]]
    )
    rows = [(n, "one two", sources) for n, sources in enumerate(memberships)]
    docs = create_test_df(spark, rows, "doc_id long, text string, tags array<string>")
    plan = plan_mixture(docs, {"news": 2, "web": 1}, "tags", share=300 / 301).collect()
    assert Counter(source for row in plan for source in row.taken_for) == {
        "news": 200,
        "web": 100,
    }
    assert {row.doc_id for row in plan if len(row.taken_for) != 1} == {300}


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_and_deterministic_sampling(spark):
    rows = [(n, generate_text(n, 10), "big") for n in range(300)] + [
        (0, generate_text(0, 10), "big")
    ]
    rows += [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS[:3], 400)]
    rows += [(None, generate_text(1, 20), None), (500, "word " * 200_000, "long")]
    docs = create_test_df(spark, rows, DOCS_SCHEMA)

    def collect_plan(docs, seed=0):
        mixture = plan_mixture(docs, cycling_weights, share=0.02, seed=seed)
        return collect_row_counts(
            mixture.selectExpr("doc_id", "sources[0].source", "size * size(taken_for)")
        )

    baseline = collect_plan(docs)
    words_by_source = Counter()
    for _, source, n_words in baseline.elements():
        words_by_source[source] += n_words
    # The null source is capped at 60 words of the 4,060.6-word budget; "big" gets a third of the rest.
    assert baseline.total() == len(rows) and words_by_source == {
        "big": 1330,
        "long": 0,
        "odd": 0,
        None: 60,
    }
    assert (
        collect_plan(docs.repartition(5, "text"))
        == baseline
        != collect_plan(docs, seed=1)
    )

    mixed_df = mix_sources(docs, cycling_weights, share=0.02)
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df.select("source")) == {("big",): 133, (None,): 3}


def test_empty_input(spark):
    assert (
        plan_mixture(create_test_df(spark, [], DOCS_SCHEMA), cycling_weights).collect()
        == []
    )
