"""Test automaton matching against a brute-force n-gram lookup. Benchmark items are synthetic."""

from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tillhouse.llm.decontamination import (
    AUTOMATON_BYTES,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.decontamination_sql import CONTAMINATION

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_contamination(spark, sample_dir), sample_dir, CONTAMINATION
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 600])
def test_edge_cases_with_single_and_multiple_automata(spark, automaton_bytes):
    words = generate_text(1, 30).split()
    items = [
        (10, generate_text(1, 30)),
        (9, generate_text(1, 12)),
        (9, generate_text(1, 12)),
        (3, "Été, 42!"),
        (4, None),
    ]
    items += [(5, "?!"), (None, "no id"), (6, "go go")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[5:end]) for end in (14, 15)),
        "x" + " ".join(words[:10]),
        "...\n".join(words).upper(),
        *("ÉTé_42", "été 42", "with no id", "go go go ago"),
        f"{generate_text(2, 100_000)} {generate_text(1, 11)}",
    ]
    docs = [*enumerate(texts), (None, "go, go"), (None, "go, go")]
    result = find_contamination(
        create_test_df(spark, docs),
        create_test_df(spark, items, BENCHMARK_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    actual = Counter((*row[:3], tuple(row.item_ids)) for row in result.collect())
    assert actual == Counter(plain.reference_contamination(docs, items))


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "Préface… -- What is  TWO\nplus two?? So: it's four. four"
    items = [("a", "what is two plus two", "It's four")]
    benchmark = create_test_df(
        spark, items, "item_id string, question string, answer string"
    )
    docs = create_test_df(spark, [(1, text), (2, "plus two it's")])
    result = (
        find_contamination(docs, benchmark, ["question", "answer"])
        .filter("doc_id = 1")
        .first()
    )
    assert [text[span.start : span.end] for span in result.spans] == [
        "What is  TWO\nplus two",
        "it's four",
    ]
    clean_df = drop_contaminated(docs, benchmark, ["question", "answer"])
    assert clean_df.collect() == docs.filter("doc_id = 2").collect()


def test_empty_input(spark):
    docs = create_test_df(spark, [(1, "a b")])
    items = create_test_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_contamination(docs, items.limit(0)).collect() == [(1, 2, 0, [], [])]
