"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_row_counts
from tests.llm.made_up import create_test_df, generate_text
from tillhouse.llm.token_output import read_tokens
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_QUESTION = generate_text(-1, 14)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def count_doc_ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, corpus_dir):
    clean_rows = [
        (n, generate_text(n, 100), "ka", f"source {n % 3}") for n in range(2, 92)
    ]
    bad_rows = [
        (100, generate_text(100, 100, "zy"), None, "source 0"),
        (101, None, "ka", None),
        (102, f"{generate_text(2, 100)} ka", "ka", "source 0"),
        (
            103,
            f"{generate_text(103, 50)} {BENCHMARK_QUESTION.upper()}, {generate_text(104, 50)}",
            "ka",
            "source 1",
        ),
    ]
    docs = input_df = create_test_df(
        spark, [*clean_rows, clean_rows[5], *bad_rows], DOCS_SCHEMA
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert (
            docs.dtypes == input_df.dtypes
            and collect_row_counts(docs).keys() <= collect_row_counts(input_df).keys()
        )
        ids_by_stage.append(count_doc_ids(docs))
    expected = Counter(range(2, 92))
    assert ids_by_stage[:3] == [
        expected + Counter([7, 102, 103]),
        expected + Counter([103]),
        expected,
    ]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3].elements()) == {
        0: 15,
        1: 30,
        2: 45,
    }

    token_rows = sorted(corpus_pipeline.encode(spark, docs, corpus_dir).collect())
    assert Counter(row.doc_id for row in token_rows) == ids_by_stage[3]
    assert [row.start for row in token_rows[1:]] == [
        row.start + row.n_tokens for row in token_rows[:-1]
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 4, 4, None]),
        ("source_mixing", [3, 4, 4, None]),
        ("token_output", [1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_cases(spark, corpus_dir, name, kept):
    rows = [
        (1, None, None, None),
        (2, "", "ka", None),
        (3, generate_text(3, 100_000, "ol"), "ol", None),
    ]
    rows += [
        (doc_id, generate_text(4, 30, "ol"), None, None) for doc_id in (4, 4, None)
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert count_doc_ids(
        stage(spark, create_test_df(spark, rows, DOCS_SCHEMA), corpus_dir)
    ) == Counter(kept)


def test_cli_persists_token_files(spark, corpus_dir):
    rows = [
        (doc_id, generate_text(doc_id % 2, 30), "ka", "only") for doc_id in (1, 2, 3)
    ]
    create_test_df(spark, rows, DOCS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    corpus_pipeline.main(["--source", corpus_dir, "--target", f"{corpus_dir}/tokens"])
    assert count_doc_ids(read_tokens(spark, f"{corpus_dir}/tokens")) == Counter([1, 2])


def test_pipeline_handles_empty_input(spark, corpus_dir):
    create_test_df(spark, [], DOCS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, corpus_dir)
    assert (result.columns, result.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
