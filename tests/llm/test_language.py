"""Test character models against the Kneser-Ney formula, and language ID on held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import run_duckdb_query, collect_row_counts
from tests.llm.made_up import SYLLABLES, create_test_df, generate_text
from tillhouse.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    fit_models,
    extract_ngrams,
    build_letter_table,
)
from tillhouse.llm.language import (
    document_languages,
    drop_unknown_languages,
    fit_languages,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"


def fit_character_model(text):
    ngrams, _ = extract_ngrams([text], build_letter_table())
    return CharacterModel(*np.unique(ngrams[ngrams != 0], return_counts=True))


def reference_ngrams(text):
    return [
        f"   {word} "[start : start + 4]
        for word in text.split()
        for start in range(len(word) + 1)
    ]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_model_matches_kneser_ney_formula():
    train_text = generate_text(1, 300, "ol")
    test_text = f"{generate_text(2, 20, 'ol')} {generate_text(3, 5)}"
    counts = Counter(reference_ngrams(train_text))
    expected = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in reference_ngrams(test_text)
    ]
    ngrams, _ = extract_ngrams(
        [f"{test_text.replace(' ', ', 1 ').replace('l', 'L')}!"], build_letter_table()
    )
    assert fit_character_model(train_text).bits(ngrams[ngrams != 0]) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("context", ["k", "kat", "xka", "xyz"])
def test_probabilities_sum_to_one(context):
    packed_context = int.from_bytes(context.encode("utf-16-be")) << 16
    bits = fit_character_model(generate_text(1, 300)).bits(
        packed_context + np.arange(2**16, dtype=np.uint64)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_counts_cover_all_texts_and_models_retain_all_ngrams(
    spark, tmp_path, as_if_large
):
    # The last text's packed n-grams use all 64 bits.
    texts = [*(generate_text(n, 40) for n in range(30)), "힣말힣말힣 말힣"]
    expected = Counter(ngram for text in texts for ngram in reference_ngrams(text))
    df = create_test_df(
        spark, [("a", text) for text in texts], "name string, text string"
    )
    counts = count_ngrams(df.selectExpr("name AS label", "text"))
    assert sorted(row.n for row in counts.collect()) == sorted(expected.values())
    ngrams, _ = extract_ngrams(
        [*texts, generate_text(-1, 40, "zy"), "힣힣힣힣"], build_letter_table()
    )
    for max_grams in (50, len(expected)):
        model = fit_models(counts, str(tmp_path / f"models {max_grams}"), max_grams)[
            "a"
        ]
        assert np.array_equal(
            model.bits(ngrams), fit_character_model(" ".join(texts)).bits(ngrams)
        )


def test_small_max_grams_does_not_change_results(spark):
    train_rows = [
        (n, generate_text(n, 5 + n, lang), lang)
        for n in range(40)
        for lang in ("ka", "ol")
    ]
    rare_label_rows = [(n, generate_text(n, 2), f"stray{n}") for n in range(10)]
    unlabelled_rows = [
        (n, f"{generate_text(-1, n, 'ol')} {generate_text(-2, 30, 'zy')}", None)
        for n in (0, 100)
    ]
    docs = create_test_df(
        spark, [*train_rows, *rare_label_rows, *unlabelled_rows], DOCS_SCHEMA
    )
    baseline = fit_languages(docs)
    limited = fit_languages(docs, max_grams=50)
    assert (limited.usual_bits, limited.tolerance) == (
        baseline.usual_bits,
        baseline.tolerance,
    )
    rows = docs.select(baseline.identify("text"), limited.identify("text")).collect()
    assert all(expected == actual for expected, actual in rows)
    assert {actual.rejected for _, actual in rows} == {False, True}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(run_duckdb_query(sample_dir, "SELECT doc_id, lang FROM documents")[1])
    rows = document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.25 < len(held_out) / len(rows) < 0.42
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.99
    assert np.mean([row.rejected for row in held_out]) < 0.01


def test_edge_cases_and_unseen_languages(spark):
    train_rows = [
        (n, generate_text(n, 5 + n, lang), lang)
        for n in range(80)
        for lang in ("ka", "ol")
    ]
    edge_case_rows = [
        (None, None, "ka"),
        (1, "", "ol"),
        (1, generate_text(1, 50, "zy"), None),
        (2, "12", "digits"),
    ]
    identifier = fit_languages(
        create_test_df(
            spark, [*train_rows, train_rows[0], *edge_case_rows], DOCS_SCHEMA
        )
    )

    expected = {
        **{
            generate_text(-1, 60, lang).upper().replace("SS", "ß"): (lang, False)
            for lang in ("ka", "ol")
        },
        f"{generate_text(-2, 1000, 'ka')} {generate_text(-3, 400_000, 'ol')}": (
            "ol",
            False,
        ),
        **dict.fromkeys([None, "", "12 34 !? 🐾", "\u0301"], ("und", True)),
    }
    unseen_lang_texts = [generate_text(-4, 60, "zy"), "漢字 𝒳" * 20]
    docs = create_test_df(
        spark,
        [(None, text, "wrong") for text in [*expected, *unseen_lang_texts] * 2],
        DOCS_SCHEMA,
    )
    for text, prediction in docs.select("text", identifier.identify("text")).collect():
        if text in unseen_lang_texts:
            assert prediction.rejected and prediction.lang_pred in SYLLABLES
        else:
            assert (prediction.lang_pred, prediction.rejected) == expected[text]
            assert prediction.score == pytest.approx(0 if prediction.rejected else 1)
    filtered_df = drop_unknown_languages(docs, identifier)
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df.select("text")) == {
        (text,): 2 for text in list(expected)[:3]
    }


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = create_test_df(spark, [(1, "same", "b"), (2, "same", "a")], DOCS_SCHEMA)
    (prediction,) = docs.select(fit_languages(docs).identify("text")).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "a",
        0.5,
        False,
    )


def test_empty_input(spark):
    docs = create_test_df(spark, [(1, "word", "en")], DOCS_SCHEMA)
    prediction_col = fit_languages(docs.limit(0)).identify("text")
    assert docs.select(prediction_col).first()[0] == ("und", 0, None, True)
    assert docs.limit(0).select(prediction_col).collect() == []
