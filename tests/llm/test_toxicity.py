"""Test decoding against brute-force search and toxicity scoring on held-out data.

The insults and their obfuscated spellings are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import run_duckdb_query
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tests.llm.test_language import fit_character_model
from tillhouse.llm import toxicity
from tillhouse.llm.deobfuscation import Deobfuscator
from tillhouse.llm.kneser_ney import extract_ngrams, build_letter_table
from tillhouse.llm.texts import to_code_points
from tillhouse.llm.toxicity import document_toxicity, fit_toxicity
from tillhouse.sources.frames import create_small_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_SENTENCE = "you are a stupid idiot and a silly loser so good luck with all that"


@pytest.fixture(scope="module")
def model():
    return fit_character_model(f"{TOXIC_SENTENCE} " * 20 + generate_text(0, 300))


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("$tup1d 1d10t!!!", "stupid idiot"),
        ("5i11y l0$3r", "silly loser"),
        ("you i d i o t.", "you idiot"),
        ("a s t u p i d l o s e r", "a stupid loser"),
        ("s.t.u.p.i.d id-iot", "stupid idiot"),
        ("stuuuupid siiillllly", "stupid silly"),
        ("st*pid 1 d 1 0 t", "stupid idiot"),
        ("GOOD luck,with\nall 42 (that)", "good luck with all that"),
        *((text, "") for text in (None, "", " \0 ", "12 !?")),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    (restored,) = (
        Deobfuscator(model).restore(pa.array([written], pa.string())).to_pylist()
    )
    assert restored.rstrip() == meant


def test_decoding_finds_minimum_cost_path(model):
    rng = random.Random(0)
    deobfuscator = Deobfuscator(model)
    letter_table = build_letter_table()
    tokens = ["".join(rng.choices("sol10$.!", k=rng.randint(1, 6))) for _ in range(60)]
    for token, restored in zip(
        tokens, deobfuscator.restore(pa.array(tokens)).to_pylist()
    ):
        lattice = deobfuscator._lattice(
            to_code_points(f"{token} "), np.array([0, len(token) + 1])
        )
        choices = map(range, lattice.firsts, lattice.firsts + lattice.counts)
        paths = list(map(list, product(*choices)))
        texts = ["".join(map(chr, lattice.meanings[path])) for path in paths]
        texts = [text.replace("\1", "").replace("\0", " ") for text in texts]
        ngrams, offsets = extract_ngrams(texts, letter_table)
        costs = np.add.reduceat(model.bits(ngrams), offsets[:-1]) + lattice.prices[
            paths
        ].sum(axis=1)
        match_mask = [text.split() == restored.split() for text in texts]
        assert costs[match_mask].min() == pytest.approx(costs.min())


def test_held_out_sample_documents(spark, sample_dir):
    labels = dict(run_duckdb_query(sample_dir, "SELECT doc_id, toxic FROM labels")[1])
    rows = document_toxicity(spark, sample_dir).collect()
    assert [(len(rows),)] == run_duckdb_query(
        sample_dir, "SELECT count(*) FROM documents"
    )[1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9


def test_scores_obfuscated_insults_and_edge_case_rows(spark):
    texts = [
        f"{generate_text(n, 20)} {'idiot' * (n % 5 == 0)} {generate_text(n + 999, 9)}"
        for n in range(200)
    ]
    docs_df = create_test_df(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "x")]
    )
    labels = [(n, int(n % 5 == 0 and n < 200)) for n in range(205)] + [
        (None, 1),
        (207, None),
    ]
    model = fit_toxicity(
        docs_df,
        create_test_df(spark, [*labels, labels[0]], LABELS_SCHEMA),
        max_examples=150,
    )

    toxic = [
        "IDIOT",
        "ka 1d10t!",
        "ta i d i o t",
        "idiiiooot",
        f"{generate_text(-1, 400_000)} !d!ot",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(-2, 50_000),
        "k4t1 t0ra",
        "1" * 5000 + "a" * 5000,
    ]
    input_df = create_test_df(spark, [(None, text) for text in (*toxic, *clean) * 2])
    for text, assessment in input_df.select("text", model.assess("text")).collect():
        assert assessment.score > 0.9 if text in toxic else assessment.score < 0.05
        assert bool(assessment.cues) == (text in toxic)


def test_small_max_grams_does_not_affect_spelling_model(spark, model):
    text = f"{TOXIC_SENTENCE} " * 20 + generate_text(0, 300)
    fitted = fit_toxicity(
        create_test_df(spark, [(1, text)]),
        create_test_df(spark, [], LABELS_SCHEMA),
        max_grams=5,
    )
    ngrams, _ = extract_ngrams([text], build_letter_table())
    assert np.array_equal(fitted.spelling.bits(ngrams), model.bits(ngrams))
    restored_df = create_test_df(spark, [(1, "5i11y l0$3r")]).select(
        fitted.restore("text")
    )
    assert restored_df.first()[0] == "silly loser"


def test_retains_all_predictive_cues(spark):
    insults = list(map("".join, product("bcdfghjklmnpqrstv", repeat=3)))
    toxic = [
        " ".join(random.Random(n).sample(insults, len(insults))) for n in range(12)
    ]
    docs_df = create_test_df(spark, list(enumerate([*toxic, "aa ee " * 60_000, "oo"])))
    model = fit_toxicity(
        docs_df,
        create_test_df(spark, [(n, int(n < 12)) for n in range(14)], LABELS_SCHEMA),
    )
    assert set(model.cues) == {f"{insult} " for insult in insults}
    scores_df = create_test_df(spark, list(enumerate(insults))).select(
        model.assess("text")["score"]
    )
    assert min(score for (score,) in scores_df.collect()) > model.base_rate


def test_distributed_cue_fitting_matches_local_fitting(spark, monkeypatch):
    def make_example(n):
        words = f"{generate_text(n, 9)} {'idiot' * (n % 5 == 0)} {'loser' * (n % 7 == 0)} {generate_text(-n, 5)}"
        return n, int(n % 5 == 0 or (n % 7 == 0 and n > 30)), words

    examples_df = create_small_dataframe(
        spark, map(make_example, range(200)), "example long, toxic int, words string"
    )
    # Use few steps: results must match at any step count, and each distributed step runs a Spark job.
    monkeypatch.setattr(toxicity, "_FITTING_STEPS", 4)
    cues, base_rate = toxicity._fit_cues(examples_df)
    assert {"idiot ", "loser "} <= set(cues)
    monkeypatch.setattr(toxicity, "_LOCAL_OCCURRENCES", 10)
    assert toxicity._fit_cues(examples_df) == (
        pytest.approx(cues, rel=1e-12),
        base_rate,
    )


def test_empty_input(spark):
    docs_df = create_test_df(spark, [(1, "word")])
    assessment_col = fit_toxicity(
        docs_df.limit(0), create_test_df(spark, [], LABELS_SCHEMA)
    ).assess("text")
    assert docs_df.select(assessment_col).first()[0] == (0, [])
    assert docs_df.limit(0).select(assessment_col).collect() == []
