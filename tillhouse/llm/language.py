"""Language identification by the cross-entropy of character models, with calibrated rejection.

Each text is assigned the language whose model has the lowest cross-entropy (bits per symbol), and
is rejected if that value is far above the language's median. The rejection threshold is calibrated
by two-fold cross-validation on all labelled texts, so no text is scored by a model trained on it.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.llm.arrays import factorize
from tillhouse.llm.corpus import in_fold, read_documents
from tillhouse.llm.kneser_ney import (
    MAX_NGRAMS,
    CharacterModel,
    count_ngrams,
    fit_models,
    extract_ngrams,
    build_letter_table,
    iter_texts_by_fold,
    assign_folds,
)
from tillhouse.llm.texts import as_strings, iter_text_chunks, make_text_udf
from tillhouse.sources.scratch import new_scratch_path, new_step_path, temporary_steps

UNDETERMINED = "und"

# Below this many symbols, sampling noise affects cross-entropy more than topic and style do.
_SHORT_TEXT_LENGTH = 100

# Lower bound on the rejection threshold, in excess bits, however uniform the training texts are.
_MIN_TOLERANCE = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies, with a shared rejection threshold."""

    models: Mapping[str, CharacterModel]
    usual_bits: Mapping[str, float]
    tolerance: float

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        The score, from 0 to 1, is the confidence relative to the other trained languages; ties go
        to the first by name. Rejected texts still report their closest language. If a text is null
        or has no letters, or no languages were trained, it is rejected as ``und`` with score 0 and
        null cross-entropy. Long texts are not truncated.
        """
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return make_text_udf(
            lambda: partial(self._identify, build_letter_table()), schema
        )(text)

    def _identify(self, letter_table: np.ndarray, values: pa.Array) -> pa.Array:
        texts = as_strings(values)
        is_scorable = np.array(
            [bool(self.models) and any(map(str.isalpha, text)) for text in texts]
        )
        entropies, lengths = _cross_entropies(self.models.values(), texts, letter_table)
        if not self.models:
            entropies = np.zeros((1, len(texts)))
        best_indices = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        # Symbols are highly correlated, so scale the evidence by the square root of the length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
            axis=0
        )
        langs = [*self.models, UNDETERMINED]
        baseline_bits = np.array(
            [self.usual_bits.get(lang, math.inf) for lang in langs]
        )[best_indices]
        fields = {
            "lang_pred": pa.array(langs).take(
                np.where(is_scorable, best_indices, len(self.models))
            ),
            "score": confidence * is_scorable,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "rejected": ~is_scorable
            | (
                _normalized_excess_entropy(min_entropy, baseline_bits, lengths)
                > self.tolerance
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_languages(
    docs_df: DataFrame, false_rejection_rate: float = 0.001, max_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Fit an identifier on all rows with non-null ``text`` and ``lang``, including duplicates.

    ``false_rejection_rate`` is the approximate fraction of in-distribution texts that will be
    rejected. A language with too few texts to calibrate rejects none. N-grams are never pruned:
    above ``max_grams``, models are queried on disk instead of in memory, with the same results.
    Other columns are ignored, and empty input produces an identifier with no languages.
    """
    spark = docs_df.sparkSession
    labelled_df = docs_df.selectExpr("string(lang) AS label", "text")
    with temporary_steps(spark):
        counts_df = count_ngrams(labelled_df)
        models = fit_models(counts_df, new_scratch_path(spark, "languages"), max_grams)
        histogram = _build_holdout_histogram(labelled_df, counts_df, max_grams)
    if not len(histogram):
        return LanguageIdentifier(models, {}, _MIN_TOLERANCE)

    langs, bits, lengths, weights = (column.to_numpy() for column in histogram.columns)
    baseline_bits = {
        lang: _weighted_quantile(bits[langs == lang], weights[langs == lang], 0.5)
        for lang in set(langs)
    }
    excess = _normalized_excess_entropy(
        bits, np.array([baseline_bits[lang] for lang in langs]), lengths
    )
    tolerance = _weighted_quantile(excess, weights, 1 - false_rejection_rate)
    return LanguageIdentifier(models, baseline_bits, max(tolerance, _MIN_TOLERANCE))


def drop_unknown_languages(
    docs_df: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Filter out rows whose ``text`` is rejected, preserving all columns and duplicates."""
    return docs_df.filter(~identifier.identify("text")["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = in_fold(1, folds=3)
    prediction = fit_languages(docs_df.filter(~is_held_out)).identify("text")
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def _cross_entropies(
    models: Collection[CharacterModel], texts: list[str], letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (models, texts) matrix of bits per symbol, and the symbol count of each text."""
    totals = np.zeros((len(models), len(texts)))
    lengths = np.zeros(len(texts), np.int32)
    for chunks in iter_text_chunks(texts):
        ngrams, offsets = extract_ngrams(chunks, letter_table)
        lengths += np.add.reduceat(ngrams != 0, offsets[:-1], dtype=np.int32)
        unique_ngrams, inverse = factorize(ngrams)
        for bits, model in zip(totals, models, strict=True):
            bits += np.add.reduceat(model.bits(unique_ngrams)[inverse], offsets[:-1])
    return totals / np.maximum(lengths, 1), lengths


def _normalized_excess_entropy(
    bits: np.ndarray, baseline_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (bits - baseline_bits) / np.sqrt(
        1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
    )


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))


def _build_holdout_histogram(
    labelled_df: DataFrame, counts_df: DataFrame, max_grams: int
) -> pa.Table:
    """Count texts by language, binned out-of-fold cross-entropy and binned length."""
    holdout_models = {}
    for fold, train_count_expr in enumerate(["n_second", "n - n_second"]):
        train_counts_df = counts_df.withColumn("n", expr(train_count_expr))
        models = fit_models(
            train_counts_df, new_step_path(counts_df.sparkSession), max_grams
        )
        holdout_models |= {(lang, fold): model for lang, model in models.items()}

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = build_letter_table()
        for batch in batches:
            for lang, fold, text_slices in iter_texts_by_fold(batch):
                for texts in text_slices if (lang, fold) in holdout_models else ():
                    (bits,), lengths = _cross_entropies(
                        [holdout_models[lang, fold]], texts, letter_table
                    )
                    yield pa.record_batch(
                        {"lang": [lang] * len(texts), "bits": bits, "n": lengths}
                    )

    scores_df = assign_folds(labelled_df).mapInArrow(
        score_batches, "lang string, bits double, n int"
    )
    binned_df = scores_df.filter("n > 0").selectExpr(
        "lang", "round(bits * 32) / 32 AS bits", "pow(2, round(log2(n))) AS n"
    )
    return binned_df.groupBy("lang", "bits", "n").count().toArrow()
