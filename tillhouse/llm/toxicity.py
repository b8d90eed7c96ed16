"""Score text for toxicity after normalizing leetspeak, spacing and repetition.

A character model trained on the whole corpus deobfuscates each text. The resulting words and their
prefixes are the features (cues) of a noisy-OR model, in which each cue present independently makes
the text toxic with its own probability. A cue's effect therefore does not depend on text length.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    isnull,
    rtrim,
    sort_array,
    split,
    xxhash64,
)

from tillhouse.llm.corpus import in_fold, read_documents, read_labels
from tillhouse.llm.deobfuscation import Deobfuscator
from tillhouse.llm.kneser_ney import (
    MAX_NGRAMS,
    CharacterModel,
    count_ngrams,
    fit_models,
)
from tillhouse.llm.texts import make_text_udf
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import materialize, new_scratch_path, temporary_steps

# Lengths of the word prefixes used as cues, so that unseen forms of a word also match.
_STEM_LENGTHS = (4, 5)

# Maximum cue occurrences in toxic examples to aggregate on the driver. Larger inputs use Spark.
_LOCAL_OCCURRENCES = 4_000_000

_FITTING_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model. A cue is a word with a trailing space, or a prefix without one."""

    spelling: CharacterModel
    cues: Mapping[str, float]
    base_rate: float

    def restore(self, text: Column | str) -> Column:
        """Return the most likely deobfuscated text, lowercase and single-spaced. Treat null as empty."""
        return rtrim(
            make_text_udf(lambda: Deobfuscator(self.spelling).restore, "string")(text)
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the toxicity probability (``score``) and the matched ``cues``.

        Text with no cues, including null or empty text, gets the base rate. Long text is not
        truncated, repeated cues count once, and identical texts get the same score.
        """

        def build_scorer():
            automaton = ahocorasick.Automaton()
            for cue in self.cues:
                automaton.add_word(f" {cue}", cue)
            automaton.make_automaton()
            return partial(self._assess, Deobfuscator(self.spelling), automaton)

        return make_text_udf(build_scorer, "score double, cues array<string>")(text)

    def _assess(
        self,
        deobfuscator: Deobfuscator,
        automaton: ahocorasick.Automaton,
        texts: pa.Array,
    ) -> pa.Array:
        matched_cues = [
            sorted({cue for _, cue in automaton.iter(f" {words}")}) if self.cues else []
            for words in deobfuscator.restore(texts).to_pylist()
        ]
        no_trigger_probs = np.array(
            [math.prod(1 - self.cues[cue] for cue in cues) for cues in matched_cues]
        )
        fields = {
            "score": 1 - (1 - self.base_rate) * no_trigger_probs,
            "cues": pa.array(matched_cues, pa.list_(pa.string())),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_grams: int = MAX_NGRAMS,
) -> ToxicityModel:
    """Fit the spelling model on every ``text``, and the cues on texts with a ``toxic`` label.

    Cues are fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id.
    The spelling model keeps every n-gram; above ``max_grams`` it is searched on disk, not in memory.

    Null labels and ids are skipped, and null text is treated as empty. Duplicate texts form one
    example, which is toxic if any duplicate is. Other columns are ignored. With no examples, the
    model has no cues and scores every text 0.
    """
    with temporary_steps(docs.sparkSession):
        ngram_counts = count_ngrams(docs.selectExpr("'' AS label", "text"))
        models = fit_models(
            ngram_counts, new_scratch_path(docs.sparkSession, "spelling"), max_grams
        )
    spelling_model = models.get("") or CharacterModel(
        np.zeros(0, np.uint64), np.zeros(0)
    )
    base_model = ToxicityModel(spelling_model, {}, 0.0)

    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .selectExpr("doc_id", "int(boolean(toxic)) AS toxic")
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    words = base_model.restore("text").alias("words")
    with temporary_steps(docs.sparkSession):
        examples_df = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels_df), "doc_id")
            .select(xxhash64("text").alias("example"), "toxic", words)
            .groupBy("example")
            .agg(F.max("toxic").alias("toxic"), first("words").alias("words"))
        )
        return ToxicityModel(base_model.spelling, *_fit_cues(examples_df))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, training on three quarters of the labels and holding out the rest."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, folds=4)
    prediction = fit_toxicity(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    ).assess("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.3) AS predicted",
        "array_join(transform(found.cues, cue -> trim(cue)), ' ') AS cues",
    )


def _fit_cues(examples_df: DataFrame) -> tuple[dict[str, float], float]:
    """Estimate each cue's noisy-OR probability and the base toxicity rate of texts with no cues."""
    n_examples, n_toxic = examples_df.selectExpr(
        "count(*)", "count_if(toxic = 1)"
    ).first()
    if not 0 < n_toxic < n_examples:
        return {}, float(n_toxic > 0)

    cues = _select_significant_cues(examples_df)
    if not cues:
        return {}, n_toxic / n_examples
    cue_index_df = create_small_dataframe(
        examples_df.sparkSession, enumerate(cues), "number int, cue string"
    )
    example_cues_df = materialize(
        examples_df.selectExpr("example", "toxic", "explode(split(words, ' ')) AS word")
        .select("example", "toxic", _explode_word_cues())
        .join(broadcast(cue_index_df), "cue")
        .groupBy("example", "toxic")
        .agg(sort_array(collect_set("number")).alias("cues"))
    )
    n_matched, n_toxic_matched = example_cues_df.selectExpr(
        "count(*)", "count_if(toxic = 1)"
    ).first()
    base_rate = (n_toxic - n_toxic_matched + n_toxic / n_examples) / (
        n_examples - n_matched + 1
    )
    cue_probs = _fit_noisy_or(example_cues_df, base_rate)
    return dict(zip(cues, cue_probs.tolist(), strict=True)), base_rate


def _explode_word_cues() -> Column:
    stems_sql = ", ".join(f"left(word || ' ', {length})" for length in _STEM_LENGTHS)
    return expr(f"explode(array_distinct(array({stems_sql}, word || ' '))) AS cue")


def _select_significant_cues(examples_df: DataFrame) -> list[str]:
    """Select cues associated with toxicity by a likelihood-ratio test corrected for multiple testing.

    In toxic texts a word counts once per distinct pair of neighbours, so that rare words in
    repeated lines or near-duplicate documents do not become cues.
    """
    context_sql = (
        "if(toxic = 1, xxhash64(get(words, i - 1), get(words, i + 1)), NULL) AS context"
    )
    cue_counts_df = materialize(
        examples_df.withColumn("words", split("words", " "))
        .selectExpr(
            f"inline(transform(words, (word, i) -> struct(word, {context_sql})))"
        )
        .filter("word != ''")
        .groupBy("word", "context")
        .agg(count_if(isnull("context")).alias("n_clean"))
        .select(_explode_word_cues(), "context", "n_clean")
        .groupBy("cue")
        .agg(count("context").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .withColumn("n", col("n_toxic") + col("n_clean"))
    )
    n_cues, overall_rate = cue_counts_df.selectExpr(
        "count(*)", "sum(n_toxic) / sum(n)"
    ).first()
    if not n_cues or overall_rate in (0, 1):
        return []
    log_likelihood_ratio = expr(
        f"n_toxic * ln(n_toxic / n / {overall_rate}D)"
        f" + n_clean * ln(greatest(n_clean, 1) / n / {1 - overall_rate}D)"
    )
    is_significant = expr(f"n_toxic / n > {max(overall_rate, 0.5)}D") & (
        log_likelihood_ratio > math.log(n_cues)
    )
    return sorted(
        cue_counts_df.filter(is_significant).select("cue").toArrow()["cue"].to_pylist()
    )


def _fit_noisy_or(example_cues_df: DataFrame, base_rate: float) -> np.ndarray:
    """Fit cue probabilities by expectation maximisation (EM).

    Responsibility for each toxic example is split among its cues. For smoothing, each cue gets one
    pseudo-example with a toxic weight of up to 0.5. A cue that only co-occurs with others then keeps
    a probability near 0.5, unless it also appears in clean examples.
    """
    cue_counts = (
        example_cues_df.selectExpr("explode(cues) AS cue", "toxic")
        .groupBy("cue")
        .agg(count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
        .toArrow()
        .sort_by("cue")
    )
    smoothed_counts = cue_counts["n"].to_numpy() + 1
    n_toxic = cue_counts["n_toxic"].to_numpy()
    toxic_df = example_cues_df.filter("toxic = 1")
    if n_toxic.sum() <= _LOCAL_OCCURRENCES:
        sum_inverse_scores = partial(
            _sum_inverse_scores,
            toxic_df.toArrow().sort_by("example")["cues"].combine_chunks(),
        )
    else:
        sum_inverse_scores = partial(
            _sum_inverse_scores_distributed, toxic_df.select("cues")
        )
    cue_probs = n_toxic / smoothed_counts
    pseudocounts = n_toxic / (n_toxic + 1) / 2
    for _ in range(_FITTING_STEPS):
        cue_probs = (
            cue_probs * sum_inverse_scores(cue_probs, base_rate) + pseudocounts
        ) / smoothed_counts
    return cue_probs


def _sum_inverse_scores(
    held: pa.Array, chances: np.ndarray, base_rate: float
) -> np.ndarray:
    """For each cue, sum ``1 / score`` over the toxic examples that contain it."""
    cue_indices = pc.list_flatten(held).to_numpy()
    example_indices = pc.list_parent_indices(held).to_numpy()
    no_trigger_probs = np.exp(
        np.bincount(example_indices, np.log1p(-chances)[cue_indices], len(held))
    )
    return np.bincount(
        cue_indices,
        (1 / (1 - (1 - base_rate) * no_trigger_probs))[example_indices],
        len(chances),
    )


def _sum_inverse_scores_distributed(
    toxic: DataFrame, chances: np.ndarray, base_rate: float
) -> np.ndarray:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(chances))
        for batch in batches:
            sums += _sum_inverse_scores(batch["cues"], chances, base_rate)
        yield pa.record_batch(
            {"cue": np.flatnonzero(sums), "surprise": sums[sums != 0]}
        )

    partial_sums_df = toxic.mapInArrow(sum_partition, "cue long, surprise double")
    cue_indices, sums = partial_sums_df.groupBy("cue").sum("surprise").toArrow().columns
    return np.bincount(cue_indices.to_numpy(), sums.to_numpy(), len(chances))
