"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

A model predicts each letter of a word, and the end of the word, from the previous three symbols in
that word. An n-gram packs these four 16-bit symbols into one integer, with the predicted symbol in
the lowest bits. Symbol 0 is both the end-of-word marker and the start-of-word padding.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftrightunsigned

from tillhouse.llm.arrays import sizes_to_offsets, splitmix64_hash
from tillhouse.llm.paged_arrays import PagedArray, write_arrays
from tillhouse.llm.texts import (
    as_strings,
    to_code_points,
    iter_row_slices,
    iter_text_chunks,
)
from tillhouse.sources.scratch import materialize, temporary_steps

NGRAM_ORDER = 4
SYMBOL_BITS = 16

# Maximum number of n-grams, across all models, to hold in memory (about 30 bytes each).
MAX_NGRAMS = 2_000_000

# The scripts from Latin to Myanmar, many of which write vowels or accents as combining marks.
_SCRIPTS_WITH_MARKS = range(0x0300, 0x10A0)


def build_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase form, with 0 for non-word characters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = code_points * np.strings.isalpha(code_points.view("U1"))
    letters = table[table > 0]
    for uppercase in letters[np.strings.isupper(letters.view("U1"))].tolist():
        table[uppercase] = ord(chr(uppercase).lower()[0])
    marks = [
        code
        for code in _SCRIPTS_WITH_MARKS
        if unicodedata.category(chr(code))[0] == "M"
    ]
    table[marks] = marks
    return table


def encode_symbols(letters: np.ndarray) -> np.ndarray:
    """Encode letters in 16 bits, hashing larger code points into the unused surrogate range."""
    symbols = letters.astype(np.uint16)
    non_bmp = np.flatnonzero(letters > 0xFFFF)
    symbols[non_bmp] = 0xD800 + letters[non_bmp] % 0x800
    return symbols


def extract_ngrams(
    texts: list[str], letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at each character and after each text, along with the text offsets.

    The n-gram is 0 between words, where there is nothing to predict.
    """
    symbols = encode_symbols(letter_table.take(to_code_points(" ".join([*texts, ""]))))
    columns = np.empty((len(symbols), NGRAM_ORDER), "<u2")
    after_letter = symbols[:-1] != 0
    for lag in range(NGRAM_ORDER):
        columns[:, lag] = symbols
        symbols = np.concatenate([np.zeros(1, np.uint16), symbols[:-1] * after_letter])
    return columns.view("<u8").ravel(), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


class CharacterModel:
    """A smoothed character model for one language, built from n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        self._orders = {}
        for order in range(NGRAM_ORDER, 0, -1):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            self._orders[order] = (
                _HashArray(
                    ngrams, (counts - discount) / totals[context_ids], default=0
                ),
                _HashArray(
                    contexts, discount * np.bincount(context_ids) / totals, default=1
                ),
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal of each n-gram's last symbol in bits, or 0 between words."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted, backoff_weights) in sorted(self._orders.items()):
            suffixes = _ngram_suffix(ngrams, order)
            probability = (
                discounted[suffixes]
                + backoff_weights[suffixes >> SYMBOL_BITS] * probability
            )
        return np.where(ngrams == 0, 0, -np.log2(probability))


class _PagedModel(CharacterModel):
    """A character model backed by on-disk arrays that were smoothed in Spark."""

    def __init__(self, arrays: Mapping[tuple, PagedArray], label: str):
        self._orders = {
            order: (
                arrays[label, order, "discounted"],
                arrays[label, order, "left_over"],
            )
            for order in range(NGRAM_ORDER, 0, -1)
        }


class _HashArray:
    """A key-value lookup that uses binary search over sorted key hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = splitmix64_hash(keys)
        order = np.argsort(hashes)
        # Append a sentinel so searches past the largest hash stay in bounds.
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default).astype(np.float32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = splitmix64_hash(keys)
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (2 ** (SYMBOL_BITS * length) - 1)


def assign_folds(labelled_df: DataFrame) -> DataFrame:
    """Assign each row with a non-null ``label`` and ``text`` to fold 0 or 1 (column ``half``).

    Duplicate texts are assigned to the same fold.
    """
    valid_df = labelled_df.filter("label IS NOT NULL AND text IS NOT NULL")
    return valid_df.selectExpr("label", "int(pmod(xxhash64(text), 2)) AS half", "text")


def iter_texts_by_fold(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int, Iterator[list[str]]]]:
    """Yield (label, fold, text slices) for each group in a batch of ``assign_folds`` output."""
    indexed = pa.table(
        [batch["label"], batch["half"], np.arange(len(batch))], ["l", "h", "row"]
    )
    for group in (
        indexed.group_by(["l", "h"], False).aggregate([("row", "list")]).to_pylist()
    ):
        texts = batch["text"].take(group["row_list"])
        yield group["l"], group["h"], (
            as_strings(texts[rows]) for rows in iter_row_slices(texts)
        )


def count_ngrams(labelled_df: DataFrame) -> DataFrame:
    """Count each ``gram`` per ``label``, both overall (``n``) and in fold 1 (``n_second``)."""
    partial_df = assign_folds(labelled_df).mapInArrow(
        _count_batch_ngrams, "label string, half int, gram long, n long"
    )
    return materialize(
        partial_df.groupBy("label", "gram").agg(
            F.sum("n").alias("n"), F.sum(col("n") * col("half")).alias("n_second")
        )
    )


def fit_models(
    counts: DataFrame, output_dir: str, max_grams: int = MAX_NGRAMS
) -> dict[str, CharacterModel]:
    """Fit one model per ``label``, sorted by label, from each ``gram`` and its count ``n``.

    With more than ``max_grams`` n-grams, the models are smoothed in Spark and written to the new
    directory ``output_dir``, and tasks query them on disk. The probabilities are the same.
    """
    counts = counts.select("label", "gram", "n").filter("n > 0")
    if counts.count() > max_grams:
        with temporary_steps(counts.sparkSession):
            arrays = write_arrays(
                _smooth_counts(counts), ["label", "length", "kind"], output_dir
            )
        return {
            label: _PagedModel(arrays, label)
            for label in sorted({key[0] for key in arrays})
        }

    counts_table, models = counts.toArrow(), {}
    for label in sorted(counts_table["label"].unique().to_pylist()):
        label_counts = counts_table.filter(pc.equal(counts_table["label"], label))
        models[label] = CharacterModel(
            label_counts["gram"].to_numpy().view(np.uint64),
            label_counts["n"].to_numpy(),
        )
    return models


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """Compute the :class:`CharacterModel` lookup entries for all labels in Spark."""

    def select_entries(
        df: DataFrame, order: int, kind: str, key: str, value: str, fallback: int
    ):
        literals = f"{order} AS length", f"'{kind}' AS kind", f"{fallback} AS fallback"
        return df.selectExpr("label", *literals, f"{key} AS key", f"{value} AS value")

    discount = expr(
        "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2)"
    )
    entry_dfs = []
    for order in range(NGRAM_ORDER, 0, -1):
        if order < NGRAM_ORDER:
            suffix = (
                col("gram").bitwiseAND(2 ** (SYMBOL_BITS * order) - 1).alias("gram")
            )
            counts = materialize(
                counts.groupBy("label", suffix).agg(count("*").alias("n"))
            )
        ngrams_df = counts.withColumn(
            "context", shiftrightunsigned("gram", SYMBOL_BITS)
        )
        contexts_df = materialize(
            ngrams_df.groupBy("label", "context")
            .agg(F.sum("n").alias("total"), count("*").alias("followers"))
            .join(
                broadcast(counts.groupBy("label").agg(discount.alias("discount"))),
                "label",
            )
        )
        ngrams_df = ngrams_df.join(contexts_df, ["label", "context"])
        entry_dfs += [
            select_entries(
                ngrams_df, order, "discounted", "gram", "(n - discount) / total", 0
            ),
            select_entries(
                contexts_df,
                order,
                "left_over",
                "context",
                "discount * followers / total",
                1,
            ),
        ]
    return reduce(lambda acc, df: acc.unionByName(df), entry_dfs)


def _count_batch_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = build_letter_table()
    for batch in batches:
        for label, fold, text_slices in iter_texts_by_fold(batch):
            ngram_arrays = (
                extract_ngrams(chunks, letter_table)[0]
                for texts in text_slices
                for chunks in iter_text_chunks(texts)
            )
            chunk_counts = pa.concat_arrays(
                [pc.value_counts(ngrams.view(np.int64)) for ngrams in ngram_arrays]
            )
            ngrams, inverse = np.unique(
                chunk_counts.field("values"), return_inverse=True
            )
            counts = np.bincount(inverse, chunk_counts.field("counts")).astype(np.int64)
            n_rows = np.count_nonzero(ngrams)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, n_rows),
                    "half": np.full(n_rows, fold, np.int32),
                    "gram": ngrams[ngrams != 0],
                    "n": counts[ngrams != 0],
                }
            )
