"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: ASCII letters are lowercased, and each
run of non-alphanumeric ASCII characters becomes one space. The automaton holds every word n-gram of
every item, so one scan of a document finds all matches. The documents are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat_ws,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
)

from tillhouse.llm.arrays import merge_spans
from tillhouse.llm.corpus import read_benchmark, read_documents
from tillhouse.llm.texts import lower_ascii, release_memory, iter_row_slices
from tillhouse.sources.scratch import materialize

# Bytes of n-gram text per automaton. An automaton needs about 50 times as much memory in each task.
AUTOMATON_BYTES = 8 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 0x20 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find every occurrence of ``ngram_size`` consecutive words from a benchmark item.

    ``benchmark`` has an ``item_id`` and the ``item_columns``, such as a question and an answer. A
    value with fewer words forms a single n-gram. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by a match), ``item_ids`` (as sorted strings) and ``spans``: the maximal runs of matched
    words, as zero-based, end-exclusive word and character offsets into the original text.

    A benchmark with more n-gram text than ``automaton_bytes`` is sharded, which costs one scan per
    shard but does not change the result.

    A null text or item has no words, and long ones are not truncated. Every row gets a result,
    including duplicates and rows with a null id. Duplicate items are listed once; items with a null
    id match words but are not listed. Other columns are ignored. Empty ``docs`` yields no rows, and
    an empty benchmark yields no matches.
    """
    scanned = _scan_documents(
        docs,
        _extract_benchmark_ngrams(benchmark, item_columns, ngram_size),
        automaton_bytes,
    )
    return scanned.select("document.doc_id", "findings.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns."""
    scanned = _scan_documents(
        docs,
        _extract_benchmark_ngrams(benchmark, item_columns, ngram_size),
        automaton_bytes,
    )
    return scanned.filter("findings.n_hit = 0").select("document.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark: matched words and items."""
    findings = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return findings.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _extract_benchmark_ngrams(
    benchmark: DataFrame, columns: Sequence[str], ngram_size: int
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    values = benchmark.select("item_id", explode(array(*columns)).alias("value"))
    words = regexp_extract_all(lower_ascii("value"), lit(_WORD_PATTERN), 0)
    starts_sql = f"sequence(1, greatest(size(words) - {ngram_size} + 1, 1))"
    ngrams_sql = f"transform({starts_sql}, first -> array_join(slice(words, first, {ngram_size}), ' '))"
    return (
        values.select("item_id", words.alias("words"))
        .filter("size(words) > 0")
        .selectExpr(f"explode({ngrams_sql}) AS passage", "string(item_id) AS item_id")
        .distinct()
    )


def _scan_documents(
    docs: DataFrame, ngrams: DataFrame, automaton_bytes: int
) -> DataFrame:
    """Scan for the n-grams, returning each row as a ``document`` struct with its ``findings``."""
    n_bytes = ngrams.agg(
        F.sum(octet_length(concat_ws(" ", "passage", "item_id")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)
    scanned = docs.select(
        struct("*").alias("document"),
        lit(None).cast(_FINDINGS_SCHEMA).alias("findings"),
    )
    for shard in range(n_shards):
        if shard:
            # Materialise between shards so that a task holds only one automaton at a time.
            scanned = materialize(scanned)
        shard_ngrams = ngrams.filter(
            f"pmod(xxhash64(passage, item_id), {n_shards}) = {shard}"
        )
        ngram_table = shard_ngrams.selectExpr(
            "binary(passage) AS passage", "item_id"
        ).toArrow()
        scanned = scanned.withColumn(
            "findings", _add_findings(ngram_table, "document.text", "findings")
        )
    return scanned


def _add_findings(ngrams: pa.Table, text_col: str, findings_col: str) -> Column:
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(ngrams)
        for texts, prior_findings in batches:
            for row_slice in iter_row_slices(texts):
                values = (
                    texts[row_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
                )
                pairs = zip(values, prior_findings[row_slice].to_pylist(), strict=True)
                yield pa.array(
                    [_scan_text(automaton, *pair) for pair in pairs],
                    prior_findings.type,
                )
        automaton.clear()
        release_memory()

    return arrow_udf(scan_batches, _FINDINGS_SCHEMA)(text_col, findings_col)


def _build_automaton(ngrams: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-padded n-gram to its word count and item ids."""
    item_ids_by_ngram = defaultdict(set)
    for row in ngrams.to_pylist():
        item_ids_by_ngram[row["passage"]].add(row["item_id"])
    automaton = ahocorasick.Automaton()
    for ngram, ids in item_ids_by_ngram.items():
        pattern = f" {ngram.decode('latin-1')} "
        automaton.add_word(pattern, (ngram.count(b" ") + 1, ids - {None}))
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, prior_findings: dict | None
) -> dict:
    words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
    findings = prior_findings or {
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    normalized = b" " + b" ".join(words) + b" "
    matches = (
        list(automaton.iter(normalized.decode("latin-1"))) if len(automaton) else []
    )
    if not matches:
        return findings

    # A match ends on its trailing space, whose index among the spaces is the exclusive end word index.
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20)
    ends = np.searchsorted(space_offsets, [position for position, _ in matches])
    starts = ends - [n_words for _, (n_words, _) in matches]
    starts, ends = merge_spans(
        [*starts, *(span["first_word"] for span in findings["spans"])],
        [*ends, *(span["end_word"] for span in findings["spans"])],
    )
    char_spans = [
        word.span()
        for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    ]
    return {
        "n_words": len(words),
        "n_hit": (ends - starts).sum(),
        "item_ids": sorted(
            set(findings["item_ids"]).union(*(ids for _, (_, ids) in matches))
        ),
        "spans": [
            dict(
                first_word=start,
                end_word=end,
                start=char_spans[start][0],
                end=char_spans[end - 1][1],
            )
            for start, end in zip(starts, ends, strict=True)
        ],
    }
