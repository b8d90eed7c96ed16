"""Corpus pipeline: language ID, deduplication, decontamination, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema. To persist the token files, run::

    spark-submit corpus_pipeline.py --source corpus/ --target tokens/
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_benchmark, read_documents
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import drop_unknown_languages, fit_languages
from tillhouse.llm.mixing import cycling_weights, mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.steps import run_steps
from tillhouse.llm.texts import SMALL_BATCH_SETTINGS
from tillhouse.llm.token_output import (
    default_tokenizer,
    export_and_verify,
    write_tokens,
)
from tillhouse.sources.scratch import materialize, temporary_steps


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model for each ``lang`` label and drop documents that match none of the models.

    Also drops texts that are null or contain no letters, and drops every row if none is labelled.
    Unlabelled texts are classified like any other, and duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return drop_unknown_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Texts that are null or contain no words never match and are kept. Duplicate rows are reduced to
    one, and rows with a null id are dropped.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, with source weights cycling through 1, 2 and 3.

    A document appears up to three times with the same id. Null counts as a separate source. Texts
    that are null or contain no words are dropped, and duplicate rows are sampled separately.
    """
    _use_small_batches(spark)
    return mix_sources(docs, cycling_weights)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each row's token offset and checksum.

    Duplicates are all written. A null or empty text encodes to just the end-of-text token, and rows
    with a null id are dropped.
    """
    return export_and_verify(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Every stage processes long texts without truncation, ignores extra columns, and returns an empty
    result for empty input.
    """
    return run_steps(spark, lambda: _apply_stages(spark, sf_dir, STAGES))


def _use_small_batches(spark: SparkSession) -> None:
    """Apply the small-batch settings. They are not restored because stages are evaluated lazily."""
    for key, value in SMALL_BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus folder's documents into a folder of token files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="holds the documents and the benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="a new folder that all executors reach"
    )
    parser.add_argument(
        "--tokenizer", help="its JSON file; else byte-level BPE in TOKENIZER_DIR"
    )
    args = parser.parse_args(arguments)
    tokenizer = args.tokenizer or default_tokenizer()
    builder = SparkSession.builder.appName("tillhouse corpus").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    with temporary_steps(spark):
        write_tokens(
            _apply_stages(spark, args.source, STAGES[:-1]), args.target, tokenizer
        )


if __name__ == "__main__":
    main()
