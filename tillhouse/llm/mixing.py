"""Mix possibly overlapping data sources according to target weights.

Word counts are aggregated by pattern (the set of sources a document belongs to), and a minimum-cost
flow determines how many words each pattern contributes to each source. A pattern's documents are
then concatenated in a seeded random order, once per epoch, and its sources are assigned consecutive
ranges of word offsets. Each document copy goes in full to the source whose range has its midpoint.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.llm.corpus import read_documents
from tillhouse.llm.quotas import (
    Pattern,
    Source,
    allocate_capped_budget,
    solve_min_cost_flow,
)
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import materialize

# A mapping from source to weight, or a function that builds one from the sorted sources.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The flow is solved on the driver, so mixtures with more patterns than this are rejected.
MAX_PATTERNS = 100_000

# Each pattern is split into segments so that no task has to sort an entire source.
_ROWS_PER_SEGMENT = 100_000
_MIN_SEGMENT_BITS = 8

_ALLOCATIONS_SCHEMA = (
    "sources array<string>,"
    " routes array<struct<source: string, size: long, target: double, start: long, end: long>>"
)


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often to sample each document, targeting ``share`` times the corpus word count.

    ``source_column`` holds a single source or an array of sources. No source or document is used
    more than ``max_epochs`` times. Returns ``doc_id``, ``size`` (word count, split on ASCII
    whitespace), ``sources`` (structs of ``source``, ``size`` and ``target``) and ``taken_for`` (the
    source each sampled copy counts towards). A source deviates from its target by at most one
    document per pattern, unless overlapping sources need more words than their documents supply.

    Null is treated as a separate source, and sources without a weight are not sampled. Texts that
    are null or have no words have size 0 and are never sampled; long texts are never split.
    Duplicate rows and rows with a null id are treated as regular documents. The result is
    deterministic for the same rows and ``seed``, regardless of row order. Other columns are
    ignored, and empty input produces empty output.
    """
    sampled_df = _sample_documents(
        docs, weights, source_column, share, max_epochs, seed
    )
    return sampled_df.selectExpr(
        "doc_id",
        "size",
        "transform(routes, r -> struct(r.source, r.size, r.target)) AS sources",
        "taken_for",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, with all its columns, once per copy sampled by ``plan_mixture``."""
    sampled_df = _sample_documents(
        docs, weights, source_column, share, max_epochs, seed
    )
    return sampled_df.select("document", explode("taken_for")).select("document.*")


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    return plan_mixture(read_documents(spark, data_dir), cycling_weights).selectExpr(
        "doc_id",
        "size",
        "sources[0].size AS source_size",
        "sources[0].target AS target",
        "size * size(taken_for) AS taken",
        "sources[0].source AS source",
        "size(taken_for) AS copies",
    )


def _sample_documents(
    docs: DataFrame,
    weights: Weights,
    source_column: str,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share must not be negative, and one epoch must be allowed"
        )
    segment_bits = max(
        _MIN_SEGMENT_BITS, (docs.count() // _ROWS_PER_SEGMENT).bit_length()
    )
    n_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    segmented_docs = docs.select(
        struct("*").alias("document"),
        "doc_id",
        coalesce(n_words, lit(0)).cast("long").alias("size"),
        _source_pattern(docs, source_column).alias("sources"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("segment", shiftrightunsigned("draw", 64 - segment_bits))

    segments = materialize(
        segmented_docs.groupBy("sources", "segment").agg(F.sum("size").alias("words"))
    )
    allocations = _allocate_source_ranges(
        _collect_pattern_sizes(segments), weights, share, max_epochs
    )
    pattern_window = Window.partitionBy("sources").orderBy("segment")
    segment_offsets = segments.join(
        create_small_dataframe(docs.sparkSession, allocations, _ALLOCATIONS_SCHEMA),
        "sources",
    ).withColumn("segment_start", F.sum("words").over(pattern_window) - col("words"))

    segment_window = Window.partitionBy("sources", "segment").orderBy("draw", "doc_id")
    cumulative_words = F.sum("size").over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sources_expr = "filter(routes, r -> r.start <= at AND at < r.end).source"
    midpoints_expr = (
        f"transform(sequence(0, {max_epochs - 1}), epoch -> middle + epoch * line)"
    )
    return (
        segmented_docs.join(
            segment_offsets.withColumn(
                "line", F.sum("words").over(Window.partitionBy("sources"))
            ),
            ["sources", "segment"],
        )
        .withColumn(
            "middle", col("segment_start") + cumulative_words - expr("(size + 1) DIV 2")
        )
        .withColumn(
            "taken_for",
            expr(
                f"if(size = 0, array(), flatten(transform({midpoints_expr}, at -> {sources_expr})))"
            ),
        )
    )


def _source_pattern(docs: DataFrame, column: str) -> Column:
    if not isinstance(docs.select(column).schema[0].dataType, ArrayType):
        return array(col(column).cast("string"))
    source_names = array_sort(array_distinct(col(column).cast("array<string>")))
    return coalesce(source_names, array(lit(None).cast("string")))


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_sizes(segments: DataFrame) -> dict[Pattern, int]:
    rows = segments.groupBy("sources").sum("words").limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} combinations of sources; group them first"
        )
    rows.sort(key=lambda row: list(map(_source_sort_key, row.sources)))
    return {tuple(sources): n_words for sources, n_words in rows}


def _allocate_source_ranges(
    pattern_sizes: Mapping[Pattern, int],
    weights: Weights,
    share: float,
    max_epochs: int,
) -> list[tuple]:
    """Return the word offset range allocated to each source within each pattern."""
    source_sizes = Counter()
    for pattern, n_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=_source_sort_key))
    targets = allocate_capped_budget(
        source_sizes, weights, share * sum(pattern_sizes.values()), max_epochs
    )
    quotas = {source: round(target) for source, target in targets.items()}
    return [
        (
            pattern,
            [
                (
                    source,
                    source_sizes[source],
                    float(targets[source]),
                    end - allocation[source],
                    end,
                )
                for source, end in zip(
                    allocation, accumulate(allocation.values()), strict=True
                )
            ],
        )
        for pattern, allocation in solve_min_cost_flow(
            pattern_sizes, quotas, max_epochs
        ).items()
    ]
