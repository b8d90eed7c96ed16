"""Exact substring deduplication of a corpus using suffix arrays, keeping the first occurrence.

A window is the ``min_bytes`` bytes starting at a position in a document. Its anchor (minimizer) is
the minimum hash of the shorter substrings it contains, so identical windows share an anchor.

1. Find duplicate windows within each shard using its suffix array and LCP array.
2. The remaining windows can only be duplicates if their anchor also occurs in another shard.
   Consecutive candidate windows with the same anchor form a segment: a suffix truncated after the
   last window. Each shard emits its segments with their suffix ranks, which define a sorted run.
3. Merge the shards' sorted runs by binary search, so identical segments become adjacent.
4. Distinct segments with the same anchor, e.g. at the boundary of a copied passage, may still share
   some windows. Regroup them into new shards and search them as in step 1.

Hashes are only used for routing; duplicates are confirmed by comparing bytes. Each shard emits a
passage once, however often it occurs.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, pmod, xxhash64

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    merge_spans,
    concat_ranges,
    find_run_offsets,
    splitmix64_hash,
)
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.shards import (
    FrequencyLookup,
    Shard,
    pack_shards,
    map_shards_with_key_counts,
)
from tillhouse.llm.steps import run_steps
from tillhouse.llm.suffixes import compute_lcp_array, merge_runs, build_suffix_array
from tillhouse.llm.texts import to_binary_array, flatten_to_bytes, iter_row_slices
from tillhouse.operators.lookups import join_dimensions
from tillhouse.sources.scratch import materialize

# Rows with null text are spans to remove. Rows with text are candidate segments still to check.
_MATCHES_SCHEMA = "doc_id long, offset long, size long, shard long, rank int, anchor long, text binary"
_SPANS_SCHEMA = "doc_id long, offset long, size long"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs_df: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then byte offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Returns ``doc_id``, ``n_bytes``,
    ``spans`` (the maximal removed UTF-8 byte ranges, zero-based and end-exclusive) and ``kept``
    (the remaining bytes). A span may split a character. ``shard_bytes`` only affects task size.

    Null text is treated as empty, and long texts are split across shards. Duplicate rows count as
    the same document: they do not match each other, and each is returned. If different texts share
    an id, spans found in any of them are removed from all. Rows with a null ``doc_id`` are dropped,
    extra columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts_df = docs_df.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(binary(text), X'') AS text"
    )

    def search_shards() -> DataFrame:
        shards_df = pack_shards(
            _split_into_chunks(texts_df, min_bytes, shard_bytes), shard_bytes
        )
        return _find_duplicates_within_shards(shards_df, min_bytes)

    def compute_duplicate_spans() -> DataFrame:
        # Run as a separate job so the shards are cleaned up before their segments are shuffled.
        within_shard_df = run_steps(docs_df.sparkSession, search_shards)
        cross_shard_df = materialize(
            _deduplicate_across_shards(
                within_shard_df.filter("anchor IS NOT NULL"), 16 * shard_bytes
            )
        )
        partial_spans_df = _find_partial_duplicates(
            cross_shard_df.filter("anchor IS NOT NULL"), min_bytes, shard_bytes
        )
        confirmed_spans_df = (
            within_shard_df.union(cross_shard_df)
            .filter("anchor IS NULL")
            .select(*partial_spans_df.columns)
        )
        return (
            confirmed_spans_df.union(partial_spans_df)
            .groupBy("doc_id")
            .agg(
                collect_list("offset").alias("starts"),
                collect_list(col("offset") + col("size")).alias("ends"),
            )
        )

    return texts_df.join(
        run_steps(docs_df.sparkSession, compute_duplicate_spans), "doc_id", "left"
    ).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _split_into_chunks(texts_df: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Split long texts into overlapping chunks so each window lies in exactly one chunk."""
    offset_expr = (
        f"explode(sequence(0, length(text) - {window_size}, {stride})) AS offset"
    )
    return (
        texts_df.filter(f"length(text) >= {window_size}")
        .selectExpr("doc_id", offset_expr, "text")
        .withColumn(
            "text", expr(f"substring(text, offset + 1, {stride + window_size - 1})")
        )
    )


def _find_duplicates_within_shards(shards_df: DataFrame, window_size: int) -> DataFrame:
    def get_distinct_anchors(shard: Shard) -> np.ndarray:
        anchors = np.sort(_find_anchor_runs(shard, window_size)[1])
        return anchors[find_run_offsets(anchors)[:-1]]

    def search_shard(shard: Shard, lookup_frequency: FrequencyLookup) -> pa.Table:
        duplicate_positions, rank = _find_duplicate_windows(shard, window_size)
        run_starts, anchors = _find_anchor_runs(shard, window_size)
        in_other_shard = np.append(False, lookup_frequency(anchors) > 0)
        is_candidate = np.repeat(
            in_other_shard, np.diff(run_starts, prepend=0, append=len(shard.data))
        )
        is_candidate &= _valid_window_start_mask(shard, window_size)
        is_candidate[duplicate_positions] = False

        continues_segment = np.zeros(len(is_candidate) + 1, bool)
        continues_segment[1:-1] = is_candidate[:-1] & is_candidate[1:]
        continues_segment[run_starts] = False
        segment_starts = np.flatnonzero(is_candidate & ~continues_segment[:-1])
        sizes = (
            np.flatnonzero(is_candidate & ~continues_segment[1:])
            - segment_starts
            + window_size
        )
        doc_ids, offsets = _to_doc_offsets(shard, segment_starts)
        segments = pa.table(
            {
                "doc_id": doc_ids,
                "offset": offsets,
                "size": sizes,
                "shard": np.full(len(segment_starts), shard.number),
                "rank": rank[segment_starts],
                "anchor": anchors[
                    np.searchsorted(run_starts, segment_starts, "right") - 1
                ].view(np.int64),
                "text": to_binary_array(
                    shard.data[concat_ranges(segment_starts, sizes)],
                    sizes_to_offsets(sizes),
                ),
            }
        )
        spans = _windows_to_spans(shard, duplicate_positions, window_size)
        return pa.concat_tables([segments, spans], promote_options="default")

    anchors_per_byte = 2 / (window_size - _anchor_bytes(window_size) + 2)
    return map_shards_with_key_counts(
        shards_df, get_distinct_anchors, anchors_per_byte, search_shard, _MATCHES_SCHEMA
    )


def _deduplicate_across_shards(segments_df: DataFrame, bucket_bytes: int) -> DataFrame:
    """Keep each segment's first occurrence as a candidate and emit the rest as spans to remove."""

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        runs = bucket.drop_columns("bucket").sort_by(
            [(c, "ascending") for c in ("shard", "rank")]
        )
        data, bounds = flatten_to_bytes(runs["text"])
        sizes = np.diff(bounds)
        # Append the length to distinguish padding from zero bytes in the text.
        sort_keys = np.zeros((len(sizes), sizes.max() + 4), np.uint8)
        sort_keys[np.arange(sort_keys.shape[1]) < sizes[:, None]] = data
        sort_keys[:, -4:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
        order = merge_runs(sort_keys, np.unique(runs["shard"], return_inverse=True)[1])

        group_bounds = find_run_offsets(
            sort_keys.view(f"V{sort_keys.shape[1]}").ravel()[order]
        )
        is_duplicate = _later_occurrence_mask(
            group_bounds,
            runs["doc_id"].to_numpy()[order],
            runs["offset"].to_numpy()[order],
        )
        spans = runs.select(["doc_id", "offset", "size"]).take(order[is_duplicate])
        return pa.concat_tables(
            [runs.take(order[~is_duplicate]), spans], promote_options="default"
        )

    bucket_id = pmod(xxhash64("text"), lit(_bucket_count(segments_df, bucket_bytes)))
    return (
        segments_df.withColumn("bucket", bucket_id)
        .groupBy("bucket")
        .applyInArrow(deduplicate_bucket, _MATCHES_SCHEMA)
    )


def _find_partial_duplicates(
    segments_df: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Find spans duplicated between distinct segments that share an anchor."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        doc_ids = bucket["doc_id"].to_numpy()
        offsets = bucket["offset"].to_numpy()
        shard = Shard(0, doc_ids, offsets, *flatten_to_bytes(bucket["text"]))
        return _windows_to_spans(
            shard, _find_duplicate_windows(shard, window_size)[0], window_size
        )

    anchor_stats_df = segments_df.groupBy("anchor").agg(
        count("*").alias("n"), F.sum("size").alias("total")
    )
    joined_df = join_dimensions(
        segments_df.drop("shard", "rank"),
        {"anchor": anchor_stats_df.filter("n > 1")},
        ["doc_id", "offset"],
    )
    # A common line in many different contexts gives one anchor more segments than fit in a task.
    # To handle this skew, explode those segments into windows and partition by window hash.
    skew_condition = f"total > {shard_bytes}"
    routed_df = materialize(
        joined_df.filter("n > 1")
        .withColumn(
            "skip",
            expr(
                f"explode(sequence(0, if({skew_condition}, size - {window_size}, 0)))"
            ),
        )
        .withColumn("size", expr(f"if({skew_condition}, {window_size}, size)"))
        .withColumn("text", expr("substring(text, skip + 1, size)"))
        .selectExpr(
            "doc_id",
            "offset + skip AS offset",
            "size",
            "text",
            f"if({skew_condition}, xxhash64(text), anchor) AS route",
        )
    )
    bucket_id = pmod("route", lit(_bucket_count(routed_df, shard_bytes // 2)))
    return (
        routed_df.withColumn("route", bucket_id)
        .groupBy("route")
        .applyInArrow(search_bucket, _SPANS_SCHEMA)
    )


def _bucket_count(segments_df: DataFrame, bucket_bytes: int) -> int:
    n_bytes = segments_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(
        segments_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Buckets are hash-partitioned, so use several per partition to balance the load.
    return max(6 * n_partitions, math.ceil(n_bytes / bucket_bytes))


def _anchor_bytes(window_size: int) -> int:
    return 32 if window_size >= 64 else 8


def _find_anchor_runs(shard: Shard, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of windows that share an anchor."""
    hashes = sliding_uint64(shard.data) * _HASH_MULTIPLIER
    hashed_bytes = 8
    while hashed_bytes < _anchor_bytes(window_size):
        mixed = hashes[:-hashed_bytes] >> 29
        mixed ^= hashes[:-hashed_bytes]
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[hashed_bytes:]
        hashes, hashed_bytes = mixed, 2 * hashed_bytes
    n_compared = 1
    while step := min(n_compared, window_size - hashed_bytes + 1 - n_compared):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_compared = n_compared + step

    is_run_start = np.zeros(len(shard.data) + 1, bool)
    is_run_start[1 : len(hashes)] = hashes[1:] != hashes[:-1]
    is_run_start[shard.bounds] = True
    run_starts = np.flatnonzero(
        is_run_start[:-1] & _valid_window_start_mask(shard, window_size)
    )
    return run_starts, splitmix64_hash(hashes[run_starts])


def _valid_window_start_mask(shard: Shard, window_size: int) -> np.ndarray:
    """Return a mask of positions with at least ``window_size`` bytes left in their chunk."""
    n_windows = np.diff(shard.bounds) - window_size + 1
    counts = np.column_stack([n_windows, np.full(len(n_windows), window_size - 1)])
    return np.repeat(np.tile([True, False], len(n_windows)), counts.ravel())


def _find_duplicate_windows(
    shard: Shard, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of windows with an earlier copy in the shard, and all suffix ranks."""
    suffix_array, rank = build_suffix_array(shard.data)
    matches_previous = np.zeros(len(suffix_array) + 1, bool)
    matches_previous[
        rank[
            compute_lcp_array(shard.data, suffix_array, rank, window_size)
            == window_size
        ]
    ] = True
    matched_ranks = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    group_ids = np.cumsum(~matches_previous[matched_ranks])
    positions = suffix_array[matched_ranks]
    is_valid = _valid_window_start_mask(shard, window_size)[positions]
    group_ids = group_ids[is_valid]
    positions = positions[is_valid]
    return (
        positions[
            _later_occurrence_mask(
                find_run_offsets(group_ids), *_to_doc_offsets(shard, positions)
            )
        ],
        rank,
    )


def _to_doc_offsets(
    shard: Shard, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map shard positions to document ids and byte offsets within those documents."""
    chunk_indices = np.searchsorted(shard.bounds, positions, "right") - 1
    return (
        shard.doc_ids[chunk_indices],
        (shard.offsets - shard.bounds[:-1])[chunk_indices] + positions,
    )


def _later_occurrence_mask(
    group_bounds: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of entries whose (document id, offset) is after the first in their group."""

    def group_min(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, group_bounds[:-1]), np.diff(group_bounds)
        )

    in_later_document = doc_ids > group_min(doc_ids)
    return in_later_document | (
        offsets > group_min(np.where(in_later_document, 2**62, offsets))
    )


def _windows_to_spans(
    shard: Shard, window_starts: np.ndarray, window_size: int
) -> pa.Table:
    """Merge runs of consecutive windows into the byte spans they cover."""
    starts, ends = merge_spans(window_starts, window_starts + 1)
    doc_ids, offsets = _to_doc_offsets(shard, starts)
    sizes = (ends - starts + window_size - 1).astype(np.int64)
    return pa.table({"doc_id": doc_ids, "offset": offsets, "size": sizes})


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            texts, *span_columns = (
                batch[name][row_slice].to_pylist()
                for name in ("text", "starts", "ends")
            )
            spans, deduplicated_texts = [], []
            for text, starts, ends in zip(texts, *span_columns, strict=True):
                starts, ends = merge_spans(starts, ends) if starts else ((), ())
                spans.append(list(zip(starts, ends)))
                deduplicated_texts.append(
                    b"".join(
                        text[start:end]
                        for start, end in zip([0, *ends], [*starts, None])
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": list(map(len, texts)),
                    "spans": pa.array(spans, spans_type),
                    "kept": pa.array(deduplicated_texts, pa.binary()),
                }
            )
