"""Split a corpus into task-sized shards and count key frequencies across them.

Each document produces hundreds of keys, such as hashed shingles. Shuffling one row per key would
move several times the size of the corpus. Instead, each shard sends its distinct keys as one packed
row per key range and receives one byte per key in response. Even a hot key reaches its range only
once per shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillhouse.llm.arrays import factorize, find_run_offsets
from tillhouse.llm.texts import to_binary_array, flatten_to_bytes, iter_row_slices
from tillhouse.sources.scratch import materialize

_KEYS_PER_RANGE = 1 << 20


class Shard(NamedTuple):
    """Text chunks in a flat byte array, with the document id and byte offset of each chunk."""

    number: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


# Maps a shard's keys to log-scaled frequency levels; 0 means the key occurs once in the corpus.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def pack_shards(chunks_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Store rows of ``doc_id``, ``offset`` and ``text`` as compressed shards, without a shuffle."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], shard_bytes):
                data, bounds = flatten_to_bytes(batch["text"][row_slice])
                yield pa.record_batch(
                    {
                        "doc_ids": [batch["doc_id"][row_slice].to_numpy()],
                        "offsets": [batch["offset"][row_slice].to_numpy()],
                        "bounds": [bounds],
                        "n_bytes": [len(data)],
                        "data": [pa.compress(data, "zstd", asbytes=True)],
                    }
                )

    typed_df = chunks_df.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(offset) AS offset", "text"
    )
    packed_df = typed_df.mapInArrow(
        pack_batches,
        "doc_ids array<long>, offsets array<long>, bounds array<long>, n_bytes long, data binary",
    )
    return materialize(packed_df.withColumn("shard", monotonically_increasing_id()))


def map_shards_with_key_counts(
    shards_df: DataFrame,
    extract_keys: Callable[[Shard], np.ndarray],
    keys_per_byte: float,
    process_shard: Callable[[Shard, FrequencyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count uniform 64-bit keys across shards, then call ``process_shard`` on each with the counts.

    Keys in a range whose low 32 bits collide are counted together. About one key in a few thousand
    is therefore overcounted, consistently across shards, and no key is undercounted.
    """
    n_bytes = shards_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_ranges = max(
        math.ceil(n_bytes * keys_per_byte / _KEYS_PER_RANGE),
        int(shards_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def build_count_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                shard = _unpack_shard(batch, row_index)
                yield _partition_keys_by_range(
                    shard.number, extract_keys(shard), n_ranges
                )

    def process_cogroup(packed_shard: pa.Table, responses: pa.Table) -> pa.Table:
        levels = np.zeros(0, np.uint8)
        if len(responses):
            levels, _ = flatten_to_bytes(responses.sort_by("key_range")["levels"])
        return process_shard(
            _unpack_shard(packed_shard, 0),
            lambda keys: _lookup_frequency_levels(keys, levels),
        )

    requests_df = shards_df.mapInArrow(
        build_count_requests, "asker long, key_range long, keys binary, counts binary"
    )
    responses_df = requests_df.groupBy("key_range").applyInArrow(
        _count_keys_in_range, "asker long, key_range long, levels binary"
    )
    return (
        shards_df.groupBy("shard")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(process_cogroup, schema)
    )


def _unpack_shard(packed_shards: pa.Table | pa.RecordBatch, row_index: int) -> Shard:
    doc_ids, offsets, bounds = (
        packed_shards[name][row_index].values.to_numpy()
        for name in ("doc_ids", "offsets", "bounds")
    )
    data = pa.decompress(
        packed_shards["data"][row_index].as_buffer(),
        int(bounds[-1]),
        "zstd",
        asbytes=True,
    )
    shard_id = packed_shards["shard"][row_index].as_py()
    return Shard(shard_id, doc_ids, offsets, np.frombuffer(data, np.uint8), bounds)


def _partition_keys_by_range(
    shard_id: int, keys: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    key_range = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
    bounds = find_run_offsets(key_range)
    return pa.record_batch(
        {
            "asker": np.full(len(bounds) - 1, shard_id),
            "key_range": key_range[bounds[:-1]],
            "keys": to_binary_array(keys.astype(np.uint32), bounds),
            "counts": to_binary_array(
                counts.clip(max=0xFFFF).astype(np.uint16), bounds
            ),
        }
    )


def _count_keys_in_range(questions: pa.Table) -> pa.Table:
    keys, bounds = flatten_to_bytes(questions["keys"])
    counts, _ = flatten_to_bytes(questions["counts"])
    _, key_codes = factorize(keys.view(np.uint32))
    totals = np.bincount(key_codes, counts.view(np.uint16))
    levels = np.ceil(6 * np.log2(totals)).clip(max=255).astype(np.uint8)
    packed_levels = to_binary_array(levels[key_codes], bounds // 4)
    return questions.select(["asker", "key_range"]).append_column(
        "levels", packed_levels
    )


def _lookup_frequency_levels(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return each key's frequency level, given one level per distinct key in ascending key order."""
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[find_run_offsets(sorted_keys)[:-1]][levels > 0]
    indices = pc.index_in(pa.array(keys), pa.array(repeated_keys)).fill_null(
        len(repeated_keys)
    )
    return np.append(levels[levels > 0], np.uint8(0))[indices.to_numpy()]
