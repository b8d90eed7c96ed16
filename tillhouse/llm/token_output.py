"""Write a corpus as bit-packed token files and read them back.

A token directory contains one file per ``doc_id`` range and a Parquet ``manifest`` table listing
each file with its global token offset. Every task attempt writes to a unique file name, and the
manifest is written last. Files from failed attempts are therefore never listed, and a directory
without a manifest is incomplete.
"""

import math
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, make_valid_utf8, octet_length
from tokenizers import Tokenizer

from tillhouse.llm.arrays import find_run_offsets
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.texts import (
    SLICE_BYTES,
    SMALL_BATCH_SETTINGS,
    to_binary_array,
    release_memory,
    iter_row_slices,
)
from tillhouse.llm.token_format import TokenFile, bits_for, write_token_file
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.settings import overriding, require_settings
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import materialize, new_scratch_path, temporary_steps

_FILES_SCHEMA = "part int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"

_IDS_PER_BATCH = 1 << 19


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=tokenizer_dir)
    return Path(tokenizer_dir, "byte_bpe_50k.json")


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    eos_token_id: int = 0,
    split_special_tokens: bool = False,
    file_text_bytes: int = 64 << 20,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    ``output_dir`` must be accessible to all executors and must not contain a manifest. Only the
    driver reads ``tokenizer_file``. With ``split_special_tokens``, special token strings are encoded
    as ordinary text. Each file covers at most roughly ``file_text_bytes`` of input text.

    Null or empty text yields only the EOS token, long text is neither truncated nor split, and
    invalid UTF-8 becomes U+FFFD. Rows with duplicate ids are all written, ordered by text. Rows with
    a null ``doc_id`` are dropped, other columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, output_dir)
    if folder.names("manifest"):
        raise FileExistsError(f"{folder.location} already holds token files")
    if not 0 <= eos_token_id < 2**32:
        raise ValueError("the end id must fit 32 bits without a sign")
    location = folder.location
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = bits_for(
        max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        # A task has one core, but by default the library starts a thread and a cache per host core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json, split_special_tokens)
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield batch["doc_id"][
                    row_slice
                ].to_numpy(), ids_with_eos, offsets + np.arange(len(offsets))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            yield _write_file(
                location, encode_batches(chain([first_batch], batches)), bit_width
            )
            release_memory()

    texts_df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    partitioned_df = texts_df.repartitionByRange(
        _file_count(texts_df, file_text_bytes), "doc_id"
    )
    sanitized_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "text", make_valid_utf8("text")
    )
    with overriding(spark, SMALL_BATCH_SETTINGS), temporary_steps(spark):
        files_df = materialize(sanitized_df.mapInArrow(write_partition, _FILES_SCHEMA))
        # An unpartitioned window is safe here because there is only one row per file.
        start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        files_df.withColumn("start", start_offset).write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each token file's ``doc_id`` range, document and token counts, and ``start`` offset."""
    return spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{token_dir}/manifest"
    )


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """
    location = Folder(spark, token_dir).location

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(location, entry["file"], entry["start"])

    files_df = read_manifest(spark, location).select("file", "start")
    return files_df.repartition(max(1, files_df.count())).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def export_and_verify(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write byte-level BPE ids, read them back, and return each document's token range and CRC-32.

    ``output_dir`` defaults to a new path in the cluster's shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, output_dir, default_tokenizer())
    tokens_df = read_tokens(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to new token files and return each document's token range and checksum."""
    return export_and_verify(read_documents(spark, data_dir))


def _file_count(texts_df: DataFrame, file_text_bytes: int) -> int:
    """Choose a file count that limits file size and keeps cores busy through the last task wave."""
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    cores = texts_df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(n_bytes / SLICE_BYTES))
    return parallelism * math.ceil(n_bytes / file_text_bytes / parallelism)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def _write_file(
    location: str, chunks: Iterable[tuple], bit_width: int
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:07}-{uuid4().hex}.bin"
    fs, directory = _resolve_filesystem(location)
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{file_name}") as file:
        doc_ids, n_tokens = write_token_file(file, chunks, bit_width)
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [n_tokens],
        }
    )


def _read_file(
    location: str, file_name: str, start_offset: int
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(location)
    with fs.open_input_file(f"{directory}/{file_name}") as file:
        token_file = TokenFile(file)
        for start, end in pairwise(
            find_run_offsets(token_file.bounds[:-1] // _IDS_PER_BATCH)
        ):
            ids, offsets = token_file.documents(start, end)
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids[start:end],
                    "start": start_offset + token_file.bounds[start:end],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids.astype("<u4", copy=False), offsets),
                }
            )
