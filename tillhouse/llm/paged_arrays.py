"""Lookup arrays that tasks memory-map from local disk, so they need not fit in memory."""

import mmap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from tempfile import TemporaryFile
from urllib.parse import quote

import numpy as np
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.texts import SMALL_BATCH_SETTINGS
from tillhouse.sources.filesystem import Folder


class _SortedEntries:
    """Sorted Parquet entries that a task lazily streams into two memory-mapped temporary files."""

    def __init__(self, folder: str, file_names: Sequence[str]):
        self._folder, self._names = folder, file_names

    def __reduce__(self):
        return _SortedEntries, (self._folder, self._names)

    @cached_property
    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        file_system, root = FileSystem.from_uri(quote(self._folder, safe=":/@"))
        with TemporaryFile() as keys_file, TemporaryFile() as values_file:
            for file_name in self._names:
                with file_system.open_input_file(f"{root}/{file_name}") as file:
                    for batch in pq.ParquetFile(file).iter_batches(
                        columns=["key", "value"]
                    ):
                        keys_file.write(batch["key"].to_numpy())
                        values_file.write(batch["value"].to_numpy())
            return _mmap_array(keys_file, np.int64), _mmap_array(
                values_file, np.float32
            )


@dataclass(frozen=True)
class PagedArray:
    """Lookup from 64-bit keys to values, backed by a contiguous slice of sorted entries."""

    entries: _SortedEntries
    rows: slice
    default: float

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        sorted_keys, values = (column[self.rows] for column in self.entries.columns)
        keys = keys.view(np.int64)
        indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        return np.where(
            sorted_keys[indices] == keys, values[indices], np.float32(self.default)
        )


def write_arrays(
    entries: DataFrame, group_cols: Sequence[str], output_dir: str
) -> dict[tuple, PagedArray]:
    """Write one lookup array per group from the ``key``, ``value`` and ``fallback`` columns.

    ``output_dir`` must not exist yet, and tasks must be able to read it through PyArrow.
    """
    spark = entries.sparkSession
    sorted_df = entries.withColumn("value", col("value").cast("float")).orderBy(
        *group_cols, "key"
    )
    sorted_df.write.option(
        "parquet.block.size", SMALL_BATCH_SETTINGS["parquet.block.size"]
    ).parquet(output_dir)
    chunks = (
        spark.read.schema(sorted_df.schema)
        .parquet(output_dir)
        .groupBy(*group_cols, "fallback", col("_metadata.file_name").alias("file"))
        .agg(count("*").alias("n"), F.min("key").alias("first"))
        .orderBy(*group_cols, "first")
        .collect()
    )
    file_names = list(dict.fromkeys(chunk.file for chunk in chunks))
    sorted_entries = _SortedEntries(Folder(spark, output_dir).location, file_names)
    arrays = {}
    for chunk, offset in zip(
        chunks, sizes_to_offsets([chunk.n for chunk in chunks]).tolist()
    ):
        group_key = chunk[: len(group_cols)]
        group_start = arrays[group_key].rows.start if group_key in arrays else offset
        arrays[group_key] = PagedArray(
            sorted_entries, slice(group_start, offset + chunk.n), chunk.fallback
        )
    return arrays


def _mmap_array(file, dtype: type) -> np.ndarray:
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype)
