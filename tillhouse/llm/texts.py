"""Convert text between Spark and NumPy in batches of bounded byte size."""

import ctypes
import re
import string
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, translate

from tillhouse.llm.arrays import sizes_to_offsets

# An operator's intermediate arrays are a few dozen times the size of its input text.
SLICE_BYTES = 2 << 20

# Spark's default buffer sizes suit rows of a few dozen bytes, not whole documents or shards.
SMALL_BATCH_SETTINGS = {
    # Spark keeps several off-heap copies of each batch it sends to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES,
    # Each vectored read thread keeps an off-heap buffer the size of a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    # A row group is read and written whole, and by default its size is first checked at row 100.
    "parquet.block.size": 8 * SLICE_BYTES,
    "parquet.page.size.row.check.min": 1,
}

_WORD_END = re.compile(r"\S\S(?=[ \n])")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    bounds = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into a byte array and row bounds. Nulls become empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its row bounds."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in values]


def iter_text_chunks(texts: list[str]) -> Iterator[list[str]]:
    """Yield the batch unchanged or, if it is a single long text, in chunks split at word ends."""
    start = 0
    while len(texts) == 1 and (
        match := _WORD_END.search(texts[0], start + SLICE_BYTES)
    ):
        yield [texts[0][start : match.end()]]
        start = match.end()
    yield [texts[0][start:], *texts[1:]]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def release_memory() -> None:
    """Return freed memory to the OS, since a reused Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that builds a transform once per task and applies it to each row slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for row_slice in iter_row_slices(texts):
                yield transform(texts[row_slice])
        release_memory()

    return arrow_udf(apply, result_type)
