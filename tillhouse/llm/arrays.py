"""NumPy building blocks for the work inside tasks.

Many rows are held as one flat array and its ``bounds``: row i is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """The bounds of rows of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start, start + 1, ...`` of the given sizes, strung together."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch, and sort them."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and each value's place among them, by hashing instead of sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the finaliser of SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position and from the end, as little-endian numbers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
