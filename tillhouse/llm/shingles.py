"""Vectorized construction of hashed word shingle sets for a batch of texts."""

from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    splitmix64_hash,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_shingle_sets(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with set bounds.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words; a text with no words produces none.
    """
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = _find_word_spans(lowercased, bounds)
    n_words = np.diff(np.searchsorted(starts, bounds))

    # Zero-pad each text so a short shingle is complete and does not extend into the next text.
    padded_bounds = sizes_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(padded_bounds[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_bounds[:-1], n_words)] = _hash_words(
        lowercased, starts, ends
    )
    rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return _deduplicate_hashes(
        splitmix64_hash(rolling_hashes[concat_ranges(padded_bounds[:-1], n_shingles)]),
        sizes_to_offsets(n_shingles),
    )


def _find_word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte blocks. Most words fit in a single block."""
    blocks = sliding_uint64(data)
    sizes = ends - starts

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content_hashes = splitmix64_hash(
            blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64_hash(content_hashes + remaining_bytes.view(np.uint64))

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, sizes[word_indices] - block_offsets
        ),
    )
    return hashes


def _deduplicate_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, bounds)
