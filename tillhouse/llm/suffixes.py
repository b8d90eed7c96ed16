"""Suffix arrays, longest common prefix (LCP) arrays and merging of sorted suffixes in NumPy."""

import numpy as np

from tillhouse.llm.arrays import sliding_uint64

# Kasai's algorithm runs on chunks of this many positions, vectorized across all chunks.
_COMPARE_CHUNK_SIZE = 32


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and its inverse, the rank of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same prefix so far form a
    group, identified by its rank. Each pass breaks ties using the group of the suffix ``depth``
    bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    position_bits = len(data).bit_length()
    keys, depth = _pack_prefix_keys(data, 64 - position_bits)
    # Group 0 is reserved for the empty suffix at the end.
    group_by_position = np.zeros(size + 1, np.int32)
    positions = np.arange(size)
    sort_ranks = np.arange(1, size + 1, dtype=np.int32)
    while len(positions):
        keys, positions = _sort_by_key(keys, positions, position_bits)
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ids = np.maximum.accumulate(sort_ranks * is_group_start[:-1])
        group_by_position[positions] = group_ids
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        sort_ranks = sort_ranks[tied]
        keys = (
            group_ids[tied].astype(np.int64) << position_bits
            | group_by_position[depth:][positions]
        ).view(np.uint64)
        depth *= 2

    rank = group_by_position[:-1] - 1
    suffix_array = np.empty(size, np.int32)
    suffix_array[rank] = np.arange(size, dtype=np.int32)
    return suffix_array, rank


def _pack_prefix_keys(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit in a key, encoding only byte values in use."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    base, depth = max(2, int(codes[-1]) + 1), 1
    while base ** (depth + 1) <= 2**key_bits:
        depth += 1
    symbols = np.concatenate([codes.take(data), np.zeros(depth, np.uint16)])
    keys = np.zeros(len(data), np.uint64)
    for offset in range(depth):
        keys *= base
        keys += symbols[offset : offset + len(data)]
    return keys, depth


def _sort_by_key(keys: np.ndarray, positions: np.ndarray, position_bits: int) -> tuple:
    """Sort both arrays by ``keys``, which may be overwritten.

    Each key and position are packed into one integer when they fit, as that sorts much faster.
    """
    if int(keys.max()).bit_length() + position_bits > 64:
        order = np.argsort(keys)
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions.view(np.uint64)
    keys.sort()
    positions = (keys & (2**position_bits - 1)).view(np.int64)
    keys >>= position_bits
    return keys, positions


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in sorted order, capped at ``limit``.

    The result is indexed by text position. Uses the algorithm of Kasai et al. (2001): the LCP drops
    by at most one byte from one position to the next, so each comparison resumes from there.
    """
    size, blocks = len(data), sliding_uint64(data)
    predecessors = np.append(np.int32(size), suffix_array)[rank]
    lcp_array = np.empty(size, np.int32)
    lcp = np.zeros(size // _COMPARE_CHUNK_SIZE + 1, np.int64)
    for step in range(min(_COMPARE_CHUNK_SIZE, size)):
        positions = np.arange(step, size, _COMPARE_CHUNK_SIZE)
        prev_positions = predecessors[step::_COMPARE_CHUNK_SIZE].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lcp = np.maximum(lcp[: len(positions)] - 1, 0)
        n_matching = _count_matching_low_bytes(
            blocks[positions + lcp], blocks[prev_positions + lcp]
        )
        lcp += n_matching
        active = np.flatnonzero((n_matching == 8) & (lcp < max_lcp))
        while len(active):
            active_lcp = lcp[active]
            n_matching = _count_matching_low_bytes(
                blocks[positions[active] + active_lcp],
                blocks[prev_positions[active] + active_lcp],
            )
            lcp[active] = active_lcp = active_lcp + n_matching
            active = active[(n_matching == 8) & (active_lcp < max_lcp[active])]
        lcp_array[step::_COMPARE_CHUNK_SIZE] = lcp = np.minimum(lcp, max_lcp)
    return lcp_array


def _count_matching_low_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count consecutive matching bytes, starting from the least significant."""
    diff_bits = left ^ right
    return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3


def merge_runs(strings: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort byte strings, given as sorted runs with consecutive ids from 0.

    Runs are merged pairwise by binary-searching the left run for each row of the right run.
    Prefixing each row with its pair id lets a single search handle all pairs.
    """
    n_rows, width = strings.shape
    prefixed_rows = np.zeros(n_rows, [("pair", ">u4"), ("string", f"V{width}")])
    prefixed_rows["string"] = np.ascontiguousarray(strings).view(f"V{width}").ravel()
    keys = prefixed_rows.view(f"S{width + 4}")
    order = np.arange(n_rows)
    while n_rows and run_ids[-1]:
        in_right_run = run_ids % 2 == 1
        run_ids = run_ids // 2
        prefixed_rows["pair"][order] = run_ids
        left_indices = order[~in_right_run]
        right_indices = order[in_right_run]
        order = np.insert(
            left_indices,
            np.searchsorted(keys[left_indices], keys[right_indices]),
            right_indices,
        )
    return order
