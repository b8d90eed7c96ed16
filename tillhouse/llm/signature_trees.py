"""Exact Jaccard similarity join of two blocks of sets by dual traversal of their signature trees.

Each leaf stores a set's size and token bitmap. Each internal node stores the bitwise OR of its
children's bitmaps and their size range. These give an upper bound on the overlap between sets in
two subtrees, so node pairs that cannot reach the threshold are pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import factorize

_FANOUT = 4

# Node pairs are compared in batches of about this many 64-bit words.
_WORDS_PER_BATCH = 1 << 18


class _TreeLevel(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def find_similar_pairs(
    tokens: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    left_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of sets whose Jaccard similarity is at least ``threshold``.

    Every set must list at least one token. Tokens unique to a set may be omitted if counted in
    ``sizes``. If ``left_mask`` is given, only pair sets where it is true with sets where it is false.
    """
    bitmaps = _build_bitmaps(tokens, np.diff(bounds))
    # Sort so sets of similar size and content become siblings, which keeps node bounds tight.
    left = right = np.lexsort((tokens[bounds[:-1]], sizes))
    if left_mask is not None:
        left = left[left_mask[left]]
        right = right[~left_mask[right]]
    height = 0
    while _FANOUT**height < max(len(left), len(right)):
        height += 1
    left_tree = _build_tree(bitmaps[left], sizes[left], height)
    right_tree = (
        left_tree
        if left_mask is None
        else _build_tree(bitmaps[right], sizes[right], height)
    )
    matches = np.hstack(
        [np.zeros((2, 0), int), *_traverse(left_tree, right_tree, threshold)]
    )
    return left[matches[0]], right[matches[1]]


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build set bitmaps with a dedicated bit per shared token, so leaf overlaps are exact."""
    _, token_codes = factorize(tokens)
    is_shared = np.bincount(token_codes) > 1
    shared_mask = is_shared[token_codes]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    bit_indices = (np.cumsum(is_shared) - 1)[token_codes[shared_mask]]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = set_indices * bitmaps.shape[1] + bit_indices // 64
    np.add.at(bitmaps.ravel(), word_indices, 1 << (bit_indices % 64).astype(np.uint64))
    return bitmaps


def _build_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, height: int
) -> list[_TreeLevel]:
    levels = [_TreeLevel(bitmaps, sizes, sizes)]
    for _ in range(height):
        child_level = levels[-1]
        group_starts = np.arange(0, len(child_level.bitmaps), _FANOUT)
        levels.append(
            _TreeLevel(
                np.bitwise_or.reduceat(child_level.bitmaps, group_starts),
                np.minimum.reduceat(child_level.smallest, group_starts),
                np.maximum.reduceat(child_level.largest, group_starts),
            )
        )
    return levels


def _traverse(
    left: list[_TreeLevel], right: list[_TreeLevel], threshold: Fraction
) -> Iterator[np.ndarray]:
    """Traverse both trees depth-first and yield matching leaf pairs as arrays of shape (2, n)."""
    batch_size = max(1, _WORDS_PER_BATCH // left[0].bitmaps.shape[1])
    child_offsets = np.indices((_FANOUT, _FANOUT)).reshape(2, 1, -1)
    stack = [(len(left) - 1, np.zeros((2, 1), int))]
    while stack:
        level, pairs = stack.pop()
        is_valid = (pairs[0] < len(left[level].bitmaps)) & (
            pairs[1] < len(right[level].bitmaps)
        )
        if left is right:
            is_valid &= pairs[0] <= pairs[1] if level else pairs[0] < pairs[1]
        pairs = pairs[:, is_valid]
        pairs = pairs[:, _may_reach(left[level], right[level], *pairs, threshold)]
        if level == 0:
            yield pairs
            continue
        children = (_FANOUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
        for start in range(0, children.shape[1], batch_size):
            stack.append((level - 1, children[:, start : start + batch_size]))


def _may_reach(
    left: _TreeLevel,
    right: _TreeLevel,
    a: np.ndarray,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    common_bits = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(common_bits, np.minimum(left.largest[a], right.largest[b]))
    min_union = (
        np.maximum(left.smallest[a], max_overlap)
        + np.maximum(right.smallest[b], max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator
