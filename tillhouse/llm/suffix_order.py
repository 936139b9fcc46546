"""Task-local routines for anchors, suffix and LCP arrays, and longest previous factors."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import uint64_windows

# 2^64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_CHUNK_SIZE = 1 << 15


def find_anchors(data: np.ndarray, search_width: int, gram: int) -> np.ndarray:
    """Return the anchor (minimizer position) for each position in ``data``.

    The anchor is the start of the ``gram``-byte substring with the lowest hash among the next
    ``search_width`` positions. Ties go to the leftmost, so identical text always has its anchor at
    the same relative offset.
    """
    grams = uint64_windows(data, search_width - 1)
    anchors = np.empty(len(data), np.int32)
    positions = np.arange(_CHUNK_SIZE + search_width, dtype=np.uint64)
    for start in range(0, len(data), _CHUNK_SIZE):
        keys = (
            grams[start : start + _CHUNK_SIZE + search_width - 1] << (64 - 8 * gram)
        ) * _GOLDEN_RATIO_MULTIPLIER
        keys = keys & ~_POSITION_MASK | positions[: len(keys)]
        covered = 1
        while covered < search_width:
            step = min(covered, search_width - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        anchors[start : start + _CHUNK_SIZE] = (keys & _POSITION_MASK) + start
    return anchors


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sorted indices and the length of each suffix's longest common prefix (LCP) with its
    predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also occurs earlier, in suffix order.

    The longest earlier match is the nearest suffix with a smaller position, in either direction
    (Crochemore and Ilie, "Computing Longest Previous Factor in linear time", 2008).
    """
    prev_lcp = _lcp_with_previous_smaller(positions, lcp)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))
    return np.maximum(prev_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along each path.
    """
    nearest = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero((lcp > 0) & (np.roll(positions, 1) > positions))
    while len(active):
        skipped = nearest[active]
        lcp[active] = min_lcp = np.minimum(lcp[active], lcp[skipped])
        nearest[active] = targets = nearest[skipped]
        active = active[(min_lcp > 0) & (positions[targets] > positions[active])]
    return lcp
