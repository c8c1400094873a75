"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008).

The longest previous factor (LPF) of a position is the longest substring that starts both there and
at an earlier position. Of all earlier suffixes, the best match is one of the two nearest in suffix
order: the previous or the next entry with a smaller position.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes; each must be at least that long.

    Returns the sort order and each entry's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the LPF length of each suffix array entry, or 0 if it is below `min_length`.

    `positions` only needs to reflect the relative order of the entries in the text.
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each entry's LCP length with the nearest preceding entry that has a smaller position.

    Uses vectorized pointer jumping: an entry pointing at a larger position follows that entry's
    pointer, and stops once its LCP falls below `min_length`. The first entry has an LCP of 0.
    """
    match_lengths = lcp.copy()
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active):
        active = active[positions[pointers[active]] >= positions[active]]
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
