"""Anchors: position-independent fingerprints shared by identical windows of text.

A window's anchor is the minimum hash over its substrings of a fixed, shorter length (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor, so a text can
be represented by a small number of *runs* of windows.
"""

from typing import NamedTuple

import numpy as np

from sparkmarts.llm.batches import concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BLOCK = 1 << 15
# Longer runs occur only in repetitive text and are split to bound the row size.
_MAX_RUN_LENGTH = 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each window belongs to exactly one run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor repeats within the run. Always true if the run has duplicate windows.
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Find anchor runs for all `window`-byte substrings of texts from `batches.flatten_bytes`."""
    num_windows = len(data) - window + 1
    if num_windows <= 0:
        return AnchorRuns(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    powers = np.cumprod(np.full(_WINDOWS_PER_BLOCK + window, _HASH_BASE, np.uint64))
    inverses = (
        np.cumprod(np.full(len(powers), pow(_HASH_BASE, -1, 1 << 64), np.uint64))
        * powers[1]
    )
    starts, anchors, repeat_positions = [], [], []
    for block_start in range(0, num_windows, _WINDOWS_PER_BLOCK):
        # Overlap by one window to detect runs that continue from the previous block.
        first = max(block_start - 1, 0)
        end = min(block_start + _WINDOWS_PER_BLOCK, num_windows)
        block_bytes = data[first : end + window - 1]
        prefix_sums = np.zeros(len(block_bytes) + 1, np.uint64)
        np.cumsum(block_bytes * powers[: len(block_bytes)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= inverses[: len(hashes)]
        min_hashes = _sliding_minimum(hashes, window - anchor_bytes + 1)

        same_anchor = min_hashes[1:] == min_hashes[:-1]
        is_run_start = np.concatenate([[block_start == 0], ~same_anchor])
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [block_start, end]))] - first
        ] = True
        starts.append(first + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[is_run_start].view(np.int64))
        # The anchor repeats if it slides out of the window but the next window has the same one.
        repeat_positions.append(
            first
            + np.flatnonzero(
                same_anchor & (hashes[: len(same_anchor)] == min_hashes[:-1])
            )
        )

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    has_repeat = np.zeros(len(start), bool)
    has_repeat[
        np.searchsorted(start, np.concatenate(repeat_positions), "right") - 1
    ] = True
    text_idx = np.searchsorted(offsets, start, "right") - 1
    # Exclude windows that cross a text boundary.
    end = np.minimum(
        np.append(start[1:], num_windows), offsets[text_idx + 1] - window + 1
    )

    num_chunks = np.maximum(-((start - end) // _MAX_RUN_LENGTH), 0)
    run_idx = np.repeat(np.arange(len(start)), num_chunks)
    start = start[run_idx] + _MAX_RUN_LENGTH * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    run_lengths = np.minimum(end[run_idx] - start, _MAX_RUN_LENGTH)
    return AnchorRuns(
        text_idx[run_idx],
        start - offsets[text_idx[run_idx]],
        run_lengths,
        anchor[run_idx],
        has_repeat[run_idx],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
