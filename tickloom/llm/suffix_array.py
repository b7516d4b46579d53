"""Find maximal repeats using the LCP intervals of an enhanced suffix array (Abouelhoda et al., 2004)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm import arrays

# This byte never occurs in UTF-8, so a padded suffix sorts after all longer suffixes that it is a prefix of.
_PADDING = 0xFF
# Sentinel for occurrences preceded by different bytes. Also marks the start of a string, which never matches.
_LEFT_DIVERSE = -1


class Repeats(NamedTuple):
    """Repeat n has ``length[n]`` bytes, and occurs at ``offsets[n]:offsets[n + 1]`` of ``string`` and ``start``."""

    length: np.ndarray
    offsets: np.ndarray
    string: np.ndarray
    start: np.ndarray


def maximal_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    groups: np.ndarray,
    copy_counts: np.ndarray,
    min_length: int,
) -> Repeats:
    """Return all occurrences of repeats of at least ``min_length`` bytes that cannot be extended left or right.

    Strings must be short, deduplicated and contiguous by group. ``copy_counts`` gives the number of
    copies of each string. Strings are only compared within their group.
    """
    lengths = np.diff(offsets)
    group_offsets = arrays.run_offsets(groups)
    group_ids = arrays.offsets_to_row_indices(group_offsets)
    suffix_counts = lengths - min_length + 1
    string_ids = np.repeat(np.arange(len(lengths)), suffix_counts)
    starts = arrays.ranges(0, suffix_counts)
    suffix_array, lcp = _build_suffix_and_lcp_arrays(
        data, offsets, group_ids, string_ids, starts
    )
    string_ids = string_ids[suffix_array]
    starts = starts[suffix_array]
    lcp[lcp < min_length] = 0
    left_bytes = np.where(
        starts > 0,
        data[offsets[string_ids] + starts - 1].astype(np.int16),
        _LEFT_DIVERSE,
    )

    # Skip runs whose suffixes are all preceded by the same byte, since they cannot contain a maximal repeat.
    run_offsets = np.flatnonzero(lcp == 0)
    min_left, max_left = (
        ufunc.reduceat(left_bytes, run_offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    is_candidate = (np.diff(run_offsets) > 1) & (
        (min_left != max_left) | (min_left == _LEFT_DIVERSE)
    )
    rows = np.flatnonzero(np.repeat(is_candidate, np.diff(run_offsets)))
    intervals = list(
        _left_diverse_intervals(
            rows.tolist(), lcp[rows + 1].tolist(), left_bytes[rows].tolist()
        )
    )

    # Duplicates of a whole string also form an interval, unless it is a substring of a longer string.
    is_leaf = (
        (starts == 0)
        & (copy_counts[string_ids] > 1)
        & (lengths[string_ids] > np.maximum(lcp[:-1], lcp[1:]))
    )
    leaves = np.flatnonzero(is_leaf)
    leaf_intervals = np.column_stack([lengths[string_ids[leaves]], leaves, leaves])
    length, first, last = np.vstack(
        [np.array(intervals, np.int64).reshape(-1, 3), leaf_intervals]
    ).T
    occurrences = arrays.ranges(first, last - first + 1)
    return Repeats(
        length,
        arrays.lengths_to_offsets(last - first + 1),
        string_ids[occurrences],
        starts[occurrences],
    )


def _build_suffix_and_lcp_arrays(
    data: np.ndarray,
    offsets: np.ndarray,
    group_ids: np.ndarray,
    string_ids: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array, which has a 0 at both ends."""
    lengths = np.diff(offsets)
    width = int(lengths.max()) + 1
    padded = np.full((len(lengths), 2 * width), _PADDING, np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data

    suffixes = np.empty((len(string_ids), 4 + width), np.uint8)
    suffixes[:, :4] = group_ids.astype(">u4")[string_ids, None].view(np.uint8)
    suffixes[:, 4:] = sliding_window_view(padded, width, axis=1)[string_ids, starts]
    suffix_array = np.argsort(suffixes.view(f"S{4 + width}").ravel(), kind="stable")
    suffixes = suffixes[suffix_array]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    suffix_lengths = (lengths[string_ids] - starts)[suffix_array]
    lcp = np.minimum(
        mismatches.argmax(axis=1) - 4,
        np.minimum(suffix_lengths[1:], suffix_lengths[:-1]),
    )
    return suffix_array, np.concatenate(([0], lcp, [0]))


def _left_diverse_intervals(
    rows: list[int], next_lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (length, first row, last row) for each left-diverse node."""
    stack: list[list[int]] = []
    for row, depth, left_byte in zip(rows, next_lcp, left_bytes, strict=True):
        first = row
        while stack and stack[-1][0] > depth:
            length, first, prev_left_byte = stack.pop()
            left_byte = left_byte if left_byte == prev_left_byte else _LEFT_DIVERSE
            if left_byte == _LEFT_DIVERSE:
                yield length, first, row
        if stack and stack[-1][0] == depth:
            if stack[-1][2] != left_byte:
                stack[-1][2] = _LEFT_DIVERSE
        elif depth:
            stack.append([depth, first, left_byte])
