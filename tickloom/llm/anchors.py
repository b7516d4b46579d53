"""Minimizers (Schleimer et al., 2003), used to shuffle all copies of a string to the same partition.

A window's *anchor* is its 24-byte substring with the smallest hash. It depends only on the window's content, so
equal windows have equal anchors. Adjacent windows usually share an anchor, and such a run forms a *fragment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm import arrays

ANCHOR_BYTES = 24
_POSITION_BITS = 17
_WINDOWS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays with the start offset, window count and anchor hash of each run of windows."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Fragments:
    """Return fragments that cover each ``window_size``-byte window within a text exactly once."""
    chunk_runs = _iter_window_runs(data, offsets, window_size)
    starts, window_counts, anchor_positions = np.concatenate(
        [np.zeros((3, 0), np.int64), *chunk_runs], axis=1
    )
    # Merge runs that were split at a chunk boundary back into one fragment.
    first_run_indices = arrays.run_offsets(anchor_positions)[:-1]
    anchor_hashes = hash_strings(
        data, anchor_positions[first_run_indices], ANCHOR_BYTES
    )
    return Fragments(
        starts[first_run_indices],
        np.add.reduceat(window_counts, first_run_indices),
        anchor_hashes,
    )


def hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset. ``length`` must be at least 8."""
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in (*range(0, length - 8, 8), length - 8):
        hashes = arrays.splitmix64(
            hashes + _HASH_MULTIPLIER ^ words[starts + byte_offset]
        )
    return hashes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _iter_window_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the start offsets, lengths and anchor positions of window runs, one cache-sized chunk at a time."""
    # Of the windows that start between two consecutive split points, either all cross a text boundary or none do.
    split_points = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        anchors = _anchor_positions(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1],
            window_size,
        )
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(anchors))
        is_within_text = (
            chunk_start + starts + window_size
            <= offsets[np.searchsorted(offsets, chunk_start + starts, "right")]
        )
        yield np.stack(
            [chunk_start + starts, window_counts, chunk_start + anchors[starts]]
        )[:, is_within_text]


def _anchor_positions(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor position (leftmost on ties), using a sliding minimum with doubling steps."""
    words = _sliding_uint64_view(data).copy()
    hashes = (
        (words[:-16] * _HASH_MULTIPLIER + words[8:-8]) * _HASH_MULTIPLIER + words[16:]
    ) * _HASH_MULTIPLIER
    min_keys = hashes.view(np.int64) & -(1 << _POSITION_BITS) | np.arange(len(hashes))
    span = 1
    num_candidates = window_size - ANCHOR_BYTES + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return min_keys & (1 << _POSITION_BITS) - 1
