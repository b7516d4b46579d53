"""Word shingle sets, 8-bit MinHash signatures (Li and König, 2010), and pairwise comparisons of both."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm import arrays

SIGNATURE_LENGTH = 120
_PERMUTATIONS = (
    arrays.splitmix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 1 << 16
_CELLS_PER_CHUNK = 1 << 22


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text shorter than ``words_per_shingle`` yields one shingle, and a text with no words yields none.
    """
    words, word_indices, offsets = arrays.split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )
    # Zero-pad each text so that shingles do not cross into the next one.
    padding = words_per_shingle - 1
    padded = np.insert(hashes[word_indices], np.repeat(offsets[1:], padding), 0)
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(words_per_shingle):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[shift : shift + len(shingles)]
    shingles = arrays.splitmix64(shingles)

    sets = []
    for row, (start, n_words) in enumerate(
        zip(offsets[:-1].tolist(), np.diff(offsets).tolist(), strict=True)
    ):
        row_shingles = np.sort(
            shingles[start + row * padding :][: max(n_words - padding, min(n_words, 1))]
        )
        sets.append(row_shingles[arrays.run_offsets(row_shingles)[:-1]])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one signature per set, holding the low 8 bits of its minimum hash under each permutation."""
    sizes = np.array([len(shingles) for shingles in sets])
    result = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint8)
    nonempty_rows = np.flatnonzero(sizes)
    for chunk in arrays.slice_by_size(sizes[nonempty_rows], _SHINGLES_PER_CHUNK):
        rows = nonempty_rows[chunk]
        values = np.concatenate([sets[row] for row in rows]).astype(np.uint32)
        starts = arrays.lengths_to_offsets(sizes[rows])[:-1]
        result[rows] = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in _PERMUTATIONS]
        )
    return result


def hamming_radius(threshold: float, miss_probability: float) -> int:
    """Return the smallest Hamming radius that misses a pair exactly at ``threshold`` with at most ``miss_probability``."""
    cumulative_probability = 0.0
    for radius in range(SIGNATURE_LENGTH):
        n_matching = SIGNATURE_LENGTH - radius
        cumulative_probability += (
            math.comb(SIGNATURE_LENGTH, radius)
            * (1 - threshold) ** radius
            * threshold**n_matching
        )
        if 1 - cumulative_probability <= miss_probability:
            return radius
    return SIGNATURE_LENGTH


def within_radius(radius: int, left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Return a boolean matrix of the left/right signature pairs whose Hamming distance is at most ``radius``."""
    left_matrix, right_matrix = (
        np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1).T.copy()
        for side in (left, right)
    )
    chunk_size = max(_CELLS_PER_CHUNK // right_matrix.size, 1)
    chunks = (
        left_matrix[:, start : start + chunk_size, None] != right_matrix[:, None, :]
        for start in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [
            mismatches.view(np.uint8).sum(axis=0, dtype=np.uint8) <= radius
            for mismatches in chunks
        ]
    )


def similar_sets(
    threshold: Fraction, left: list[bytes], right: list[bytes]
) -> np.ndarray:
    """Return a boolean matrix of the left/right set pairs whose exact Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by multiplying incidence matrices of the shingles found in more than one set.
    """
    sets = left if left is right else left + right
    sizes = np.array([len(payload) // 8 for payload in sets])
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    order = np.argsort(shingles)
    frequencies = np.diff(arrays.run_offsets(shingles[order]))
    set_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(sizes))[
        order
    ][np.repeat(frequencies > 1, frequencies)]
    column_offsets = arrays.lengths_to_offsets(frequencies[frequencies > 1])

    intersection = np.zeros((len(left), len(right)), np.int64)
    chunk_size = _CELLS_PER_CHUNK // len(sets)
    for start in range(0, len(column_offsets) - 1, chunk_size):
        chunk_offsets = column_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            set_indices[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.offsets_to_row_indices(chunk_offsets),
        ] = 1
        intersection += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int64
        )
    union = sizes[: len(left), None] + sizes[-len(right) :] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
