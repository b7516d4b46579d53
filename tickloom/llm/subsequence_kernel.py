"""A support vector machine over words, with a gap-weighted subsequence kernel and Nyström approximation.

Two words are similar if they share subsequences of three or four characters, with a decay factor applied for
each skipped character (Lodhi et al., 2002). This makes the kernel robust to characters inserted into a word.
Start and end markers count as characters, and every word is normalized to unit length in the feature space.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import arrays

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_GAPS = 2
DECAY = 0.6

_OFFSET_PATTERNS = [
    (0, *rest)
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_GAPS), length - 1)
]
_GAP_BITS, _KEY_BITS = 2, 48
_WORDS_PER_CHUNK = 2048
_NEWTON_STEPS = 40
_STEP_LENGTHS = 0.7 ** np.arange(-2, 16)
_TOLERANCE = 0.01


class SubsequenceVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format: ``word`` index, subsequence hash ``key`` and ``weight``."""

    word: np.ndarray
    key: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class WordClassifier:
    """A linear model with the weighted landmarks collapsed to one weight per subsequence, for single-pass scoring."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        keys = pa.array(self.keys)
        weights = np.append(self.weights, 0)
        margins = np.full(len(words), self.bias)
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = words[start : start + _WORDS_PER_CHUNK]
            vectors = vectorize_words(chunk)
            key_indices = pc.index_in(vectors.key, keys).fill_null(len(keys)).to_numpy()
            margins[start : start + len(chunk)] += np.bincount(
                vectors.word, vectors.weight * weights[key_indices], len(chunk)
            )
        return margins


def vectorize_words(words: pa.Array) -> SubsequenceVectors:
    """Return L2-normalized subsequence vectors for up to 8,192 words."""
    delimited = "".join(f"\x02{word}\x03" for word in words.to_pylist())
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_to_word = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    )
    position_hashes = [
        arrays.splitmix64(code_points + ((pos + 1) << 32))
        for pos in range(max(SUBSEQUENCE_LENGTHS))
    ]

    packed = []
    for pattern in _OFFSET_PATTERNS:
        count = max(len(code_points) - pattern[-1], 0)
        hashes = sum(
            position_hashes[pos][offset : offset + count]
            for pos, offset in enumerate(pattern)
        ) >> (64 - _KEY_BITS)
        entries = (
            char_to_word[:count] << _KEY_BITS | hashes.view(np.int64)
        ) << _GAP_BITS | pattern[-1] + 1 - len(pattern)
        packed.append(entries[char_to_word[:count] == char_to_word[pattern[-1] :]])
    packed = np.sort(np.concatenate(packed))

    runs = arrays.run_offsets(packed >> _GAP_BITS)
    weights = np.bincount(
        arrays.offsets_to_row_indices(runs),
        (DECAY ** np.arange(MAX_GAPS + 1))[packed & (1 << _GAP_BITS) - 1],
    )
    distinct = packed[runs[:-1]] >> _GAP_BITS
    word_indices = distinct >> _KEY_BITS
    return SubsequenceVectors(
        word_indices,
        distinct & (1 << _KEY_BITS) - 1,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )


def gram_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel value between each word and each landmark."""
    index = vectorize_words(landmarks)
    index = SubsequenceVectors(*(values[np.argsort(index.key)] for values in index))
    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for rows in arrays.slice_by_size(np.ones(len(words), int), 256):
        vectors = vectorize_words(words[rows])
        match_starts = np.searchsorted(index.key, vectors.key)
        match_counts = np.searchsorted(index.key, vectors.key, "right") - match_starts
        postings = arrays.ranges(match_starts, match_counts)
        flat_indices = (
            np.repeat(vectors.word, match_counts) * len(landmarks)
            + index.word[postings]
        )
        products = np.repeat(vectors.weight, match_counts) * index.weight[postings]
        matrix[rows] = np.bincount(flat_indices, products, matrix[rows].size).reshape(
            -1, len(landmarks)
        )
    return matrix


def fit_classifier(
    words: pa.Array, labels: np.ndarray, sample_weights: np.ndarray, landmarks: pa.Array
) -> WordClassifier:
    """Minimize the squared hinge loss, weighted by ``sample_weights``, in the landmarks' span. Labels are +1 or -1."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(landmarks, landmarks))
    is_stable = eigenvalues > 1e-3
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(words), _WORDS_PER_CHUNK):
        rows = slice(start, start + _WORDS_PER_CHUNK)
        features[rows, :-1] = gram_matrix(words[rows], landmarks) @ whitening
    solution = _solve_primal_newton(features, labels, sample_weights)

    vectors = vectorize_words(landmarks)
    keys, key_indices = np.unique(vectors.key, return_inverse=True)
    coefficients = whitening @ solution[:-1]
    return WordClassifier(
        keys,
        np.bincount(key_indices, vectors.weight * coefficients[vectors.word]),
        float(solution[-1]),
    )


def _solve_primal_newton(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM by Newton's method, stepping towards the ridge regression fit on margin-violating rows."""
    solution = np.zeros(features.shape[1])
    slack = np.ones(len(labels))
    for _ in range(_NEWTON_STEPS):
        is_active = slack > 0
        scale = np.sqrt(2 * sample_weights[is_active], dtype=np.float32)
        active_rows = features[is_active]
        active_rows *= scale[:, None]
        targets = (scale * labels[is_active]).astype(np.float32)
        step = (
            np.linalg.solve(
                np.eye(len(solution)) + active_rows.T @ active_rows,
                active_rows.T @ targets,
            )
            - solution
        )

        candidates = solution + np.outer(_STEP_LENGTHS, step)
        candidate_slacks = slack - np.outer(
            _STEP_LENGTHS, labels * (features @ step.astype(np.float32))
        )
        best_idx = np.argmin(
            (candidates**2).sum(axis=1) / 2
            + candidate_slacks.clip(min=0) ** 2 @ sample_weights
        )
        solution = candidates[best_idx]
        slack = candidate_slacks[best_idx]
        if np.linalg.norm(step) <= _TOLERANCE * np.linalg.norm(solution):
            break
    return solution
