"""Distributed sums over feature vectors, and a Newton's method optimizer built on them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (value, gradient, Hessian)
QuadraticApproximation = tuple[float, np.ndarray, np.ndarray]

# Multiples of the Newton step evaluated in a single pass. The full step comes first so that it is preferred on ties.
_STEP_LENGTHS = np.array([1.0, 4.0, 2.0, 0.5, 0.25, 0.0625])
_MAX_PASSES = 200


def sum_over_blocks(
    df: DataFrame, vector_col: str, summarize: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``summarize(block)`` over all blocks of an array column, where a block is a batch of rows as a matrix.

    Returns a flat array, which is empty if there are no rows. Spark aggregates the partial sums
    element-wise, so the collected result does not grow with the data or the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                batch_sum = np.ravel(
                    summarize(
                        batch[vector_col]
                        .flatten()
                        .to_numpy()
                        .reshape(batch.num_rows, -1)
                    )
                )
                total = batch_sum if total is None else total + batch_sum
        if total is not None:
            yield pa.record_batch(
                {"position": np.arange(len(total)), "value": total.astype(float)}
            )

    partial_sums = df.select(vector_col).mapInArrow(
        sum_partition, "position long, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(
                partial_sums.groupBy("position").agg(F.sum("value")).collect()
            )
        ]
    )


def moment_sums(block: np.ndarray) -> np.ndarray:
    """Compute the sufficient statistics for :func:`mean_and_covariance`."""
    with_ones = np.column_stack([np.ones(len(block)), block])
    return with_ones.T @ with_ones


def mean_and_covariance(sums: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, mean and population covariance from aggregated :func:`moment_sums`."""
    sums = sums.reshape(2 * [int(np.sqrt(len(sums)))])
    mean = sums[0, 1:] / sums[0, 0]
    return int(sums[0, 0]), mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)


def minimize(
    df: DataFrame,
    vector_col: str,
    loss: Callable[[np.ndarray, np.ndarray], QuadraticApproximation],
    penalty: np.ndarray,
    start: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the ``x`` that minimizes the sum of a convex ``loss(block, x)`` over all rows plus ``sum(penalty * x ** 2) / 2``.

    Each Newton step is one pass over ``df``, which should be cached or materialized. Each pass evaluates
    several step lengths at once, so the line search needs no extra passes. Convergence is quadratic,
    which makes the result accurate to about the square of ``tolerance``.
    """
    n_params = len(start)

    def evaluate_candidates(candidates: np.ndarray) -> list[QuadraticApproximation]:
        def summarize(block: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [np.ravel(term) for x in candidates for term in loss(block, x)]
            )

        sums = sum_over_blocks(df, vector_col, summarize).reshape(len(candidates), -1)
        return [
            (
                flat[0] + penalty @ x**2 / 2,
                flat[1 : 1 + n_params] + penalty * x,
                flat[1 + n_params :].reshape(n_params, n_params) + np.diag(penalty),
            )
            for flat, x in zip(sums, candidates, strict=True)
        ]

    x, value, candidates = start, np.inf, start[None, :]
    for _ in range(_MAX_PASSES):
        approximations = evaluate_candidates(candidates)
        values = np.array([approximation[0] for approximation in approximations])
        rounding_tolerance = 1e-13 * abs(values.min())
        if values.min() > value + rounding_tolerance:
            candidates = x + (candidates - x) * _STEP_LENGTHS.min()
            continue
        best_index = np.flatnonzero(values <= values.min() + rounding_tolerance)[0]
        x, (value, gradient, hessian) = (
            candidates[best_index],
            approximations[best_index],
        )
        step = np.linalg.solve(hessian, gradient)
        if np.linalg.norm(step) <= tolerance:
            return x - step
        candidates = x - np.outer(_STEP_LENGTHS, step)
    raise RuntimeError(f"the fit did not converge in {_MAX_PASSES} passes")
