"""Segment coins by return and risk, using k-means on their percentile scores."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import dot_product, rounded_sort_key
from tickloom.models.fitting import sum_over_blocks
from tickloom.operators.ranking import with_row_numbers
from tickloom.sources.scratch import materialize

SCORE_SOURCE_COLUMNS = {
    "return_score": "total_return",
    "volatility_score": "volatility_ann",
    "drawdown_score": "max_drawdown",
}

# K-means converges to a local optimum, so keep the best of many initializations. One pass over the data updates them all.
_NUM_INITIALIZATIONS = 48
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_PASSES = 1_000


def percentile_scores(summary: DataFrame) -> DataFrame:
    """Return, for each coin and measure, the fraction of coins with a strictly smaller value."""
    measures = [
        F.struct(F.lit(score).alias("score"), rounded_sort_key(column).alias("value"))
        for score, column in SCORE_SOURCE_COLUMNS.items()
    ]
    unpivoted = materialize(summary.select("coin_id", F.inline(F.array(*measures))))
    value_counts = with_row_numbers(
        unpivoted.groupBy("score", "value").count(), ["score"], ["value"], ["count"]
    )
    percentile = (F.col("running_count") - F.col("count")) / F.col("total_count")
    return (
        unpivoted.join(
            value_counts.withColumn("share", percentile), ["score", "value"], "left"
        )
        .groupBy("coin_id")
        .agg(
            *[
                F.max(
                    F.when(F.col("score") == score, F.col("share")).otherwise(0.0)
                ).alias(score)
                for score in SCORE_SOURCE_COLUMNS
            ]
        )
    )


def coin_segments(
    summary: DataFrame, n_segments: int = 4, min_days: int = 16, seed: int = 0
) -> DataFrame:
    """Score the coins in a risk summary and assign each a ``segment``, numbered by ascending mean return score."""
    scores = percentile_scores(summary.filter(F.col("n_days") >= min_days))
    coins = materialize(scores).withColumn("point", F.array(*SCORE_SOURCE_COLUMNS))
    points = materialize(
        coins.groupBy(*SCORE_SOURCE_COLUMNS).agg(
            F.array(F.count("*").cast("double"), *SCORE_SOURCE_COLUMNS).alias(
                "weighted"
            )
        )
    )
    if not (n_distinct_points := points.count()):
        return coins.drop("point").withColumn("segment", F.lit(1))
    centres = _fit_kmeans(
        points, min(n_segments, n_distinct_points), np.random.default_rng(seed)
    )
    return coins.withColumn(
        "segment", _nearest_centre(np.array(sorted(centres.tolist())))
    ).drop("point")


def _fit_kmeans(
    points: DataFrame, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm from several k-means++ initializations and return the centres with the lowest inertia.

    Every run uses all the points, each stored as ``[coin count, score, ...]``. A centre that is
    uninitialized or has an empty cluster is NaN and gets a newly sampled value.
    """
    starts = np.full(
        (_NUM_INITIALIZATIONS, n_clusters, len(SCORE_SOURCE_COLUMNS)), np.nan
    )
    converged_runs = []
    for _ in range(_MAX_PASSES):
        while (is_missing := np.isnan(starts[:, :, 0])).any():
            incomplete_runs = np.flatnonzero(is_missing.any(axis=1))
            starts[incomplete_runs, is_missing[incomplete_runs].argmax(axis=1)] = (
                _sample_centres(points, starts[incomplete_runs], rng)
            )
        sums = sum_over_blocks(
            points, "weighted", partial(_cluster_sums, starts=starts)
        ).reshape(*starts.shape[:2], -1)
        new_centres = sums[:, :, 2:] / np.where(
            sums[:, :, :1] > 0, sums[:, :, :1], np.nan
        )
        has_converged = (
            np.abs(new_centres - starts).max(axis=(1, 2)) <= _CONVERGENCE_TOLERANCE
        )
        converged_runs += zip(
            sums[has_converged, :, 1].sum(axis=1), starts[has_converged], strict=True
        )
        starts = new_centres[~has_converged]
        if not len(starts):
            return min(converged_runs, key=lambda run: round(run[0], 12))[1]
    raise RuntimeError(f"the segments did not settle in {_MAX_PASSES} passes")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _cluster_sums(block: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each run's per-cluster coin count and weighted sums of squared distances and coordinates."""
    sums = []
    for centres in starts:
        distances = _squared_distances(block[:, 1:], centres)
        membership_weights = (
            distances.argmin(axis=1) == np.arange(len(centres))[:, None]
        ) * block[:, 0]
        sums.append(
            membership_weights
            @ np.column_stack(
                [np.ones(len(block)), distances.min(axis=1), block[:, 1:]]
            )
        )
    return np.array(sums)


def _sample_centres(
    points: DataFrame, starts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one point per run, weighted by its coin count times its squared distance to the run's nearest centre.

    Uses priority keys for weighted sampling: each weight is divided by an exponential variate and the
    largest key is selected. The variates derive from the point's hash, so task retries are deterministic.
    """
    hash_multipliers = rng.integers(2**63, size=len(starts), dtype=np.uint64) * 2 + 1

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = batch["weighted"].flatten().to_numpy().reshape(len(batch), -1)
            uniform = (
                (
                    hash_multipliers[:, None] * batch["lot"].to_numpy().view(np.uint64)
                    >> 12
                )
                + 0.5
            ) / 2**52
            distances_by_run = (
                _squared_distances(block[:, 1:], centres) for centres in starts
            )
            min_distances = np.array(
                [
                    np.fmin.reduce(distances, axis=1, initial=len(SCORE_SOURCE_COLUMNS))
                    for distances in distances_by_run
                ]
            )
            priorities = block[:, 0] * min_distances / -np.log(uniform)
            sampled_points = block[priorities.argmax(axis=1), 1:].tolist()
            yield pa.record_batch(
                {
                    "start": np.arange(len(starts)),
                    "speed": priorities.max(axis=1),
                    "point": sampled_points,
                }
            )

    hashed_points = points.withColumn("lot", F.xxhash64("weighted"))
    candidates = hashed_points.mapInArrow(
        sample_candidates, "start long, speed double, point array<double>"
    )
    best_per_run = candidates.groupBy("start").agg(F.max(F.struct("speed", "point")))
    return np.array(
        [candidate.point for _, candidate in sorted(best_per_run.collect())]
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return the nearest centre's segment number. Distances omit the point's squared norm, which is the same for every centre."""
    candidates = [
        F.struct(
            (float(centre @ centre) - 2 * dot_product("point", F.lit(centre))).alias(
                "distance"
            ),
            F.lit(segment_no).alias("segment"),
        )
        for segment_no, centre in enumerate(centres, start=1)
    ]
    return F.array_min(F.array(*candidates))["segment"]
