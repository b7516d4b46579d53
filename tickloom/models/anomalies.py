"""Score candles for signs of manipulation: pumps, wicks, volume spikes and market cap diverging from price.

Each signal is first normalized per coin, so volatile coins are not flagged every day. A single
robust mean and covariance is then estimated over all candles, and each candle is scored by its
Mahalanobis distance. A large price move on normal volume can therefore be flagged even if
neither signal is extreme on its own.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    dot_product,
    finite_or_null,
    log_change,
    positive_or_null,
)
from tickloom.models.fitting import mean_and_covariance, moment_sums, sum_over_blocks
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.metrics import coin_date_window
from tickloom.sources.scratch import materialize

SIGNALS = ("return", "range", "volume", "market_cap")

# Squared-distance thresholds: the 97.5% and 99.99% quantiles of the chi-squared distribution
# with four degrees of freedom.
_INLIER_THRESHOLD = 11.143
_ANOMALY_THRESHOLD = 23.513
# Fraction of a normal distribution's variance that remains after trimming at the inlier threshold.
_TRIMMED_VARIANCE_FACTOR = 0.9394
_TRIMMING_PASSES = 3

# Added to every spread so that tiny fluctuations in a pegged coin do not get unbounded scores.
_MIN_SPREAD = 0.005
# Weight of the market-wide spread as a prior, in days of coin history.
_PRIOR_DAYS = 5
# Signals scale linearly up to about this many spreads, and logarithmically beyond.
_MAX_INLIER_SPREADS = 3
# Keeps the covariance invertible when a signal is constant.
_MIN_VARIANCE = 0.05
_VOLUME_DAYS = 30


def _median_deviations(fact: DataFrame) -> DataFrame:
    """Center each signal on the coin's median, and add the coin's spread (median absolute deviation) and day count."""
    preceding_window = coin_date_window().rowsBetween(Window.unboundedPreceding, -1)
    log_volume = F.log(positive_or_null("volume_usd"))
    log_supply = log_change(positive_or_null("market_cap_usd"), "close_usd")
    # Intraday price movement cannot be measured from a single data point.
    has_multiple_points = F.col("n_hourly_points") > 1
    raw_signals = fact.select(
        *CANDLE_KEY,
        F.when(has_multiple_points, log_change("close_usd", "open_usd")).alias(
            "return"
        ),
        F.when(has_multiple_points, log_change("high_usd", "low_usd")).alias("range"),
        (
            log_volume
            - F.avg(log_volume).over(coin_date_window().rowsBetween(-_VOLUME_DAYS, -1))
        ).alias("volume"),
        (
            log_supply - F.last(log_supply, ignorenulls=True).over(preceding_window)
        ).alias("market_cap"),
    )
    coin_window = Window.partitionBy("coin_id")
    return (
        raw_signals.withColumns(
            {name: F.col(name) - F.median(name).over(coin_window) for name in SIGNALS}
        )
        .withColumns(
            {
                f"{name}_spread": F.median(F.abs(name)).over(coin_window) + _MIN_SPREAD
                for name in SIGNALS
            }
        )
        .withColumns(
            {f"{name}_days": F.count(name).over(coin_window) for name in SIGNALS}
        )
    )


def candle_signals(fact: DataFrame) -> DataFrame:
    """Compute ``<name>_signal`` for each of :data:`SIGNALS`, where 0 is the coin's median and null means unknown.

    Deviations are scaled by the coin's own spread, which is shrunk towards the market-wide spread
    for short histories. An inverse hyperbolic sine transform then compresses the heavy tails.
    """
    deviations = materialize(_median_deviations(fact))
    market_spreads = deviations.agg(
        *[F.exp(F.avg(F.log(f"{name}_spread"))).alias(name) for name in SIGNALS]
    ).first()

    def normalize_signal(name: str) -> Column:
        coin_weight = F.col(f"{name}_days") / (F.col(f"{name}_days") + _PRIOR_DAYS)
        spread = coin_weight * F.col(f"{name}_spread") + (1 - coin_weight) * F.lit(
            market_spreads[name]
        )
        return finite_or_null(
            F.asinh(F.col(name) / (_MAX_INLIER_SPREADS * spread))
        ).alias(f"{name}_signal")

    return deviations.select(*CANDLE_KEY, *map(normalize_signal, SIGNALS))


def anomalous_days(fact: DataFrame) -> DataFrame:
    """Return every candle with its signals, ``anomaly_score``, ``is_anomalous`` and ``main_signal`` (largest absolute z-score)."""
    features = F.array(*[F.coalesce(f"{name}_signal", F.lit(0.0)) for name in SIGNALS])
    candles = candle_signals(fact).withColumn("point", features)
    mean, covariance = _robust_mean_and_covariance(candles)

    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    squared_distance = sum(
        (dot_product("point", F.lit(axis)) - float(axis @ mean)) ** 2
        for axis in whitening
    )
    abs_z_scores = [
        F.struct(
            F.abs((F.col("point")[i] - signal_mean) / signal_std).alias("strength"),
            F.lit(name).alias("name"),
        )
        for i, (name, signal_mean, signal_std) in enumerate(
            zip(SIGNALS, mean, np.sqrt(np.diag(covariance)), strict=True)
        )
    ]
    return (
        candles.withColumn("anomaly_score", F.sqrt(squared_distance))
        .withColumn(
            "is_anomalous", F.col("anomaly_score") > float(np.sqrt(_ANOMALY_THRESHOLD))
        )
        .withColumn("main_signal", F.greatest(*abs_z_scores)["name"])
        .drop("point")
    )


def _robust_mean_and_covariance(candles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance iteratively from the previous estimate's inliers, so outliers cannot inflate them."""
    mean = np.zeros(len(SIGNALS))
    covariance = np.eye(len(SIGNALS))
    for _ in range(_TRIMMING_PASSES):
        summarize = partial(
            _trimmed_moments, mean=mean, precision=np.linalg.inv(covariance)
        )
        sums = sum_over_blocks(candles, "point", summarize)
        if not sums.any():
            break
        _, mean, covariance = mean_and_covariance(sums)
        covariance = covariance / _TRIMMED_VARIANCE_FACTOR + _MIN_VARIANCE * np.eye(
            len(SIGNALS)
        )
    return mean, covariance


def _trimmed_moments(
    points: np.ndarray, mean: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    centered = points - mean
    return moment_sums(
        points[((centered @ precision) * centered).sum(axis=1) <= _INLIER_THRESHOLD]
    )
