"""Next-day forecasts from one model pooled across all coins, evaluated on a final holdout week."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.numeric import dot_product, is_finite
from tickloom.models.fitting import QuadraticApproximation, minimize
from tickloom.operators.metrics import (
    SHORT_AND_LONG_WINDOW_DAYS,
    trailing_window,
    next_day_value,
)
from tickloom.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, build_schema
from tickloom.session import create_small_dataframe
from tickloom.sources.scratch import materialize

HOLDOUT_DAYS = 7

# Features are collinear if the smallest covariance eigenvalue is at most this fraction of their total mean square.
_COLLINEARITY_TOLERANCE = 1e-13

_FORECAST_SCHEMA = build_schema(
    coin_id=STRING,
    target_date=DATE,
    actual_vol_ann=DOUBLE,
    forecast_vol_ann=DOUBLE,
    n_train=LONG,
)
_PROBABILITY_SCHEMA = build_schema(
    coin_id=STRING,
    target_date=DATE,
    is_large_move=BOOLEAN,
    probability=DOUBLE,
    n_train=LONG,
)


@dataclass(frozen=True)
class TrainTestSplit:
    training: DataFrame
    held_out: DataFrame

    def scored(self, prediction: Column, n_train: int, schema: StructType) -> DataFrame:
        """Return the holdout examples with their outcome and prediction, using the column names in ``schema``."""
        n_train_col = F.lit(n_train).cast("long")
        return self.held_out.select(
            "coin_id", "target_date", "outcome", prediction, n_train_col
        ).toDF(*schema.names)


def split_examples(
    daily_df: DataFrame, features: list[Column], outcome: Column, holdout_days: int
) -> TrainTestSplit:
    """Materialize the rows with finite ``features`` and a non-null ``outcome``, and split them by ``target_date``."""
    candidates = daily_df.select(
        "coin_id",
        F.date_add("price_date", 1).alias("target_date"),
        F.array(*features).alias("features"),
        outcome.alias("outcome"),
    )
    is_valid = F.col("outcome").isNotNull() & F.forall("features", is_finite)
    examples = materialize(candidates.filter(is_valid))
    train_end_date = examples.agg(
        F.date_sub(F.max("target_date"), holdout_days)
    ).first()[0]
    is_held_out = F.col("target_date") > train_end_date
    return TrainTestSplit(examples.filter(~is_held_out), examples.filter(is_held_out))


def volatility_forecast(
    realized_vol: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast next-day realized volatility with a log-HAR model on daily, weekly and monthly terms (Corsi, 2009).

    Zero-volatility days are excluded because their log is undefined. Returns an empty DataFrame if the
    least-squares solution is not unique.
    """
    daily_df = realized_vol.withColumn("log_vol", F.log("realized_vol_ann")).filter(
        is_finite("log_vol")
    )
    features = [
        F.col("log_vol"),
        *[
            F.avg("log_vol").over(trailing_window(n_days))
            for n_days in SHORT_AND_LONG_WINDOW_DAYS
        ],
    ]
    split = split_examples(
        daily_df, features, next_day_value("realized_vol_ann"), holdout_days
    )

    variables = [
        *[F.col("features")[i] for i in range(len(features))],
        F.log("outcome"),
    ]
    n_train, means, covariances = split.training.agg(
        F.count("*"),
        F.array(*[F.avg(variable) for variable in variables]),
        F.array(
            *[
                F.array(*[F.covar_pop(feature, other) for other in variables])
                for feature in variables[:-1]
            ]
        ),
    ).first()
    means = np.array(means)
    covariances = np.array(covariances)
    if n_train <= len(features) or _is_collinear(means[:-1], covariances[:, :-1]):
        return create_small_dataframe(realized_vol.sparkSession, [], _FORECAST_SCHEMA)

    coefficients = np.linalg.solve(covariances[:, :-1], covariances[:, -1])
    forecast = F.exp(
        float(means[-1] - coefficients @ means[:-1])
        + dot_product("features", F.lit(coefficients))
    )
    return split.scored(forecast, n_train, _FORECAST_SCHEMA)


def _is_collinear(means: np.ndarray, covariance: np.ndarray) -> bool:
    return np.linalg.eigvalsh(covariance)[0] <= _COLLINEARITY_TOLERANCE * (
        np.trace(covariance) + means @ means
    )


def large_move_classifier(
    metrics: DataFrame,
    move_threshold: float = 0.05,
    l2_penalty: float = 0.005,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict the probability that a coin's absolute next-day return exceeds ``move_threshold``.

    Fits a logistic regression on the current day's metrics, minimizing the mean log loss plus
    ``l2_penalty`` times the sum of squared coefficients (excluding the intercept). Returns an empty
    DataFrame unless the training set contains both classes.
    """
    features = [
        F.lit(1.0),
        F.abs("daily_log_return"),
        F.col("volatility_7d_ann"),
        F.col("volatility_30d_ann"),
        F.col("drawdown_from_peak"),
    ]
    split = split_examples(
        metrics,
        features,
        F.abs(next_day_value("daily_return")) > move_threshold,
        holdout_days,
    )
    n_train, n_positive = split.training.agg(
        F.count("*"), F.count_if("outcome")
    ).first()
    if n_positive in (0, n_train):
        return create_small_dataframe(metrics.sparkSession, [], _PROBABILITY_SCHEMA)

    is_slope = np.arange(len(features)) > 0
    weights = minimize(
        split.training.select(
            F.array_append("features", F.col("outcome").cast("double")).alias("example")
        ),
        "example",
        _log_loss,
        penalty=2 * l2_penalty * n_train * is_slope,
        start=np.where(is_slope, 0.0, np.log(n_positive / (n_train - n_positive))),
    )
    probability = 1 / (1 + F.exp(-dot_product("features", F.lit(weights))))
    return split.scored(probability, n_train, _PROBABILITY_SCHEMA)


def _log_loss(examples: np.ndarray, weights: np.ndarray) -> QuadraticApproximation:
    features = examples[:, :-1]
    labels = examples[:, -1]
    logits = features @ weights
    log_normalizer = np.logaddexp(0, logits)
    probabilities = np.exp(logits - log_normalizer)
    hessian = (features.T * probabilities * (1 - probabilities)) @ features
    return (
        np.sum(log_normalizer - labels * logits),
        (probabilities - labels) @ features,
        hessian,
    )
