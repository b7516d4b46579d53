"""A zero-mean GARCH(1,1) model per coin, with the long-run variance fixed at the mean squared return."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import DAYS_PER_YEAR
from tickloom.operators.metrics import non_null_returns
from tickloom.operators.series import SeriesBatch, map_series, pack_series
from tickloom.schemas import DOUBLE, LONG, STRING, build_schema

# The grid search represents alpha and beta as integer thousandths.
_MAX_PERSISTENCE = 998
_COARSE_STEP = 20
_FINE_STEP = 2

_GARCH_FIT_SCHEMA = build_schema(
    coin_id=STRING,
    n_returns=LONG,
    long_run_vol_ann=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_vol_ann=DOUBLE,
)


def garch_volatility(metrics: DataFrame, min_returns: int = 15) -> DataFrame:
    """Fit each coin with at least ``min_returns`` returns, not all zero, and forecast its next-day volatility.

    The likelihood of a short history can have several local maxima, so the fit runs a coarse grid
    search over the whole feasible region and then a finer one around the best point.
    """
    has_nonzero_return = F.exists("daily_log_return", lambda value: value != 0)
    series = pack_series(non_null_returns(metrics), "daily_log_return").filter(
        (F.size("price_date") >= min_returns) & has_nonzero_return
    )
    return map_series(series, _fit_coins, _GARCH_FIT_SCHEMA)


def _fit_coins(batch: SeriesBatch) -> dict:
    fits = [
        _fit_garch(returns)
        for returns in np.split(batch.values("daily_log_return"), batch.starts()[1:])
    ]
    long_run_variance, alpha, beta, log_likelihood, next_variance = np.array(fits).T
    return {
        "coin_id": batch.coins["coin_id"],
        "n_returns": batch.lengths(),
        "long_run_vol_ann": np.sqrt(DAYS_PER_YEAR * long_run_variance),
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": log_likelihood,
        "next_vol_ann": np.sqrt(DAYS_PER_YEAR * next_variance),
    }


def _fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    squared_returns = returns**2
    best_params = np.array([500, 500])
    for radius, step in ((500, _COARSE_STEP), (_COARSE_STEP, _FINE_STEP)):
        grid = _grid_around(best_params, radius, step)
        log_likelihoods, next_variances = _evaluate_likelihood(
            squared_returns, *grid / 1000
        )
        best_idx = np.argmax(log_likelihoods)
        best_params = grid[:, best_idx]
    return (
        squared_returns.mean(),
        *best_params / 1000,
        log_likelihoods[best_idx],
        next_variances[best_idx],
    )


def _grid_around(centre: np.ndarray, radius: int, step: int) -> np.ndarray:
    offsets = np.arange(-radius, radius + 1, step)
    grid = (
        np.array(np.meshgrid(offsets, offsets, indexing="ij")).reshape(2, -1)
        + centre[:, None]
    )
    return grid[:, (grid.min(axis=0) >= 0) & (grid.sum(axis=0) <= _MAX_PERSISTENCE)]


def _evaluate_likelihood(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gaussian log-likelihood and one-step-ahead variance for each ``(alpha, beta)`` pair."""
    omega = squared_returns.mean() * (1 - alpha - beta)
    variance = np.full(len(alpha), squared_returns.mean())
    deviance = np.full(len(alpha), len(squared_returns) * np.log(2 * np.pi))
    for squared_return in squared_returns:
        deviance += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    return -deviance / 2, variance
