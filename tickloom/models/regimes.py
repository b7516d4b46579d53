"""Calm and turbulent regimes: a two-state hidden Markov model of each coin's log returns.

Returns are Gaussian with zero mean and the variance of the current regime. The variances and
self-transition probabilities are estimated by expectation maximization (EM). Weak priors, expressed
as pseudo-observations, prevent a short history from overfitting a regime to a single move.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.numeric import DAYS_PER_YEAR
from tickloom.operators.series import SeriesBatch, map_series, pack_series
from tickloom.schemas import DATE, DOUBLE, STRING, build_schema

# A fixed iteration count keeps a coin's result independent of the other coins in its batch.
EM_ITERATIONS = 30

_PRIOR_STAY_PROBABILITY = 0.9
_PRIOR_TRANSITIONS = 10.0
_PRIOR_RETURNS = 1.0
# Initial calm and turbulent variances, as multiples of the coin's overall variance.
_INITIAL_VARIANCES = np.array([[0.5], [2.0]])
# A second regime adds three parameters, so AIC requires a log-likelihood gain greater than three.
_EXTRA_PARAMETERS = 3

_REGIMES_SCHEMA = build_schema(
    coin_id=STRING,
    price_date=DATE,
    daily_log_return=DOUBLE,
    regime=STRING,
    turbulent_probability=DOUBLE,
    calm_vol_ann=DOUBLE,
    turbulent_vol_ann=DOUBLE,
)


def coin_regimes(metrics: DataFrame) -> DataFrame:
    """Label every complete day ``calm`` or ``turbulent``, conditioned on the coin's full history.

    A coin with no evidence of a second regime is labelled calm throughout and has no ``turbulent_vol_ann``.
    """
    return map_series(
        pack_series(metrics, "daily_log_return"), _label_days, _REGIMES_SCHEMA
    )


@dataclass(frozen=True)
class _Posterior:
    """Per-day output of the forward-backward pass. In two-row arrays, row 0 is calm and row 1 is turbulent."""

    chances: np.ndarray
    stays: np.ndarray
    log_likelihood: np.ndarray


def _label_days(batch: SeriesBatch) -> dict:
    returns = batch.values("daily_log_return")
    coin_idx = batch.owners()
    time_steps = batch.later_days()

    def sum_by_coin(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, batch.starts(), axis=-1)

    # A coin's first day has no return, so it is treated as unobserved and its regime is inferred from later days.
    observed = np.isfinite(returns).astype(float)
    squared_returns = np.where(observed, returns, 0.0) ** 2
    coin_variance = sum_by_coin(squared_returns) / np.maximum(sum_by_coin(observed), 1)
    squared_returns = (
        squared_returns / np.where(coin_variance > 0, coin_variance, 1.0)[coin_idx]
    )
    has_next_day = np.append(coin_idx[1:] == coin_idx[:-1], False)

    variances = np.repeat(_INITIAL_VARIANCES, len(coin_variance), axis=1)
    p_stay = np.full_like(variances, _PRIOR_STAY_PROBABILITY)
    posterior = _forward_backward(
        squared_returns,
        observed,
        variances[:, coin_idx],
        p_stay[:, coin_idx],
        time_steps,
    )
    for _ in range(EM_ITERATIONS):
        weights = posterior.chances * observed
        sum_of_squares = (
            sum_by_coin(weights * squared_returns) + _PRIOR_RETURNS * _INITIAL_VARIANCES
        )
        variances = np.sort(
            sum_of_squares / (sum_by_coin(weights) + _PRIOR_RETURNS), axis=0
        )
        n_transitions = sum_by_coin(posterior.chances * has_next_day)
        p_stay = (
            sum_by_coin(posterior.stays) + _PRIOR_TRANSITIONS * _PRIOR_STAY_PROBABILITY
        ) / (n_transitions + _PRIOR_TRANSITIONS)
        posterior = _forward_backward(
            squared_returns,
            observed,
            variances[:, coin_idx],
            p_stay[:, coin_idx],
            time_steps,
        )

    log_likelihood_gain = sum_by_coin(
        posterior.log_likelihood - _log_density(squared_returns, observed, 1.0)
    )
    has_two_regimes = (log_likelihood_gain > _EXTRA_PARAMETERS) & (coin_variance > 0)
    p_turbulent = posterior.chances[1] * has_two_regimes[coin_idx]
    volatilities = np.sqrt(
        DAYS_PER_YEAR
        * coin_variance
        * np.where(has_two_regimes, variances, [[1.0], [np.nan]])
    )
    return {
        **batch.day_keys(),
        "daily_log_return": returns,
        "regime": np.where(p_turbulent > 0.5, "turbulent", "calm"),
        "turbulent_probability": p_turbulent,
        "calm_vol_ann": volatilities[0, coin_idx],
        "turbulent_vol_ann": volatilities[1, coin_idx],
    }


def _log_density(
    squared_returns: np.ndarray, observed: np.ndarray, variance: np.ndarray | float
) -> np.ndarray:
    return -observed * (np.log(variance) + squared_returns / variance) / 2


def _forward_backward(
    squared_returns: np.ndarray,
    observed: np.ndarray,
    variances: np.ndarray,
    p_stay: np.ndarray,
    time_steps: list[np.ndarray],
) -> _Posterior:
    """Run forward filtering and backward smoothing. With two regimes, only P(turbulent) needs to be tracked."""
    log_density = _log_density(squared_returns, observed, variances)
    likelihood_ratio = np.exp(np.clip(log_density[1] - log_density[0], -500, 500))
    p_enter_turbulent = 1 - p_stay[0]
    persistence = p_stay.sum(axis=0) - 1

    def bayes_update(prior: np.ndarray, ratio: np.ndarray) -> np.ndarray:
        return prior * ratio / (prior * ratio + (1 - prior))

    predicted = p_enter_turbulent / (1 - persistence)
    filtered = bayes_update(predicted, likelihood_ratio)
    for t in time_steps:
        predicted[t] = prior = p_enter_turbulent[t] + persistence[t] * filtered[t - 1]
        filtered[t] = bayes_update(prior, likelihood_ratio[t])

    # Probability that the previous day was turbulent, conditioned on the current day being calm or turbulent.
    prev_filtered = np.roll(filtered, 1)
    given_calm = prev_filtered * (1 - p_stay[1]) / (1 - predicted)
    given_turbulent = prev_filtered * p_stay[1] / predicted
    smoothed = filtered.copy()
    has_prev_day = np.zeros(len(filtered))
    for t in reversed(time_steps):
        smoothed[t - 1] = (
            given_calm[t] + (given_turbulent[t] - given_calm[t]) * smoothed[t]
        )
        has_prev_day[t] = 1
    smoothed = np.clip(smoothed, 0, 1)
    return _Posterior(
        chances=np.array([1 - smoothed, smoothed]),
        stays=has_prev_day
        * np.array([(1 - smoothed) * (1 - given_calm), smoothed * given_turbulent]),
        log_likelihood=np.logaddexp(
            np.log1p(-predicted) + log_density[0], np.log(predicted) + log_density[1]
        ),
    )
