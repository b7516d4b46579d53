"""Per-coin risk metrics, technical indicators and backtests, computed from the metrics mart."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    DAYS_PER_YEAR,
    annualize_volatility,
    array_sum,
    relative_change,
)
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.metrics import coin_date_window, expanding_window
from tickloom.operators.series import SeriesBatch, map_series, pack_series
from tickloom.schemas import DATE, DOUBLE, STRING, build_schema

# Relative tolerance for comparing moving averages, so that floating-point error cannot trigger a crossover.
CROSSOVER_TOLERANCE = 1e-9

_INDICATORS_SCHEMA = build_schema(
    coin_id=STRING,
    price_date=DATE,
    ema_12=DOUBLE,
    ema_26=DOUBLE,
    ewma_volatility_ann=DOUBLE,
    rsi_14=DOUBLE,
)


def _find_streaks(metrics: DataFrame, condition: Column) -> DataFrame:
    """Return rows matching ``condition``, with their previous and next rows and a ``streak`` ID per consecutive run."""
    dated_close = F.struct("price_date", "close_usd")
    return metrics.withColumns(
        {
            "before": F.lag(dated_close).over(coin_date_window()),
            "after": F.lead(dated_close).over(coin_date_window()),
            "streak": F.count_if(~condition).over(expanding_window()),
        }
    ).filter(condition)


def drawdown_episodes(metrics: DataFrame) -> DataFrame:
    """Return one row per drawdown, with its depth and its peak, trough and recovery dates (null if unrecovered)."""
    return (
        _find_streaks(metrics, F.col("drawdown_from_peak") < 0)
        .groupBy("coin_id", "streak")
        .agg(
            F.min("before.price_date").alias("peak_date"),
            F.min(F.struct("close_usd", "price_date"))["price_date"].alias(
                "trough_date"
            ),
            F.max_by("after.price_date", "price_date").alias("recovery_date"),
            F.min("drawdown_from_peak").alias("depth"),
            F.count("*").alias("n_days"),
        )
        .drop("streak")
    )


def moving_average_trades(metrics: DataFrame) -> DataFrame:
    """Backtest holding a coin while its 7-day moving average is above its 30-day one, ignoring fees."""
    is_bullish = F.col("ma_7d") - F.col("ma_30d") > CROSSOVER_TOLERANCE * F.col(
        "ma_30d"
    )
    trades = (
        _find_streaks(metrics, is_bullish)
        .groupBy("coin_id", "streak")
        .agg(
            F.min("price_date").alias("entry_date"),
            F.min_by("close_usd", "price_date").alias("entry_usd"),
            F.max(F.coalesce("after.price_date", "price_date")).alias("exit_date"),
            F.max_by(F.coalesce("after.close_usd", "close_usd"), "price_date").alias(
                "exit_usd"
            ),
            F.bool_or(F.col("after").isNull()).alias("is_open"),
            F.count("*").alias("n_days"),
        )
    )
    trade_return = relative_change("exit_usd", "entry_usd").alias("trade_return")
    return trades.select(
        "coin_id",
        "entry_date",
        "entry_usd",
        "exit_date",
        "exit_usd",
        "is_open",
        trade_return,
        "n_days",
    )


def coin_risk_summary(metrics: DataFrame) -> DataFrame:
    """Summarize each coin's full history: total return, volatility, Sharpe ratio and maximum drawdown."""
    first_close = F.min_by("close_usd", "price_date")
    last_close = F.max_by("close_usd", "price_date")
    volatility = annualize_volatility(F.stddev_samp("daily_log_return"))
    # Log returns sum to log(last / first). Using that form gives exactly 0 when the first and last closes are equal.
    mean_return = F.try_divide(
        F.log(last_close / first_close), F.count("daily_log_return")
    )
    return metrics.groupBy("coin_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count("*").alias("n_days"),
        relative_change(last_close, first_close).alias("total_return"),
        volatility.alias("volatility_ann"),
        F.try_divide(DAYS_PER_YEAR * mean_return, volatility).alias("sharpe_ann"),
        F.min("drawdown_from_peak").alias("max_drawdown"),
        F.max("daily_return").alias("best_return"),
        F.min("daily_return").alias("worst_return"),
    )


def rolling_value_at_risk(
    metrics: DataFrame, window_size: int = DAYS_PER_YEAR, min_obs: int = 15
) -> DataFrame:
    """Compute 95% historical value at risk and expected shortfall from each day's prior returns, and flag breaches."""
    prior_returns = F.collect_list("daily_return").over(
        coin_date_window().rowsBetween(-window_size, -1)
    )
    tail_returns = F.slice(
        F.sort_array("earlier"), 1, F.ceil(F.col("n_obs") / 20).cast("int")
    )
    return (
        metrics.filter(F.col("daily_return").isNotNull())
        .withColumn("earlier", prior_returns)
        .withColumn("n_obs", F.array_size("earlier").cast("long"))
        .filter(F.col("n_obs") >= min_obs)
        .withColumn("worst", tail_returns)
        .select(
            *CANDLE_KEY,
            "daily_return",
            "n_obs",
            F.array_max("worst").alias("var_95"),
            (array_sum("worst") / F.array_size("worst")).alias("shortfall_95"),
        )
        .withColumn("is_breach", F.col("daily_return") < F.col("var_95"))
    )


def smoothed_indicators(metrics: DataFrame) -> DataFrame:
    """Compute exponential moving averages, EWMA volatility and RSI over each coin's full history."""
    return map_series(
        pack_series(metrics, "close_usd", "daily_log_return"),
        _compute_indicators,
        _INDICATORS_SCHEMA,
    )


def _compute_indicators(batch: SeriesBatch) -> dict:
    indices_by_step = batch.later_days()

    def ewma(values: np.ndarray, alpha: float) -> np.ndarray:
        result = values.copy()
        for idx in indices_by_step:
            previous = result[idx - 1]
            result[idx] = np.where(
                np.isnan(previous),
                values[idx],
                previous + alpha * (values[idx] - previous),
            )
        return result

    close = batch.values("close_usd")
    change = np.diff(close, prepend=np.nan)
    change[batch.starts()] = np.nan
    avg_gain = ewma(np.maximum(change, 0), 1 / 14)
    avg_loss = ewma(np.maximum(-change, 0), 1 / 14)
    return {
        **batch.day_keys(),
        "ema_12": ewma(close, 2 / 13),
        "ema_26": ewma(close, 2 / 27),
        "ewma_volatility_ann": np.sqrt(
            DAYS_PER_YEAR * ewma(batch.values("daily_log_return") ** 2, 0.06)
        ),
        "rsi_14": 100
        * avg_gain
        / np.where(avg_gain + avg_loss > 0, avg_gain + avg_loss, np.nan),
    }
