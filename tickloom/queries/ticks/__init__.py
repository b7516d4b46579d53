"""Intraday analytics and sketch-based approximate aggregates over price points."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import lead_lag, sketches, ticks, trailing
from tickloom.plans.layers import Layers
from tickloom.queries.serving import PREFERRED_COIN


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's prices to an hourly grid, forward-filling for less than a day."""
    return ticks.hourly_grid(Layers(spark, data_dir).loads())


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which does not depend on sampling density."""
    return ticks.time_weighted_prices(Layers(spark, data_dir, gauges=False).prices())


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return-based and range-based volatility for each complete day."""
    return ticks.realized_volatility(Layers(spark, data_dir, gauges=False).prices())


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trailing 24-hour high, low and change to each price point."""
    return trailing.rolling_24h_stats(Layers(spark, data_dir, gauges=False).prices())


def cross_rates(
    spark: SparkSession, data_dir: str, quote_coin: str = PREFERRED_COIN
) -> DataFrame:
    """Express the prices of all other coins in units of ``quote_coin``."""
    return ticks.cross_rates(Layers(spark, data_dir, gauges=False).prices(), quote_coin)


def lead_lag_profile(
    spark: SparkSession, data_dir: str, benchmark: str = PREFERRED_COIN
) -> DataFrame:
    """Cross-correlate each coin's hourly returns with the benchmark's, at leads and lags of up to a day."""
    return lead_lag.lead_lag_profile(
        Layers(spark, data_dir, gauges=False).loads(), benchmark
    )


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of point-to-point price moves, with a rank error of at most 0.1%."""
    return sketches.approx_move_quantiles(
        Layers(spark, data_dir, gauges=False).prices()
    )


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coins and price points in the raw rows of each trailing 30-day window."""
    return sketches.approx_active_coins(Layers(spark, data_dir).raw_prices())


def approx_heavy_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: coins that account for about 2% or more of a month's raw rows."""
    return sketches.approx_heavy_coins(Layers(spark, data_dir).raw_prices())
