"""Staging layers and marts, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, dimension
from tickloom.plans.layers import Layers
from tickloom.queries.lakes import create_empty_lake


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices, deduplicated to the latest valid load per coin and timestamp."""
    return Layers(spark, data_dir).prices()


def stage_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metadata snapshots with columns cast to their staging types."""
    return Layers(spark, data_dir).snapshots()


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC prices, closing volume and closing market cap per coin and UTC day."""
    return Layers(spark, data_dir).candles()


def candle_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily candles with intraday return, intraday range and a complete-day flag."""
    return Layers(spark, data_dir).fact()


def coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, moving averages, volatility and drawdown per coin and complete day."""
    return Layers(spark, data_dir).metrics()


def coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation of each pair's log returns over its last 30 shared days."""
    return Layers(spark, data_dir, gauges=False, by_day=True).correlations()


def coin_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metadata for each coin."""
    return Layers(spark, data_dir).dimension()


def coin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each coin's symbol, name and total supply to a table and read it back."""
    table = create_empty_lake(spark).coin_history
    table.rebuild(dimension.coin_history(Layers(spark, data_dir).snapshots()))
    return table.read()


def candles_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each candle to the metadata as of its date and add its distance from the all-time high."""
    layers = Layers(spark, data_dir, gauges=False)
    return dimension.candles_with_snapshots(layers.fact(), layers.snapshots())


def snapshot_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day change in each coin's rank and circulating supply."""
    return dimension.snapshot_changes(Layers(spark, data_dir).snapshots(), days=7)


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, weekly and monthly candles."""
    return candles.period_candles(Layers(spark, data_dir).prices())


def point_in_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle as of one day after its close, to avoid look-ahead bias."""
    return candles.point_in_time_candles(Layers(spark, data_dir).loads())
