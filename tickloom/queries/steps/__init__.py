"""Individual transformation steps from raw rows to marts, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, correlations, dimension, metrics, staging
from tickloom.operators.candles import CANDLE_KEY
from tickloom.plans.layers import Layers


def type_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw price rows with the event time and load time cast to timestamps."""
    return staging.cast_price_columns(Layers(spark, data_dir).raw_prices())


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the typed rows to those with a finite, positive price."""
    return staging.filter_valid_prices(type_prices(spark, data_dir))


def dedupe_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid rows, keeping the latest load per coin and timestamp."""
    return staging.dedupe_latest_load(valid_prices(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged snapshot for each coin."""
    return dimension.latest_snapshot(Layers(spark, data_dir).snapshots())


def daily_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged price points per coin and day."""
    return candles.daily_point_counts(Layers(spark, data_dir).prices())


def daily_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and close prices per coin and day."""
    return candles.daily_open_close(Layers(spark, data_dir, gauges=False).prices())


def daily_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high and low prices per coin and day."""
    return candles.daily_high_low(Layers(spark, data_dir, gauges=False).prices())


def daily_closing_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known volume and market cap per coin and day."""
    return candles.daily_closing_gauges(Layers(spark, data_dir).prices())


def flag_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily candles with at least 20 price points as complete."""
    return candles.flag_complete_days(Layers(spark, data_dir).candles())


def intraday_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the open-to-close return to the daily candles."""
    return candles.intraday_return(Layers(spark, data_dir).candles())


def intraday_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the high-low range, as a fraction of the open, to the daily candles."""
    return candles.intraday_range(Layers(spark, data_dir).candles())


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete-day candles used to compute the metrics."""
    return Layers(spark, data_dir).complete_days()


def _daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Layers(spark, data_dir, gauges=False)
        .complete_days()
        .select(*CANDLE_KEY, "close_usd")
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete day's close and its simple return since the previous complete day."""
    return metrics.daily_return(_daily_closes(spark, data_dir))


def daily_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete day's close and its log return since the previous complete day."""
    return metrics.daily_log_return(_daily_closes(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over the last 7 and 30 closes."""
    return metrics.moving_averages(_daily_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized standard deviations of the last 7 and 30 log returns."""
    return metrics.rolling_volatility(daily_log_return(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each close's drawdown from the running peak."""
    return metrics.drawdown(_daily_closes(spark, data_dir))


def defined_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null log returns used to compute the correlations."""
    return metrics.non_null_returns(daily_log_return(spark, data_dir))


def pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both log returns for each coin pair and shared date."""
    return correlations.pair_returns(defined_returns(spark, data_dir))


def _packed_pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.pair_returns(defined_returns(spark, data_dir), packed=True)


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling correlation to the paired returns, with no minimum observation count."""
    return correlations.unpack_pairs(
        correlations.rolling_correlation(_packed_pair_returns(spark, data_dir))
    )


def rolling_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling window's observation count to the paired returns."""
    return correlations.unpack_pairs(
        correlations.rolling_observations(_packed_pair_returns(spark, data_dir))
    )


def min_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paired returns whose correlation is based on at least 15 observations."""
    with_counts = correlations.rolling_observations(
        _packed_pair_returns(spark, data_dir)
    )
    return correlations.min_observations(
        correlations.unpack_pairs(correlations.rolling_correlation(with_counts))
    )
