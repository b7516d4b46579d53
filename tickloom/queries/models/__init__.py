"""Statistical and machine learning models fitted on the marts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, forecasts, garch, portfolio, regimes, segments
from tickloom.operators.risk import coin_risk_summary
from tickloom.operators.ticks import realized_volatility
from tickloom.plans.layers import Layers


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir, gauges=False).metrics()


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual realized volatility for the latest week, from a regression on all earlier days."""
    return forecasts.volatility_forecast(
        realized_volatility(Layers(spark, data_dir, gauges=False).prices())
    )


def large_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a move above 5% and the actual outcome for each day of the latest week."""
    return forecasts.large_move_classifier(_load_metrics(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model for each coin and forecast next-day volatility."""
    return garch.garch_volatility(_load_metrics(spark, data_dir))


def coin_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each complete day as calm or turbulent using a per-coin hidden Markov model."""
    return regimes.coin_regimes(_load_metrics(spark, data_dir))


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four segments by return, volatility and drawdown."""
    return segments.coin_segments(coin_risk_summary(_load_metrics(spark, data_dir)))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loadings on the top three factors of the last 30 days' returns."""
    return portfolio.return_factors(_load_metrics(spark, data_dir))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only portfolio weights that give every coin an equal risk contribution."""
    return portfolio.risk_parity_weights(_load_metrics(spark, data_dir))


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each candle from its return, range, volume and market cap."""
    return anomalies.anomalous_days(Layers(spark, data_dir).fact())
