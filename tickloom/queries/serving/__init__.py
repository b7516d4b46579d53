"""KPIs and chart series for the market dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import serving
from tickloom.operators.metrics import coin_metrics
from tickloom.plans.layers import Layers
from tickloom.queries.lakes import create_lake_from_raw
from tickloom.sources.exports import export_marts, read_mart
from tickloom.sources.scratch import create_scratch_dir

# The market's leading coin, used as the dashboard's default selection and as the default quote coin.
PREFERRED_COIN = "velquorin"


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recent the data is, and how many coins and candles it has."""
    return serving.coverage_summary(Layers(spark, data_dir).fact())


def tracked_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of selectable coins, with the default flagged."""
    return serving.tracked_coins(Layers(spark, data_dir).fact(), PREFERRED_COIN)


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close, return, volatility, drawdown and volume for each coin's latest complete day."""
    return serving.latest_kpis(Layers(spark, data_dir).metrics())


def metric_series(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Return moving averages, volatility and drawdown for one coin or all coins, ordered by date."""
    return serving.metric_series(Layers(spark, data_dir, gauges=False).metrics(), coin)


def candle_series(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Return the complete candles for one coin or all coins, ordered by date."""
    return serving.candle_series(Layers(spark, data_dir, gauges=False).fact(), coin)


def dashboard_coin_view(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Export candles and metrics for all coins, then read back the chart series for ``coin`` or the default coin."""
    export_dir = create_scratch_dir(spark, "exports")
    export_marts(spark, {"candle_fact": Layers(spark, data_dir).fact()}, export_dir)
    fact = read_mart(spark, export_dir, "candle_fact")
    export_marts(spark, {"coin_metrics": coin_metrics(fact)}, export_dir)
    selected_coin = serving.default_coin(fact, PREFERRED_COIN) if coin is None else coin
    return serving.coin_view(
        fact, read_mart(spark, export_dir, "coin_metrics"), selected_coin
    )


def latest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pair correlations for the latest date that has any."""
    return Layers(spark, data_dir, gauges=False).current_correlations()


def mirror_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correlations in both directions, so a pair can be looked up by either coin."""
    return serving.mirror_pairs(latest_correlations(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correlations as the cells of a symmetric heat map with an empty diagonal."""
    return Layers(spark, data_dir, gauges=False).current_pairs().matrix()


def downsample_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin's price history for a chart 200 columns wide."""
    return serving.downsample_chart(Layers(spark, data_dir, gauges=False).prices())
