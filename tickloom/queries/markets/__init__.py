"""Research queries on the daily marts: per-coin risk, market-wide statistics and comovement."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import comovement, market, risk, sketches
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.correlations import CurrentPairs, Tiles
from tickloom.plans.layers import Layers
from tickloom.sources.scratch import materialize


def _price_layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, data_dir, gauges=False)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's drawdown episodes with their depth, trough and recovery."""
    return risk.drawdown_episodes(_price_layers(spark, data_dir).metrics())


def moving_average_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades signalled by 7- and 30-day moving average crossovers, with the return of each."""
    return risk.moving_average_trades(_price_layers(spark, data_dir).metrics())


def coin_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility, Sharpe ratio and maximum drawdown over each coin's full history."""
    return risk.coin_risk_summary(_price_layers(spark, data_dir).metrics())


def rolling_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily 95% historical value at risk and flag breaches."""
    return risk.rolling_value_at_risk(_price_layers(spark, data_dir).metrics())


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, EWMA volatility and the relative strength index."""
    return risk.smoothed_indicators(_price_layers(spark, data_dir).metrics())


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market index weighted by the previous day's market caps."""
    return market.market_index(Layers(spark, data_dir).metrics())


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's rolling beta against the market index."""
    metrics = materialize(
        Layers(spark, data_dir)
        .metrics()
        .select(*CANDLE_KEY, "daily_return", "market_cap_usd")
    )
    return market.rolling_beta(metrics, market.market_index(metrics))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by market cap for each day and compute their market shares."""
    return market.market_dominance(Layers(spark, data_dir).fact())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth statistics."""
    return market.market_breadth(_price_layers(spark, data_dir).metrics())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    layers = _price_layers(spark, data_dir)
    return market.top_movers(layers.metrics(), layers.dimension())


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day return by quintile of prior-week momentum, to test whether momentum persists."""
    return market.momentum_quintiles(_price_layers(spark, data_dir).metrics())


def correlation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market-wide correlation for each date."""
    return comovement.correlation_trend(
        Tiles.of(_price_layers(spark, data_dir).metrics())
    )


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's five most and least correlated peers, based on the latest correlations."""
    return comovement.top_correlated_peers(
        _price_layers(spark, data_dir).current_pairs()
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of coins linked by a current correlation of at least 0.7."""
    return comovement.correlation_clusters(
        _price_layers(spark, data_dir).current_pairs()
    )


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum spanning tree of the current correlation graph."""
    return comovement.correlation_spanning_tree(
        _price_layers(spark, data_dir).current_pairs()
    )


def pair_spread_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hedge ratio and mean reversion of each strongly correlated pair, to screen for pair trades."""
    metrics = materialize(
        _price_layers(spark, data_dir)
        .metrics()
        .select(*CANDLE_KEY, "close_usd", "daily_log_return")
    )
    return comovement.pair_spread_models(CurrentPairs.of(Tiles.of(metrics)), metrics)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs per month with locality-sensitive hashing. A few pairs may be missed."""
    return sketches.approx_correlated_pairs(_price_layers(spark, data_dir).metrics())
