"""Data quality checks for every layer, and audits of the feed and its loads."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audits, checks, ticks
from tickloom.operators.candles import candle_fact
from tickloom.operators.correlations import coin_correlations
from tickloom.operators.metrics import coin_metrics
from tickloom.plans.layers import Layers
from tickloom.sources.scratch import materialize

RAW_KEY_COLUMNS = ("coin_id", "ts_ms", "_loaded_at")
RAW_VALUE_COLUMNS = ("price_usd", "market_cap_usd", "volume_24h_usd")
MAX_INTRADAY_RANGE = 0.5


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one violation for each null price, market cap or volume in the raw prices."""
    return checks.check_not_null(
        Layers(spark, data_dir).raw_prices(), *RAW_VALUE_COLUMNS
    ).select(*RAW_KEY_COLUMNS, "column_name")


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one violation for each zero or negative price, market cap or volume in the raw prices."""
    violations = checks.check_positive(
        Layers(spark, data_dir).raw_prices(), *RAW_VALUE_COLUMNS
    )
    return violations.select(*RAW_KEY_COLUMNS, "column_name", "bad_value")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate symbols in the coin dimension."""
    return checks.check_unique(Layers(spark, data_dir).dimension(), "symbol")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ``(coin_id, ts_ms)`` keys in the raw prices."""
    return checks.check_unique_combination(
        Layers(spark, data_dir).raw_prices(), "coin_id", "ts_ms"
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose circulating supply exceeds their total supply."""
    violations = checks.check_expression(
        Layers(spark, data_dir).snapshots(), "circulating_supply <= total_supply"
    )
    return violations.select(
        "coin_id", "loaded_at", "circulating_supply", "total_supply"
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles whose intraday range exceeds 50% of the open."""
    fact = Layers(spark, data_dir, gauges=False).fact()
    violations = checks.check_range(fact, "intraday_range_pct", 0, MAX_INTRADAY_RANGE)
    return violations.select(
        "coin_id", "price_date", "intraday_range_pct", "n_hourly_points"
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, reloaded, invalid and late rows in each load batch."""
    return audits.load_audit(Layers(spark, data_dir).raw_prices())


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of a raw price by a later load."""
    return audits.price_revisions(Layers(spark, data_dir).raw_prices())


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each coin's history and flag those that can still be backfilled."""
    return audits.price_gaps(Layers(spark, data_dir).raw_prices())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged prices that are more than double or less than half the median of the neighbouring points."""
    return ticks.price_spikes(Layers(spark, data_dir, gauges=False).prices())


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive points with an unchanged price."""
    return ticks.frozen_prices(Layers(spark, data_dir, gauges=False).prices())


def reconcile_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each coin's reported market caps against price times circulating supply."""
    layers = Layers(spark, data_dir)
    return audits.reconcile_market_caps(layers.prices(), layers.snapshots())


def lookback_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles that incremental refreshes alone would have left missing or stale."""
    return audits.lookback_drift(Layers(spark, data_dir).raw_prices())


def coin_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coin universe, watermarks and raw data to find stale and orphaned coins."""
    layers = Layers(spark, data_dir)
    return audits.coin_freshness(
        layers.coin_universe(),
        layers.coin_watermarks(),
        layers.raw_prices(),
        layers.raw_coins(),
    )
