"""Open, high, low, close and volume (OHLCV) candles.

The provider reports volume as a rolling 24-hour gauge, so candles use its last non-null value and never sum it.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change
from tickloom.functions.time import HOUR_MS, start_of_day, time_bucket, utc_date
from tickloom.operators.keyed import max_row_per_key
from tickloom.operators.staging import GAUGE_COLUMNS, dedupe_latest_load, stage_prices

COMPLETE_DAY_POINTS = 20
LOOKBACK_DAYS = 3
CANDLE_KEY = ("coin_id", "price_date")


def _last_non_null(value_col: str, time_col: str) -> Column:
    """Return the last non-null value. A plain ``max_by`` would return null if the latest value is null."""
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(time_col)))


def _ohlc_aggregates(
    price_col: str = "price_usd", time_col: str = "price_at"
) -> list[Column]:
    return [
        F.min_by(price_col, time_col).alias("open_usd"),
        F.max(price_col).alias("high_usd"),
        F.min(price_col).alias("low_usd"),
        F.max_by(price_col, time_col).alias("close_usd"),
    ]


def candle_aggregates(
    prefix: str = "", gauges: Collection[str] = GAUGE_COLUMNS
) -> list[Column]:
    """Return the aggregate expressions for a daily candle. Pass a ``prefix`` such as ``x.`` to read struct fields."""
    time_col = f"{prefix}price_at"
    gauge_aliases = {"volume_24h_usd": "volume_usd", "market_cap_usd": "market_cap_usd"}
    return [
        *_ohlc_aggregates(f"{prefix}price_usd", time_col),
        *[
            _last_non_null(f"{prefix}{gauge}", time_col).alias(alias)
            for gauge, alias in gauge_aliases.items()
            if gauge in gauges
        ],
        F.count(time_col).alias("n_hourly_points"),
    ]


def daily_candles(prices: DataFrame) -> DataFrame:
    """Aggregate staged prices into one candle per coin and UTC date."""
    grouped = prices.groupBy("coin_id", utc_date("price_at").alias("price_date"))
    return grouped.agg(*candle_aggregates(gauges=prices.columns))


def daily_point_counts(prices: DataFrame) -> DataFrame:
    """Count the price points per coin and day, regardless of their spacing."""
    return daily_candles(prices).select(*CANDLE_KEY, "n_hourly_points")


def daily_open_close(prices: DataFrame) -> DataFrame:
    """Return the first and last price per coin and day."""
    return daily_candles(prices).select(*CANDLE_KEY, "open_usd", "close_usd")


def daily_high_low(prices: DataFrame) -> DataFrame:
    """Return the highest and lowest price per coin and day."""
    return daily_candles(prices).select(*CANDLE_KEY, "high_usd", "low_usd")


def daily_closing_gauges(prices: DataFrame) -> DataFrame:
    """Return the last non-null volume and market cap per coin and day. They may come from different rows."""
    return daily_candles(prices).select(*CANDLE_KEY, "volume_usd", "market_cap_usd")


def flag_complete_days(
    candles: DataFrame, min_points: int = COMPLETE_DAY_POINTS
) -> DataFrame:
    """Add ``is_complete_day``. Partial days are kept so that the current day is visible before it ends."""
    return candles.withColumn("is_complete_day", F.col("n_hourly_points") >= min_points)


def intraday_return(candles: DataFrame) -> DataFrame:
    """Add the relative change from open to close."""
    return candles.withColumn(
        "intraday_return", relative_change("close_usd", "open_usd")
    )


def intraday_range(candles: DataFrame) -> DataFrame:
    """Add the high-low range as a fraction of the open."""
    return candles.withColumn(
        "intraday_range_pct",
        F.try_divide(F.col("high_usd") - F.col("low_usd"), "open_usd"),
    )


def candle_fact(candles: DataFrame) -> DataFrame:
    """Add the completeness flag, intraday return and intraday range to daily candles."""
    return intraday_range(intraday_return(flag_complete_days(candles)))


def build_candle_fact(raw: DataFrame) -> DataFrame:
    """Build the candle fact table from raw price rows."""
    return candle_fact(daily_candles(stage_prices(raw)))


def lookback_cutoff(
    latest_stored_date: date | None, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the first date that an incremental refresh recomputes, or ``None`` if the fact table is empty."""
    return (
        None
        if latest_stored_date is None
        else latest_stored_date - timedelta(days=lookback_days)
    )


def lookback_slice(
    candles: DataFrame, target: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the candles from ``lookback_days`` before the latest date in ``target`` onward, or all if ``target`` is empty."""
    cutoff = target.agg(F.date_sub(F.max("price_date"), lookback_days)).scalar()
    return candles.filter(F.col("price_date") >= F.coalesce(cutoff, "price_date"))


def period_candles(prices: DataFrame) -> DataFrame:
    """Build hourly candles and roll them up into weekly and monthly candles. Weeks start on Monday."""
    gauges = ("volume_24h_usd", "market_cap_usd")
    hour_start = F.timestamp_millis(time_bucket("price_at", HOUR_MS) * HOUR_MS)
    hourly_candles = prices.groupBy("coin_id", hour_start.alias("hour_start")).agg(
        *_ohlc_aggregates(),
        *[_last_non_null(gauge, "price_at").alias(gauge) for gauge in gauges],
        F.count("*").alias("n_points"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            start_of_day(F.trunc(utc_date("hour_start"), grain)).alias("period_start"),
        )
        for grain in ("week", "month")
    ]
    rollups = (
        hourly_candles.select("*", F.inline(F.array(*periods)))
        .groupBy("coin_id", "grain", "period_start")
        .agg(
            F.min_by("open_usd", "hour_start").alias("open_usd"),
            F.max("high_usd").alias("high_usd"),
            F.min("low_usd").alias("low_usd"),
            F.max_by("close_usd", "hour_start").alias("close_usd"),
            *[_last_non_null(gauge, "hour_start").alias(gauge) for gauge in gauges],
            F.sum("n_points").alias("n_points"),
        )
    )
    return rollups.unionByName(
        hourly_candles.withColumnRenamed("hour_start", "period_start").withColumn(
            "grain", F.lit("hour")
        )
    )


def point_in_time_candles(prices: DataFrame, delay_days: int = 1) -> DataFrame:
    """Return each candle as of ``delay_days`` after its date, along with the latest known close.

    ``prices`` must be cleaned but not yet deduplicated, since a superseded row may be the one that arrived on time.
    """
    price_date = utc_date("price_at")
    on_time_prices = prices.filter(
        F.datediff(utc_date("loaded_at"), price_date) <= delay_days
    )
    close_candidates = prices.select(
        "coin_id", price_date.alias("price_date"), "price_at", "loaded_at", "price_usd"
    )
    final_closes = max_row_per_key(
        close_candidates, CANDLE_KEY, ["price_at", "loaded_at"]
    )
    return candle_fact(daily_candles(dedupe_latest_load(on_time_prices))).join(
        final_closes.select(*CANDLE_KEY, F.col("price_usd").alias("final_close_usd")),
        list(CANDLE_KEY),
    )
