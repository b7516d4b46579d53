"""Explicit schemas for all data read from or written to storage."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHART_PAYLOADS = build_schema(coin_id=STRING, payload=STRING, _loaded_at=STRING)
MARKET_PAYLOADS = build_schema(_loaded_at=STRING, payload=STRING)
COIN_UNIVERSE = build_schema(coin_id=STRING)
COIN_WATERMARKS = build_schema(coin_id=STRING, watermark_s=LONG)

RAW_PRICES = build_schema(
    coin_id=STRING,
    ts_ms=LONG,
    price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    _loaded_at=STRING,
)

RAW_COINS = build_schema(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    market_cap_rank=LONG,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    ath=DOUBLE,
    ath_date=STRING,
    _loaded_at=STRING,
)

STAGED_PRICES = build_schema(
    coin_id=STRING,
    price_at=INSTANT,
    price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    loaded_at=INSTANT,
)

COIN_DIMENSION = build_schema(
    coin_id=STRING,
    symbol=STRING,
    coin_name=STRING,
    market_cap_rank=INT,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    ath_usd=DOUBLE,
    ath_at=INSTANT,
    snapshot_at=INSTANT,
)

COIN_HISTORY = build_schema(
    coin_id=STRING,
    version_no=LONG,
    symbol=STRING,
    coin_name=STRING,
    total_supply=DOUBLE,
    valid_from=INSTANT,
    valid_to=INSTANT,
    is_current=BOOLEAN,
    n_snapshots=LONG,
)

CANDLE_FACT = build_schema(
    coin_id=STRING,
    price_date=DATE,
    open_usd=DOUBLE,
    high_usd=DOUBLE,
    low_usd=DOUBLE,
    close_usd=DOUBLE,
    volume_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    n_hourly_points=LONG,
    is_complete_day=BOOLEAN,
    intraday_return=DOUBLE,
    intraday_range_pct=DOUBLE,
)

COIN_METRICS = build_schema(
    coin_id=STRING,
    price_date=DATE,
    close_usd=DOUBLE,
    volume_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    daily_return=DOUBLE,
    daily_log_return=DOUBLE,
    ma_7d=DOUBLE,
    ma_30d=DOUBLE,
    volatility_7d_ann=DOUBLE,
    volatility_30d_ann=DOUBLE,
    drawdown_from_peak=DOUBLE,
)

PAIR_KEY = ("base_coin_id", "quote_coin_id")

COIN_CORRELATIONS = build_schema(
    base_coin_id=STRING,
    quote_coin_id=STRING,
    price_date=DATE,
    corr_30d=DOUBLE,
    n_obs=LONG,
)
