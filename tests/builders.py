"""Helpers for building small, hand-written test DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.schemas import BOOLEAN, DATE, DOUBLE, STRING, build_schema
from tickloom.session import create_small_dataframe

START = datetime(2025, 1, 1, tzinfo=UTC)
NAN = float("nan")
INF = float("inf")


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return START + timedelta(days=days, **timedelta_kwargs)


def day(number: int) -> date:
    return at(number).date()


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def price_row(
    coin, timestamp, price_usd, cap=None, volume=None, loaded=at(400)
) -> tuple:
    return coin, to_epoch_ms(timestamp), price_usd, cap, volume, loaded.isoformat()


def snapshot_row(
    coin,
    loaded,
    symbol="sym",
    name="Name",
    rank=1,
    circulating=1.0,
    total=2.0,
    ath=3.0,
    ath_date=None,
) -> tuple:
    return (
        coin,
        symbol,
        name,
        rank,
        circulating,
        total,
        ath,
        ath_date,
        loaded.isoformat(),
    )


def hourly_price_rows(coin, number, price_usd, points=24, **kwargs) -> list[tuple]:
    """Build hourly rows with a constant price, starting at day offset ``number``."""
    return [
        price_row(coin, at(number, hours=hour), price_usd, **kwargs)
        for hour in range(points)
    ]


def raw_prices(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schemas.RAW_PRICES)


def raw_coins(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schemas.RAW_COINS)


def make_universe_df(spark, *coins: str) -> DataFrame:
    return create_small_dataframe(
        spark, [(coin,) for coin in coins], schemas.COIN_UNIVERSE
    )


def make_watermarks_df(spark, **seconds_by_coin: int) -> DataFrame:
    return create_small_dataframe(
        spark, list(seconds_by_coin.items()), schemas.COIN_WATERMARKS
    )


def make_closes_df(spark, series: Mapping[str, Sequence[float | None]]) -> DataFrame:
    """Build a candle fact table with only the columns the metrics need. None marks a day with no candle."""
    rows = [
        (coin, day(n), close, True)
        for coin, values in series.items()
        for n, close in enumerate(values)
        if close is not None
    ]
    return create_small_dataframe(
        spark,
        rows,
        build_schema(
            coin_id=STRING, price_date=DATE, close_usd=DOUBLE, is_complete_day=BOOLEAN
        ),
    )


def make_log_returns_df(
    spark, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a minimal metrics table for the correlations and most models. None marks a day with no row."""
    return (
        make_closes_df(spark, series)
        .drop("is_complete_day")
        .withColumnRenamed("close_usd", "daily_log_return")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_parquet_bytes(directory) -> dict[Path, bytes]:
    """Map the path of each Parquet file under a local directory to its contents."""
    return {
        file: file.read_bytes()
        for file in Path(directory).rglob("*.parquet")
        if file.is_file()
    }
