"""Type casting, cleaning and deduplication of raw rows.

The market cap and volume columns (``GAUGE_COLUMNS``) are optional throughout. Callers that only need
prices can drop them first, so they are neither read nor shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import finite_or_null, is_valid_price
from tickloom.functions.time import parse_iso_timestamp, parse_load_timestamp, utc_date
from tickloom.operators.keyed import max_row_per_key

GAUGE_COLUMNS = ("market_cap_usd", "volume_24h_usd")

_POINT_KEY = ("coin_id", "price_at")


def cast_price_columns(raw: DataFrame) -> DataFrame:
    """Cast epoch milliseconds and load times to timestamps, and set NaN or infinite market caps and volumes to null."""
    return raw.select(
        "coin_id",
        F.timestamp_millis("ts_ms").alias("price_at"),
        "price_usd",
        *[
            finite_or_null(column).alias(column)
            for column in GAUGE_COLUMNS
            if column in raw.columns
        ],
        parse_load_timestamp().alias("loaded_at"),
    )


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive price. Accepts raw or typed rows."""
    return prices.filter(is_valid_price())


def clean_prices(raw: DataFrame) -> DataFrame:
    """Return valid, typed price rows without deduplicating across loads."""
    return cast_price_columns(filter_valid_prices(raw))


def dedupe_latest_load(prices: DataFrame, by_day: bool = False) -> DataFrame:
    """Keep the latest load's row per coin and timestamp, breaking ties by highest price, market cap and volume.

    ``by_day`` expects cleaned prices. It adds ``price_date`` and partitions by coin and date, so the daily candle
    aggregation needs no second shuffle. Spark cannot do map-side aggregation before that repartition, so each
    Arrow batch is deduplicated first instead.
    """
    if not by_day:
        return max_row_per_key(prices, _POINT_KEY, ["loaded_at"])
    day = utc_date("price_at")
    partitioned = prices.mapInArrow(_dedupe_within_batches, prices.schema).repartition(
        "coin_id", day
    )
    return max_row_per_key(
        partitioned.withColumn("price_date", day),
        [*_POINT_KEY, "price_date"],
        ["loaded_at"],
    )


def _dedupe_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by coin and timestamp. Nulls sort last, so non-null values take precedence."""
    for batch in batches:
        sort_columns = [
            "loaded_at",
            *[
                name
                for name in batch.schema.names
                if name not in (*_POINT_KEY, "loaded_at")
            ],
        ]
        sorted_indices = pc.sort_indices(
            batch, [(name, "descending") for name in sort_columns]
        )
        sorted_keys = (
            pa.table(batch.select(_POINT_KEY))
            .take(sorted_indices)
            .append_column("row", sorted_indices)
        )
        first_per_key = sorted_keys.group_by(_POINT_KEY, use_threads=False).aggregate(
            [("row", "first")]
        )
        yield batch.take(first_per_key["row_first"].combine_chunks().sort())


def stage_prices(raw: DataFrame, by_day: bool = False) -> DataFrame:
    """Clean and deduplicate prices. Invalid rows are dropped first, so a bad reload never replaces a valid price."""
    return dedupe_latest_load(clean_prices(raw), by_day)


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price point for each coin. The input need not be deduplicated."""
    return max_row_per_key(prices, ["coin_id"], ["price_at", "loaded_at"])


def stage_coins(raw: DataFrame) -> DataFrame:
    """Cast coin metadata snapshots to their staged types. No rows are dropped; unparseable values become null."""
    return raw.select(
        "coin_id",
        # The collation selects Unicode case mapping instead of the JVM locale's.
        F.upper(F.collate("symbol", "UNICODE")).cast("string").alias("symbol"),
        F.col("name").alias("coin_name"),
        F.col("market_cap_rank").try_cast("int").alias("market_cap_rank"),
        finite_or_null("circulating_supply").alias("circulating_supply"),
        finite_or_null("total_supply").alias("total_supply"),
        finite_or_null("ath").alias("ath_usd"),
        parse_iso_timestamp("ath_date").alias("ath_at"),
        parse_load_timestamp().alias("loaded_at"),
    )
