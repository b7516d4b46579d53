"""Data quality audits of the raw data and the loads that ingested it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_valid_price, positive_or_null
from tickloom.functions.time import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    epoch_ms_to_date,
    elapsed_ms,
    max_load_timestamp,
    parse_load_timestamp,
    shift_ms,
    time_bucket,
    utc_date,
)
from tickloom.operators.candles import CANDLE_KEY, LOOKBACK_DAYS, candle_aggregates
from tickloom.operators.dimension import latest_snapshot_per_load
from tickloom.operators.keyed import union_with_missing_columns
from tickloom.operators.ordered import asof_join, with_cumulative_frame
from tickloom.operators.staging import GAUGE_COLUMNS, clean_prices
from tickloom.operators.watermarks import PROVIDER_HISTORY_DAYS, batch_watermarks
from tickloom.sources.scratch import materialize

OUTAGE_MS = 6 * HOUR_MS
SNAPSHOT_DELAY_MS = 600 * SECOND_MS


def load_audit(raw: DataFrame, late_after_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count each load's invalid and late-arriving rows, and its new and reloaded price points."""
    parsed = raw.withColumn("loaded_at", parse_load_timestamp())
    is_late = (
        F.datediff(utc_date("loaded_at"), epoch_ms_to_date("ts_ms")) > late_after_days
    )
    point_counts = parsed.groupBy("coin_id", "ts_ms", "loaded_at").agg(
        F.count("*").alias("n"), F.count_if(is_valid_price()).alias("n_valid")
    )

    # Duplicates were aggregated above, so each point has at most one row per load.
    first_loaded_at = F.min("loaded_at").over(Window.partitionBy("coin_id", "ts_ms"))
    return (
        point_counts.withColumn(
            "is_new", F.col("loaded_at").eqNullSafe(first_loaded_at)
        )
        .groupBy("loaded_at")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("coin_id").alias("n_coins"),
            F.sum(F.col("n") - F.col("n_valid")).alias("n_invalid_rows"),
            F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("n_late_rows"),
            F.count_if("is_new").alias("n_new_points"),
            F.count_if(~F.col("is_new")).alias("n_reloaded_points"),
        )
    )


def price_revisions(raw: DataFrame) -> DataFrame:
    """Return the valid prices that differ from the previous load of the same coin and timestamp."""
    load_window = Window.partitionBy("coin_id", "price_at").orderBy("loaded_at")
    return (
        clean_prices(raw)
        .groupBy("coin_id", "price_at", "loaded_at")
        .agg(F.max("price_usd").alias("new_price_usd"))
        .select(
            "coin_id",
            "price_at",
            "loaded_at",
            F.lag("loaded_at").over(load_window).alias("previous_loaded_at"),
            F.lag("new_price_usd").over(load_window).alias("old_price_usd"),
            "new_price_usd",
        )
        .filter(F.col("old_price_usd") != F.col("new_price_usd"))
    )


def price_gaps(raw: DataFrame, longer_than_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Find gaps between a coin's valid points and flag those that can still be backfilled from the provider.

    A gap cannot fit inside a time bucket of ``longer_than_ms``, so only each bucket's first and last
    timestamps are shuffled.
    """
    buckets = (
        clean_prices(raw)
        .groupBy("coin_id", time_bucket("price_at", longer_than_ms).alias("span"))
        .agg(F.min("price_at").alias("gap_end"), F.max("price_at").alias("last_at"))
    )
    retention_cutoff = raw.agg(
        shift_ms(max_load_timestamp(), -PROVIDER_HISTORY_DAYS * DAY_MS)
    ).scalar()
    prev_price_at = F.lag("last_at").over(Window.partitionBy("coin_id").orderBy("span"))
    return (
        buckets.select("coin_id", prev_price_at.alias("gap_start"), "gap_end")
        .withColumns(
            {
                "gap_ms": elapsed_ms("gap_start", "gap_end"),
                "can_refetch": F.col("gap_start") >= retention_cutoff,
            }
        )
        .filter(F.col("gap_ms") > longer_than_ms)
    )


def lookback_drift(raw: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Find the candles that an incremental refresh after every load would have left missing or stale.

    The refreshes do not need to be replayed. The cutoff never decreases, so a row reaches the stored
    fact table if and only if it falls within the lookback window of its own load. The incremental
    result (from those rows) and the full refresh (from all rows) are computed together and compared.
    """
    prices = clean_prices(raw)
    price_date = utc_date("price_at")

    # This window is unpartitioned, but it holds only one row per load.
    earlier_loads = Window.orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.date_sub(F.max("newest").over(earlier_loads), lookback_days)
    cutoffs = materialize(
        prices.groupBy("loaded_at")
        .agg(F.max(price_date).alias("newest"))
        .withColumn("cutoff", cutoff)
    )

    # The field order matches the tie-breaking order used for deduplication in staging.
    point = F.struct("loaded_at", "price_usd", *GAUGE_COLUMNS, "price_at")
    is_within_lookback = F.col("cutoff").isNull() | (price_date >= F.col("cutoff"))
    return (
        prices.join(cutoffs, "loaded_at", "left")
        .groupBy("coin_id", "price_at")
        .agg(
            F.max(point).alias("full"),
            F.max(F.when(is_within_lookback, point)).alias("stored"),
        )
        .groupBy("coin_id", price_date.alias("price_date"))
        .agg(
            *[
                F.struct(*candle_aggregates(f"{fact}.")).alias(fact)
                for fact in ("full", "stored")
            ]
        )
        .filter(~F.col("stored").eqNullSafe(F.col("full")))
        .select(
            *CANDLE_KEY,
            F.when(F.col("stored.n_hourly_points") == 0, "missing")
            .otherwise("stale")
            .alias("problem"),
            F.col("stored.close_usd").alias("stored_close_usd"),
            F.nullifzero("stored.n_hourly_points").alias("stored_points"),
            F.col("full.close_usd").alias("full_close_usd"),
            F.col("full.n_hourly_points").alias("full_points"),
        )
    )


def coin_freshness(
    universe: DataFrame, state: DataFrame, raw_prices: DataFrame, raw_coins: DataFrame
) -> DataFrame:
    """Compare the saved watermark with the landed data for every coin that appears in any input."""
    combined = union_with_missing_columns(
        universe.select("coin_id", F.lit(True).alias("is_tracked")),
        raw_coins.select("coin_id", F.lit(True).alias("has_snapshot")),
        state,
        batch_watermarks(raw_prices).withColumnRenamed("watermark_s", "landed_s"),
    )
    latest_load_s = raw_prices.agg(F.unix_seconds(max_load_timestamp())).scalar()
    saved_watermark = F.col("watermark_s")
    landed_watermark = F.col("landed_s")
    status = (
        F.when(F.zeroifnull(saved_watermark) == 0, "no_state")
        .when(landed_watermark.isNull(), "no_data")
        .when(saved_watermark < landed_watermark, "behind")
        .when(saved_watermark > landed_watermark, "ahead")
        .otherwise("in_step")
    )
    return (
        combined.filter(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(
            (F.count("is_tracked") > 0).alias("is_tracked"),
            (F.count("has_snapshot") > 0).alias("has_snapshot"),
            F.max(saved_watermark).alias("watermark_s"),
            F.max(landed_watermark).alias("landed_s"),
        )
        .withColumns(
            {"age_s": latest_load_s - landed_watermark, "state_status": status}
        )
    )


def reconcile_market_caps(
    prices: DataFrame,
    snapshots: DataFrame,
    min_ratio: float = 0.95,
    max_ratio: float = 1.05,
) -> DataFrame:
    """Count, per coin, the points whose market cap is out of tolerance with price times as-of circulating supply."""
    supplies = latest_snapshot_per_load(snapshots).select(
        "coin_id", "loaded_at", "circulating_supply"
    )
    prices_with_supply = asof_join(
        prices.drop("loaded_at"), supplies, ["coin_id"], "price_at", "loaded_at"
    )
    implied_cap = F.col("price_usd") * positive_or_null("circulating_supply")
    ratio = F.try_divide(positive_or_null("market_cap_usd"), implied_cap)
    return prices_with_supply.groupBy("coin_id").agg(
        F.count("*").alias("n_points"),
        F.count(ratio).alias("n_compared"),
        F.count_if(~ratio.between(min_ratio, max_ratio)).alias("n_mismatched"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )


def to_single_row_sessions(raw: DataFrame) -> DataFrame:
    """Convert every raw row, valid or not, to a single-row session."""
    event_time = F.timestamp_millis("ts_ms")
    return raw.select(
        "coin_id",
        event_time.alias("first_at"),
        event_time.alias("last_at"),
        F.lit(1).cast("long").alias("n_rows"),
    )


def merge_sessions(sessions: DataFrame, outage_ms: int = OUTAGE_MS) -> DataFrame:
    """Merge a coin's sessions ``(first_at, last_at, n_rows)`` that overlap or are at most ``outage_ms`` apart.

    Sessions that start in the same ``outage_ms`` time bucket always merge, so they are pre-aggregated
    before the shuffle.
    """
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_rows").alias("n_rows"),
    ]
    coin_window = Window.partitionBy("coin_id").orderBy("first_at")
    gap_ms = elapsed_ms(
        F.max("last_at").over(coin_window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_at",
    )
    return (
        sessions.groupBy("coin_id", time_bucket("first_at", outage_ms).alias("span"))
        .agg(*session_aggs)
        .withColumn("follows_outage", gap_ms > outage_ms)
        .withColumn(
            "session",
            F.count_if("follows_outage").over(with_cumulative_frame(coin_window)),
        )
        .groupBy("coin_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


def match_loads(
    raw_prices: DataFrame, raw_coins: DataFrame, delay_ms: int = SNAPSHOT_DELAY_MS
) -> DataFrame:
    """Match each coin's price loads to the snapshot rows loaded up to ``delay_ms`` later.

    Both sides are pre-aggregated by coin and load timestamp. The range join is bucketed by ``delay_ms``,
    so a load is compared only with snapshots in its own time bucket and the next.
    """

    def count_rows_per_load(raw: DataFrame, time_col: str, count_col: str) -> DataFrame:
        loads = raw.groupBy("coin_id", "_loaded_at").agg(F.count("*").alias(count_col))
        return loads.select(
            "coin_id", parse_load_timestamp().alias(time_col), count_col
        )

    snapshot_bucket = time_bucket("snapshot_at", delay_ms)
    snapshots = count_rows_per_load(raw_coins, "snapshot_at", "n_snapshot_rows")
    is_match = F.col("snapshot_at").between(
        F.col("loaded_at"), shift_ms("loaded_at", delay_ms)
    )
    return (
        count_rows_per_load(raw_prices, "loaded_at", "n_price_rows")
        .withColumn("span", time_bucket("loaded_at", delay_ms))
        .join(
            snapshots.withColumn(
                "span", F.explode(F.array(snapshot_bucket - 1, snapshot_bucket))
            ),
            ["coin_id", "span"],
            "left",
        )
        .groupBy("coin_id", "span", "loaded_at", "n_price_rows")
        .agg(
            F.sum(F.when(is_match, F.col("n_snapshot_rows")).otherwise(0)).alias(
                "n_snapshot_rows"
            ),
            F.min(F.when(is_match, F.col("snapshot_at"))).alias("snapshot_at"),
        )
        .drop("span")
    )
