"""Coin metadata: the current dimension, its version history, and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import positive_or_null, relative_change
from tickloom.functions.time import utc_date
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.keyed import max_row_per_key, union_with_missing_columns
from tickloom.operators.metrics import lag_by_days

VERSIONED_COLUMNS = ("symbol", "coin_name", "total_supply")


def latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest staged snapshot for each coin. Nulls are not filled from older snapshots."""
    return max_row_per_key(snapshots_df, ["coin_id"], ["loaded_at"])


def coin_dimension(snapshots_df: DataFrame) -> DataFrame:
    """Build the current coin dimension. Coins missing from later loads keep their last snapshot."""
    return latest_snapshot(snapshots_df).withColumnRenamed("loaded_at", "snapshot_at")


def merge_snapshots(dimension_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Upsert snapshots into the dimension. Idempotent, order-independent and equivalent to a full rebuild."""
    return coin_dimension(
        dimension_df.withColumnRenamed("snapshot_at", "loaded_at").unionByName(
            snapshots_df
        )
    )


def _drop_null_keys(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.filter(
        F.col("coin_id").isNotNull() & F.col("loaded_at").isNotNull()
    )


def latest_snapshot_per_load(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate to one snapshot per coin and load, which bounds a coin's row count by the number of runs."""
    return max_row_per_key(_drop_null_keys(snapshots_df), ["coin_id", "loaded_at"], [])


def latest_snapshot_per_day(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot for each coin and UTC date, added as ``snapshot_date``."""
    dated_df = _drop_null_keys(snapshots_df).withColumn(
        "snapshot_date", utc_date("loaded_at")
    )
    return max_row_per_key(dated_df, ["coin_id", "snapshot_date"], ["loaded_at"])


def coin_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension, with a version and validity range per change of symbol, name or total supply.

    Unchanged snapshots are collapsed within each month first, so the per-coin window mostly sees actual changes.
    """
    versions_df = latest_snapshot_per_load(snapshots_df).withColumns(
        {
            "valid_from": F.col("loaded_at"),
            "n_snapshots": F.lit(1),
            "month": F.trunc(utc_date("loaded_at"), "month"),
        }
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("coin_id").orderBy("version_no")
    )
    return _merge_unchanged_versions(
        _merge_unchanged_versions(versions_df, ["coin_id", "month"]), ["coin_id"]
    ).select(
        "coin_id",
        "version_no",
        *VERSIONED_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "n_snapshots",
    )


def _merge_unchanged_versions(
    versions_df: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Merge consecutive versions with identical attributes within each partition, and renumber them from 1."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    attributes = F.struct(*VERSIONED_COLUMNS)
    return (
        versions_df.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .withColumn("version_no", F.count_if("changed").over(window))
        .groupBy(*partition_cols, "version_no", *VERSIONED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
    )


def candles_with_snapshots(fact_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """As-of join each candle to the latest snapshot taken before the end of its day, and add derived metrics."""
    daily_snapshots_df = latest_snapshot_per_day(snapshots_df).select(
        "coin_id",
        F.col("snapshot_date").alias("price_date"),
        F.lit(False).alias("is_candle"),
        F.struct(
            "loaded_at", "symbol", "market_cap_rank", "ath_usd", "total_supply"
        ).alias("known"),
    )
    candles_df = fact_df.select(
        *CANDLE_KEY, F.lit(True).alias("is_candle"), "close_usd"
    )
    as_of_window = Window.partitionBy("coin_id").orderBy("price_date", "is_candle")
    return (
        union_with_missing_columns(candles_df, daily_snapshots_df)
        .withColumn("known", F.last("known", ignorenulls=True).over(as_of_window))
        .filter("is_candle")
        .select(
            *CANDLE_KEY,
            "close_usd",
            F.col("known.loaded_at").alias("snapshot_at"),
            "known.symbol",
            "known.market_cap_rank",
            "known.ath_usd",
            (F.col("close_usd") * F.col("known.total_supply")).alias("diluted_cap_usd"),
            relative_change("close_usd", positive_or_null("known.ath_usd")).alias(
                "from_ath"
            ),
        )
    )


def snapshot_changes(snapshots_df: DataFrame, days: int = 7) -> DataFrame:
    """Compute each coin's change in rank and circulating supply since its snapshot exactly ``days`` days earlier."""
    rank = positive_or_null("market_cap_rank")
    supply = positive_or_null("circulating_supply")
    return latest_snapshot_per_day(snapshots_df).select(
        "coin_id",
        "snapshot_date",
        "market_cap_rank",
        "circulating_supply",
        (lag_by_days(rank, days, "snapshot_date") - rank).alias("ranks_gained"),
        relative_change(supply, lag_by_days(supply, days, "snapshot_date")).alias(
            "supply_growth"
        ),
    )
