"""Queries that replay the raw history through each streaming job in several batches, restarting it after each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.queries.lakes import create_lake_with_state, with_final_watermark
from tickloom.sources.dataset import Dataset
from tickloom.sources.scratch import create_scratch_dir
from tickloom.streaming.merged import FeedSessions, LiveDimension, PriceBoard
from tickloom.streaming.recomputed import (
    JumpAlerts,
    LiveCandles,
    LoadMatches,
    SlidingRanges,
)
from tickloom.streaming.replay import replay
from tickloom.streaming.routing import PayloadLandingJob, PriceQuarantine


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the candle fact as price files arrive, applying corrections no matter how late they are."""
    return replay(
        LiveCandles(spark, create_scratch_dir(spark, "candles")),
        Dataset(spark, data_dir).raw_prices(),
    )


def stream_sliding_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's high, low and mean price over sliding 24-hour windows."""
    return replay(
        SlidingRanges(spark, create_scratch_dir(spark, "ranges")),
        Dataset(spark, data_dir).raw_prices(),
    )


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price jumps of more than 10%, excluding those invalidated by later data."""
    return replay(
        JumpAlerts(spark, create_scratch_dir(spark, "alerts")),
        Dataset(spark, data_dir).raw_prices(),
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price for each coin."""
    return replay(
        PriceBoard(spark, create_scratch_dir(spark, "board")),
        Dataset(spark, data_dir).raw_prices(),
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's feed, starting a new session after a gap of more than six hours."""
    return replay(
        FeedSessions(spark, create_scratch_dir(spark, "sessions")),
        Dataset(spark, data_dir).raw_prices(),
    )


def stream_coin_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the coin dimension as snapshots arrive."""
    return replay(
        LiveDimension(spark, create_scratch_dir(spark, "dimension")),
        Dataset(spark, data_dir).raw_coins(),
    )


def stream_match_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which coins in each price load received a metadata snapshot within the next ten minutes."""
    dataset = Dataset(spark, data_dir)
    return replay(
        LoadMatches(spark, create_scratch_dir(spark, "matches")),
        dataset.raw_prices(),
        dataset.raw_coins(),
    )


def stream_land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all price responses exactly once and return their rows with each coin's final watermark."""
    dataset = Dataset(spark, data_dir)
    lake = create_lake_with_state(dataset)
    return with_final_watermark(
        replay(PayloadLandingJob(spark, lake.root), dataset.chart_payloads()), lake
    )


def stream_price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct coins per load and outcome (accepted, or the quarantine reason)."""
    routed = replay(
        PriceQuarantine(spark, create_scratch_dir(spark, "routed")),
        Dataset(spark, data_dir).raw_prices(),
    )
    return routed.groupBy("_loaded_at", "outcome").agg(
        F.count("*").alias("n_rows"), F.count_distinct("coin_id").alias("n_coins")
    )
