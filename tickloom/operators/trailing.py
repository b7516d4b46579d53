"""Sliding-window statistics over staged prices, computed at constant cost per point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change
from tickloom.functions.time import DAY_MS, HOUR_MS, time_bucket
from tickloom.operators.keyed import union_with_missing_columns
from tickloom.operators.ordered import SLICE_MS, with_cumulative_frame, with_slice

_SLICES_PER_DAY = DAY_MS // SLICE_MS


def rolling_24h_stats(prices: DataFrame) -> DataFrame:
    """Compute ticker-style trailing 24-hour high, low, point count and change for each point.

    A sliding frame would cost O(frame size) per row. Instead, each 24-hour window is assembled from
    three parts: the tail of the slice one day earlier, the full slices in between, and the head of
    the current slice. Tails and heads are running aggregates.

    The change is relative to the latest point that is 24 to 48 hours older.
    """
    points = with_slice(prices).select(
        "coin_id", "_slice", F.unix_millis("price_at").alias("at_ms"), "price_usd"
    )
    by_slice = Window.partitionBy("coin_id", "_slice")

    # A point sorts before a day-shifted row with the same timestamp, since that row has just left its window.
    descending = by_slice.orderBy(F.desc("at_ms"), F.desc("price_usd"))
    tail_columns = {
        "tail_high": F.max("echo_usd").over(with_cumulative_frame(descending)),
        "tail_low": F.min("echo_usd").over(with_cumulative_frame(descending)),
        "tail_n": F.count("echo_usd").over(with_cumulative_frame(descending)),
        "expired_usd": F.expr("lead(echo_usd) IGNORE NULLS").over(descending),
    }
    with_tails = (
        union_with_missing_columns(
            _with_day_shifted_rows(points), _slice_context(points)
        )
        .withColumns(tail_columns)
        .filter("echo_usd IS NULL")
    )

    # A slice's context row has a null timestamp, so it sorts first.
    head_window = with_cumulative_frame(by_slice.orderBy("at_ms"))

    def get_context(field: str) -> Column:
        return F.first(f"context.{field}").over(head_window)

    older_usd = F.when(
        get_context("older_ms") >= F.col("at_ms") - 2 * DAY_MS, get_context("older_usd")
    )
    return with_tails.select(
        "coin_id",
        F.timestamp_millis("at_ms").alias("price_at"),
        "price_usd",
        F.greatest(
            "tail_high", get_context("high"), F.max("price_usd").over(head_window)
        ).alias("high_24h_usd"),
        F.least(
            "tail_low", get_context("low"), F.min("price_usd").over(head_window)
        ).alias("low_24h_usd"),
        (
            F.col("tail_n") + get_context("n") + F.count("price_usd").over(head_window)
        ).alias("n_points_24h"),
        relative_change("price_usd", F.coalesce("expired_usd", older_usd)).alias(
            "change_24h"
        ),
    ).filter("price_usd IS NOT NULL")


def _with_day_shifted_rows(points: DataFrame) -> DataFrame:
    """Return each point plus a copy shifted one day forward, with the copy's price in ``echo_usd``."""
    day_offset = F.col("days_on")
    return points.withColumn("days_on", F.explode(F.lit([0, 1]))).select(
        "coin_id",
        (F.col("_slice") + day_offset * _SLICES_PER_DAY).alias("_slice"),
        (F.col("at_ms") + day_offset * DAY_MS).alias("at_ms"),
        F.when(day_offset == 0, F.col("price_usd")).alias("price_usd"),
        F.when(day_offset == 1, F.col("price_usd")).alias("echo_usd"),
    )


def _slice_context(points: DataFrame) -> DataFrame:
    """For each slice, aggregate the slices between it and the one a day earlier, and get the last point before that."""
    by_coin = Window.partitionBy("coin_id").orderBy("_slice")
    middle_window = by_coin.rangeBetween(1 - _SLICES_PER_DAY, -1)
    older_window = by_coin.rangeBetween(Window.unboundedPreceding, -_SLICES_PER_DAY - 1)
    context = F.struct(
        F.max("high").over(middle_window).alias("high"),
        F.min("low").over(middle_window).alias("low"),
        F.zeroifnull(F.sum("n").over(middle_window)).alias("n"),
        F.last("last_ms").over(older_window).alias("older_ms"),
        F.last("last_usd").over(older_window).alias("older_usd"),
    )
    slice_stats = points.groupBy("coin_id", "_slice").agg(
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.count("*").alias("n"),
        F.max("at_ms").alias("last_ms"),
        F.max_by("price_usd", "at_ms").alias("last_usd"),
    )
    return slice_stats.select("coin_id", "_slice", context.alias("context"))


def sliding_ranges(
    prices: DataFrame, length_ms: int = DAY_MS, step_ms: int = 6 * HOUR_MS
) -> DataFrame:
    """Compute high, low and mean price over sliding windows. Each step is aggregated once and reused across windows."""
    if length_ms % step_ms:
        raise ValueError("a window must be a whole number of steps long")
    step_stats = prices.groupBy(
        "coin_id", time_bucket("price_at", step_ms).alias("step")
    ).agg(
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.sum("price_usd").alias("total"),
        F.count("*").alias("n"),
    )
    return (
        step_stats.withColumn(
            "first_step",
            F.explode(F.sequence(F.col("step") - (length_ms // step_ms - 1), "step")),
        )
        .groupBy(
            "coin_id",
            F.timestamp_millis(F.col("first_step") * step_ms).alias("window_start"),
        )
        .agg(
            F.max("high").alias("high_usd"),
            F.min("low").alias("low_usd"),
            (F.sum("total") / F.sum("n")).alias("mean_usd"),
            F.sum("n").alias("n_points"),
        )
    )
