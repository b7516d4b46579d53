"""Tick-level price analytics. Functions expect staged prices unless noted otherwise."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    annualize_volatility,
    array_median,
    clamp,
    log_change,
)
from tickloom.functions.time import (
    HOUR_MS,
    epoch_ms_to_date,
    elapsed_ms,
    start_of_day,
    time_bucket,
)
from tickloom.operators.candles import CANDLE_KEY, COMPLETE_DAY_POINTS
from tickloom.operators.keyed import max_row_per_key
from tickloom.operators.ordered import (
    SLICE_MS,
    asof_join,
    slice_window,
    with_cumulative_frame,
    with_window_columns,
    with_previous_point,
    with_slice,
)
from tickloom.sources.scratch import materialize

POINT_COLUMNS = ("coin_id", "price_at", "price_usd")


def price_spikes(
    prices: DataFrame, neighbours: int = 5, factor: float = 2.0
) -> DataFrame:
    """Detect bad ticks: prices that differ from their centred rolling median by a ratio of more than ``factor``."""

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": F.array(
                *[
                    F.lead("price_usd", step).over(window)
                    for step in range(-neighbours, neighbours + 1)
                ]
            )
        }

    def is_outlier(low: Column, high: Column) -> Column:
        return (F.col("price_usd") / low > factor) | (
            F.col("price_usd") / high < 1 / factor
        )

    # Pre-filter on the window's min and max: a price close to both is close to the median, so few arrays need
    # sorting. The explode stops Catalyst from pushing the median predicate ahead of that cheaper filter.
    return (
        with_window_columns(
            prices.select(*POINT_COLUMNS), collect_window_prices, neighbours, neighbours
        )
        .filter(is_outlier(F.array_min("nearby"), F.array_max("nearby")))
        .select(
            *POINT_COLUMNS,
            F.explode(F.array(F.array_compact("nearby"))).alias("nearby"),
        )
        .filter(F.array_size("nearby") >= 3)
        .select(*POINT_COLUMNS, array_median("nearby").alias("median_usd"))
        .filter(is_outlier(F.col("median_usd"), F.col("median_usd")))
        .withColumn("ratio", F.col("price_usd") / F.col("median_usd"))
    )


def _price_differs(other_price: Column) -> Column:
    return ~F.col("price_usd").eqNullSafe(other_price)


def _flat_runs_per_slice(prices: DataFrame) -> DataFrame:
    """Find runs of equal prices within each time slice, flagging the first and last run of the slice."""
    window = slice_window()
    flagged = with_slice(prices).withColumns(
        {
            "position": F.row_number().over(window),
            "starts": _price_differs(F.lag("price_usd").over(window)),
            "next_usd": F.lead("price_usd").over(window),
        }
    )

    def value_at_run_start(column: str) -> Column:
        return F.max(F.when(F.col("starts"), F.col(column))).over(
            with_cumulative_frame(window)
        )

    return (
        flagged.withColumns(
            {
                "first_position": value_at_run_start("position"),
                "first_at": value_at_run_start("price_at"),
            }
        )
        .filter(_price_differs(F.col("next_usd")))
        .select(
            "coin_id",
            "_slice",
            "first_at",
            F.col("price_at").alias("last_at"),
            "price_usd",
            (F.col("position") - F.col("first_position") + 1).alias("n_points"),
            (F.col("first_position") == 1).alias("opens_slice"),
            F.isnull("next_usd").alias("closes_slice"),
        )
    )


def frozen_prices(prices: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive points with an identical price.

    A run that touches neither slice boundary is already complete and stays partitioned by its slice.
    Only boundary runs, at most two per slice, are merged in a per-coin window.
    """
    at_boundary = F.col("opens_slice") | F.col("closes_slice")
    run_window = Window.partitionBy("coin_id", "enclosed_in").orderBy("first_at")
    return (
        _flat_runs_per_slice(prices)
        .filter(at_boundary | (F.col("n_points") >= min_points))
        .withColumn("enclosed_in", F.when(~at_boundary, F.col("_slice")))
        .withColumn(
            "starts",
            ~F.col("opens_slice") | _price_differs(F.lag("price_usd").over(run_window)),
        )
        .withColumn(
            "is_newest", at_boundary & F.lead("first_at").over(run_window).isNull()
        )
        .withColumn(
            "stretch", F.count_if("starts").over(with_cumulative_frame(run_window))
        )
        .groupBy("coin_id", "enclosed_in", "stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("price_usd").alias("price_usd"),
            F.sum("n_points").alias("n_points"),
            F.bool_or("is_newest").alias("is_ongoing"),
        )
        .filter(F.col("n_points") >= min_points)
        .drop("enclosed_in", "stretch")
    )


def price_jumps(
    prices: DataFrame,
    rise: float = 1.1,
    fall: float = 0.9,
    max_gap_ms: int = 2 * HOUR_MS,
) -> DataFrame:
    """Find points whose ratio to the previous price, within ``max_gap_ms``, is above ``rise`` or below ``fall``."""
    ratio = F.col("price_usd") / F.col("previous_usd")
    is_jump = (elapsed_ms("previous_at", "price_at") <= max_gap_ms) & ~ratio.between(
        fall, rise
    )
    return with_previous_point(prices, where=is_jump).withColumn("ratio", ratio)


def hourly_grid(prices: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Resample each coin's history to whole hours, forward-filling prices less than ``max_age_hours`` old.

    The input need not be deduplicated: only the latest row of each hour is shuffled.
    """
    first_hour = F.ceil(F.unix_millis("price_at") / HOUR_MS)
    candidates = prices.select(*POINT_COLUMNS, "loaded_at", first_hour.alias("hour"))
    latest_per_hour = max_row_per_key(
        candidates, ["coin_id", "hour"], ["price_at", "loaded_at"]
    )

    gap_end = F.lead("hour").over(Window.partitionBy("coin_id").orderBy("hour")) - 1
    last_hour = F.least(
        F.coalesce(gap_end, time_bucket("price_at", HOUR_MS)),
        F.col("hour") + (max_age_hours - 1),
    )
    return (
        latest_per_hour.withColumn("last_hour", last_hour)
        .filter(F.col("hour") <= F.col("last_hour"))
        .withColumn("hour", F.explode(F.sequence("hour", "last_hour")))
        .select(
            "coin_id",
            F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_at"),
            "price_usd",
            F.col("price_at").alias("source_at"),
        )
        .withColumn("is_carried", elapsed_ms("source_at", "hour_at") >= HOUR_MS)
    )


def _sum_daily_steps(
    prices: DataFrame, step_fn: Callable[[Column, Column, Column], Column]
) -> DataFrame:
    """Aggregate prices per coin and day, summing ``step_fn(previous price, price, elapsed ms)`` into ``path``.

    Steps are summed within each slice first, and the steps that cross slice boundaries are added afterwards.
    """
    window = slice_window()
    inner_step = step_fn(
        F.lag("price_usd").over(window),
        F.col("price_usd"),
        elapsed_ms(F.lag("price_at").over(window), "price_at"),
    )
    slice_stats = (
        with_slice(prices)
        .withColumn("step", inner_step)
        .groupBy("coin_id", "_slice")
        .agg(
            F.coalesce(F.sum("step"), F.lit(0.0)).alias("path"),
            F.count("*").alias("n_points"),
            F.min("price_at").alias("first_at"),
            F.max("price_at").alias("last_at"),
            F.min_by("price_usd", "price_at").alias("first_usd"),
            F.max_by("price_usd", "price_at").alias("last_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max("price_usd").alias("high_usd"),
        )
        .withColumn("price_date", epoch_ms_to_date(F.col("_slice") * SLICE_MS))
    )
    day_window = Window.partitionBy(*CANDLE_KEY).orderBy("_slice")
    boundary_step = step_fn(
        F.lag("last_usd").over(day_window),
        F.col("first_usd"),
        elapsed_ms(F.lag("last_at").over(day_window), "first_at"),
    )
    return (
        slice_stats.withColumn(
            "path", F.col("path") + F.coalesce(boundary_step, F.lit(0.0))
        )
        .groupBy(*CANDLE_KEY)
        .agg(
            F.sum("path").alias("path"),
            F.sum("n_points").alias("n_points"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max_by("last_usd", "_slice").alias("last_usd"),
            F.min("low_usd").alias("low_usd"),
            F.max("high_usd").alias("high_usd"),
        )
    )


def time_weighted_prices(prices: DataFrame) -> DataFrame:
    """Compute the daily TWAP, weighting each price by the time until the next point or midnight."""
    daily = _sum_daily_steps(
        prices, lambda previous, _current, duration_ms: previous * duration_ms
    )
    day_end = start_of_day(F.date_add("price_date", 1))
    covered_ms = elapsed_ms("first_at", day_end)
    twap = (
        F.col("path") + F.col("last_usd") * elapsed_ms("last_at", day_end)
    ) / covered_ms
    return daily.select(
        *CANDLE_KEY,
        clamp(twap, F.col("low_usd"), F.col("high_usd")).alias("twap_usd"),
        covered_ms.alias("covered_ms"),
    )


def realized_volatility(
    prices: DataFrame, min_points: int = COMPLETE_DAY_POINTS
) -> DataFrame:
    """Compute each complete day's annualized volatility from squared log returns and by Parkinson's range estimator."""
    daily = _sum_daily_steps(
        prices,
        lambda previous, current, _duration_ms: log_change(current, previous) ** 2,
    )
    return daily.filter(F.col("n_points") >= min_points).select(
        *CANDLE_KEY,
        "n_points",
        annualize_volatility(F.sqrt("path")).alias("realized_vol_ann"),
        annualize_volatility(
            log_change("high_usd", "low_usd") / math.sqrt(4 * math.log(2))
        ).alias("range_vol_ann"),
    )


def cross_rates(
    prices: DataFrame, quote_coin: str, max_age_ms: int = HOUR_MS
) -> DataFrame:
    """Price all other coins in ``quote_coin``, using an as-of join with a tolerance of ``max_age_ms``.

    Many coins share the same timestamps, so the quote is looked up once per distinct timestamp.
    """
    is_quote = F.col("coin_id") == quote_coin
    base_prices = prices.filter(~is_quote).select(*POINT_COLUMNS)
    quote_price = F.max(F.when(is_quote, F.col("price_usd"))).alias("quote_price_usd")
    timeline = prices.groupBy("price_at").agg(
        quote_price, F.bool_or(~is_quote).alias("is_asked")
    )
    timeline = materialize(timeline.withColumn("coin_id", F.lit(quote_coin)))
    timestamps = timeline.filter("is_asked").select("coin_id", "price_at")
    quotes = timeline.dropna().select(
        "coin_id", F.col("price_at").alias("quote_at"), "quote_price_usd"
    )
    rates = asof_join(timestamps, quotes, ["coin_id"], "price_at", "quote_at").filter(
        elapsed_ms("quote_at", "price_at") <= max_age_ms
    )
    return base_prices.join(rates.drop("coin_id"), "price_at", "left").select(
        *POINT_COLUMNS,
        "quote_at",
        "quote_price_usd",
        (F.col("price_usd") / F.col("quote_price_usd")).alias("price_in_quote"),
    )
