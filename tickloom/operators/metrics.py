"""Daily returns, moving averages, volatility and drawdown.

Window frames count a coin's complete days rather than calendar days, so they span gaps in the data.
All of them share a single shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    DAYS_PER_YEAR,
    annualize_volatility,
    log_change,
    relative_change,
)

SHORT_AND_LONG_WINDOW_DAYS = (7, 30)


def coin_date_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date."""
    return Window.partitionBy("coin_id").orderBy("price_date")


def trailing_window(rows: int) -> WindowSpec:
    """Return a per-coin window of up to ``rows`` rows ending at the current row."""
    return coin_date_window().rowsBetween(1 - rows, Window.currentRow)


def expanding_window() -> WindowSpec:
    return coin_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def complete_days(fact: DataFrame) -> DataFrame:
    """Filter out partial days, whose last price is not a true daily close."""
    return fact.filter("is_complete_day")


def daily_return(days: DataFrame) -> DataFrame:
    """Add ``daily_return``, the relative change in the close from the previous row."""
    return days.withColumn(
        "daily_return",
        relative_change("close_usd", F.lag("close_usd").over(coin_date_window())),
    )


def daily_log_return(days: DataFrame) -> DataFrame:
    """Add ``daily_log_return``, the natural log of the ratio of the close to the previous row's close."""
    return days.withColumn(
        "daily_log_return",
        log_change("close_usd", F.lag("close_usd").over(coin_date_window())),
    )


def moving_averages(
    days: DataFrame, rows: Sequence[int] = SHORT_AND_LONG_WINDOW_DAYS
) -> DataFrame:
    """Add ``ma_<n>d``, the mean of the last ``n`` closes."""
    return days.withColumns(
        {f"ma_{n}d": F.avg("close_usd").over(trailing_window(n)) for n in rows}
    )


def rolling_volatility(
    returns: DataFrame,
    rows: Sequence[int] = SHORT_AND_LONG_WINDOW_DAYS,
    periods: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Add ``volatility_<n>d_ann``, the annualized sample standard deviation of the last ``n`` log returns."""
    stddev = F.stddev_samp("daily_log_return")
    return returns.withColumns(
        {
            f"volatility_{n}d_ann": annualize_volatility(
                stddev.over(trailing_window(n)), periods
            )
            for n in rows
        }
    )


def drawdown(days: DataFrame) -> DataFrame:
    """Add ``drawdown_from_peak``, the relative change in the close from its running maximum."""
    return days.withColumn(
        "drawdown_from_peak",
        relative_change("close_usd", F.max("close_usd").over(expanding_window())),
    )


def coin_metrics(fact: DataFrame) -> DataFrame:
    """Build the metrics mart, with one row per coin and complete day."""
    passthrough_cols = [
        name
        for name in ("close_usd", "volume_usd", "market_cap_usd")
        if name in fact.columns
    ]
    return (
        complete_days(fact)
        .select("coin_id", "price_date", *passthrough_cols)
        .transform(daily_return)
        .transform(daily_log_return)
        .transform(moving_averages)
        .transform(rolling_volatility)
        .transform(drawdown)
    )


def non_null_returns(metrics: DataFrame) -> DataFrame:
    """Return the non-null log returns, which excludes each coin's first row."""
    return metrics.select("coin_id", "price_date", "daily_log_return").filter(
        F.col("daily_log_return").isNotNull()
    )


def next_day_value(column: str) -> Column:
    """Return the coin's value of ``column`` on the next calendar day, or null if that day is missing."""
    has_next_day = (
        F.datediff(F.lead("price_date").over(coin_date_window()), "price_date") == 1
    )
    return F.when(has_next_day, F.lead(column).over(coin_date_window()))


def lag_by_days(
    column: Column | str, days: int, date_column: str = "price_date"
) -> Column:
    """Return the coin's value of ``column`` exactly ``days`` calendar days earlier, or null if that day is missing."""
    lag_window = (
        Window.partitionBy("coin_id")
        .orderBy(F.unix_date(date_column))
        .rangeBetween(-days, -days)
    )
    return F.first(column).over(lag_window)
