"""Daily market-wide analytics across all coins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import clamp, relative_change, integer_divide
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.correlations import MIN_OBSERVATIONS, WINDOW
from tickloom.operators.keyed import top_n_per_key
from tickloom.operators.metrics import lag_by_days, trailing_window, next_day_value
from tickloom.operators.ranking import with_row_numbers

INDEX_BASE = 100.0


def market_index(metrics: DataFrame) -> DataFrame:
    """Compute a daily index of the coins that also traded the previous day, weighted by previous-day market cap."""
    constituents = metrics.withColumn(
        "weight", lag_by_days("market_cap_usd", 1)
    ).filter(F.col("weight") > 0)
    weighted_mean = F.sum(F.col("weight") * F.col("daily_return")) / F.sum("weight")
    daily_index = constituents.groupBy("price_date").agg(
        F.count("*").alias("n_members"),
        clamp(weighted_mean, F.min("daily_return"), F.max("daily_return")).alias(
            "market_return"
        ),
        (F.max("weight") / F.sum("weight")).alias("top_weight"),
    )
    # An unpartitioned window is safe here because there is only one row per date.
    cumulative_growth = F.product(1 + F.col("market_return")).over(
        Window.orderBy("price_date")
    )
    return daily_index.withColumn("index_level", INDEX_BASE * cumulative_growth)


def rolling_beta(
    metrics: DataFrame,
    index: DataFrame,
    window_size: int = WINDOW,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Compute each coin's beta and correlation against the index over their last ``window_size`` common dates."""
    window = trailing_window(window_size)
    # The index has only one row per date, so it is small enough to broadcast.
    market_returns = F.broadcast(index.select("price_date", "market_return"))
    moments = (
        metrics.filter(F.col("daily_return").isNotNull())
        .join(market_returns, "price_date")
        .select(
            *CANDLE_KEY,
            F.count("*").over(window).alias("n_obs"),
            F.covar_pop("daily_return", "market_return")
            .over(window)
            .alias("covariance"),
            F.var_pop("market_return").over(window).alias("market_variance"),
            F.var_pop("daily_return").over(window).alias("coin_variance"),
        )
    )
    corr = F.try_divide(
        "covariance", F.sqrt(F.col("market_variance") * F.col("coin_variance"))
    )
    return moments.filter(F.col("n_obs") >= min_obs).select(
        *CANDLE_KEY,
        "n_obs",
        F.try_divide("covariance", "market_variance").alias("beta"),
        clamp(corr, -1.0, 1.0).alias("corr_market"),
    )


def market_dominance(fact: DataFrame) -> DataFrame:
    """Rank coins by market cap per day, with their individual and cumulative market share."""
    caps = fact.filter(F.col("market_cap_usd") > 0).select(
        "price_date", "coin_id", "market_cap_usd"
    )
    return with_row_numbers(
        caps, ["price_date"], [F.desc("market_cap_usd"), "coin_id"], ["market_cap_usd"]
    ).select(
        *caps.columns,
        F.col("row_no").alias("cap_rank"),
        (F.col("market_cap_usd") / F.col("total_market_cap_usd")).alias("cap_share"),
        (F.col("running_market_cap_usd") / F.col("total_market_cap_usd")).alias(
            "cumulative_share"
        ),
    )


def market_breadth(metrics: DataFrame) -> DataFrame:
    """Count advancing, declining and at-peak coins per day, with the exact median and dispersion of returns.

    The median is selected by row number because Spark's ``median`` holds an entire group in memory.
    """
    ret = F.col("daily_return")
    coins = metrics.select(
        *CANDLE_KEY,
        ret,
        "drawdown_from_peak",
        ret.isNotNull().cast("int").alias("returns"),
    )
    ranked = with_row_numbers(
        coins, ["price_date"], [ret.asc_nulls_last(), "coin_id"], ["returns"]
    )
    is_median_row = F.abs(2 * F.col("row_no") - F.col("total_returns") - 1) <= 1
    return ranked.groupBy("price_date").agg(
        F.count("*").alias("n_coins"),
        F.count_if(ret > 0).alias("n_up"),
        F.count_if(ret < 0).alias("n_down"),
        F.count_if(F.col("drawdown_from_peak") == 0).alias("n_at_peak"),
        F.avg(F.when(is_median_row, ret)).alias("median_return"),
        F.stddev_samp(ret).alias("dispersion"),
    )


def top_movers(metrics: DataFrame, coin_dim: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, with the current symbol and name from the dimension if available."""
    ret = F.col("daily_return")
    movers = metrics.filter(ret != 0).select(
        *CANDLE_KEY, ret, F.when(ret > 0, "gainer").otherwise("loser").alias("side")
    )
    return (
        top_n_per_key(
            movers, ["price_date", "side"], [F.abs(ret).desc(), "coin_id"], places
        )
        .join(coin_dim, "coin_id", "left")
        .select(
            "price_date",
            "side",
            "place",
            "coin_id",
            "daily_return",
            "symbol",
            "coin_name",
        )
    )


def momentum_quintiles(
    metrics: DataFrame, lookback_days: int = 7, num_quantiles: int = 5
) -> DataFrame:
    """Bucket each day's coins into quantiles by ``lookback_days`` momentum and average their next-day returns."""
    coins = metrics.select(
        *CANDLE_KEY,
        relative_change("close_usd", lag_by_days("close_usd", lookback_days)).alias(
            "momentum"
        ),
        next_day_value("daily_return").alias("next_return"),
    )
    quintile = 1 + integer_divide(
        num_quantiles * (F.col("row_no") - 1), F.col("n_rows")
    )
    return (
        with_row_numbers(
            coins.filter(F.col("momentum").isNotNull()),
            ["price_date"],
            ["momentum", "coin_id"],
        )
        .filter(F.col("n_rows") >= num_quantiles)
        .groupBy("price_date", quintile.cast("int").alias("quintile"))
        .agg(
            F.count("*").alias("n_coins"),
            F.avg("momentum").alias("mean_momentum"),
            F.count("next_return").alias("n_followed"),
            F.avg("next_return").alias("mean_next_return"),
        )
    )
