"""Lead-lag analysis of coin returns against a benchmark coin."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import clamp, log_change, rounded_sort_key
from tickloom.functions.time import HOUR_MS, time_bucket
from tickloom.session import get_task_count
from tickloom.sources.scratch import materialize

_MOVES_PER_TASK = 250_000


def hourly_moves(prices_df: DataFrame) -> DataFrame:
    """Compute each coin's log return between the opening prices of consecutive hours, skipping gaps.

    ``prices_df`` needs no deduplication: an hour's opening price is the latest load of its earliest timestamp.
    """
    open_price = F.max(F.struct(-F.unix_millis("price_at"), "loaded_at", "price_usd"))[
        "price_usd"
    ]
    hourly_df = prices_df.groupBy(
        "coin_id", time_bucket("price_at", HOUR_MS).alias("hour")
    ).agg(open_price.alias("open_usd"))
    window = Window.partitionBy("coin_id").orderBy("hour")
    is_consecutive = F.lag("hour").over(window) == F.col("hour") - 1
    log_return = F.when(
        is_consecutive, log_change("open_usd", F.lag("open_usd").over(window))
    )
    return hourly_df.select("coin_id", "hour", log_return.alias("move")).filter(
        F.col("move").isNotNull()
    )


def lead_lag_profile(
    prices_df: DataFrame, benchmark: str, max_lag_hours: int = 24, min_obs: int = 15
) -> DataFrame:
    """Compute the cross-correlation of each coin's hourly returns with the benchmark's at each lag.

    A positive lag means the coin trails the benchmark. The correlation is null if either series is constant.
    ``is_peak`` flags each coin's highest correlation; ties go to the lag closest to 0, then to the smaller lag.
    """
    returns_df = materialize(hourly_moves(prices_df))
    is_benchmark = F.col("coin_id") == benchmark
    lags = F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours)))
    # A coin has at most one return per hour, so the benchmark can be broadcast and the rest partitioned by coin.
    # Each task then holds aggregation state only for its own coins; a shuffle join on hour would need it for all coins.
    benchmark_df = returns_df.filter(is_benchmark).select(
        F.col("hour").alias("leader_hour"), F.col("move").alias("leader")
    )
    n_partitions = max(
        get_task_count(prices_df.sparkSession),
        math.ceil(returns_df.count() / _MOVES_PER_TASK),
    )
    both_vary = (F.min("move") < F.max("move")) & (F.min("leader") < F.max("leader"))
    pearson = F.try_divide(
        F.covar_pop("move", "leader"), F.stddev_pop("move") * F.stddev_pop("leader")
    )
    profile_df = (
        returns_df.filter(~is_benchmark)
        .repartition(n_partitions, "coin_id")
        .withColumn("lag_hours", lags)
        .join(
            F.broadcast(benchmark_df),
            F.col("hour") - F.col("lag_hours") == F.col("leader_hour"),
        )
        .groupBy("coin_id", "lag_hours")
        .agg(
            F.count("*").alias("n_obs"),
            F.when(both_vary, clamp(pearson, -1.0, 1.0)).alias("corr_lagged"),
        )
        .filter(F.col("n_obs") >= min_obs)
    )
    peak_window = Window.partitionBy("coin_id").orderBy(
        rounded_sort_key("corr_lagged").desc(), F.abs("lag_hours"), "lag_hours"
    )
    return profile_df.withColumn(
        "is_peak",
        (F.row_number().over(peak_window) == 1) & F.col("corr_lagged").isNotNull(),
    )
