"""Per-coin vectors of log returns over a few weeks, with missing days filled with 0.

Vectors are mean-centred and L2-normalized, so the dot product of two vectors is their correlation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import array_sum, dot_product, is_finite
from tickloom.operators.metrics import non_null_returns
from tickloom.sources.scratch import materialize

PANEL_DAYS = 30
MIN_RETURNS = 15


def _return_vectors(
    returns: DataFrame, first_day: Column, length: Column, min_returns: int
) -> DataFrame:
    """Build ``known`` (observed returns) and ``returns`` (zero-filled, one per day) per coin and ``first_day``."""
    map_entry = F.struct(F.datediff("price_date", "first_day"), "daily_log_return")
    zero_filled = F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.coalesce(F.col("by_day")[i], F.lit(0.0)),
    )
    return (
        returns.withColumn("first_day", first_day)
        .filter(
            (F.col("price_date") >= F.col("first_day")) & is_finite("daily_log_return")
        )
        .groupBy("coin_id", "first_day")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_day"))
        .filter(F.size("by_day") >= min_returns)
        .select(
            "coin_id",
            "first_day",
            F.map_values("by_day").alias("known"),
            zero_filled.alias("returns"),
        )
    )


def _is_non_constant(array_column: str) -> Column:
    return F.array_min(array_column) < F.array_max(array_column)


def _standardize_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``unit`` (the centred, L2-normalized ``returns``) and ``deviation`` (their sample standard deviation)."""
    length = F.array_size("returns")
    # Compute the mean outside the lambda, where it would be re-evaluated for every element.
    means = F.array_repeat(array_sum("returns") / length, length)
    return (
        vectors.withColumn(
            "centred", F.zip_with("returns", means, lambda value, mean: value - mean)
        )
        .withColumn("norm", F.sqrt(dot_product("centred", "centred")))
        .withColumn(
            "unit",
            F.zip_with(
                "centred",
                F.array_repeat("norm", length),
                lambda value, norm: value / norm,
            ),
        )
        .withColumn("deviation", F.col("norm") / F.sqrt(length - 1))
    )


def recent_panel(
    metrics: DataFrame, num_days: int = PANEL_DAYS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Materialize ``coin_id``, ``deviation`` and ``unit`` over the mart's last ``num_days`` days.

    Coins with constant returns are excluded.
    """
    returns = materialize(metrics.select("coin_id", "price_date", "daily_log_return"))
    first_day = F.lit(
        returns.agg(F.date_sub(F.max("price_date"), num_days - 1)).first()[0]
    ).cast("date")
    vectors = _return_vectors(
        non_null_returns(returns), first_day, F.lit(num_days), min_returns
    )
    return materialize(
        _standardize_vectors(vectors.filter(_is_non_constant("returns"))).select(
            "coin_id", "deviation", "unit"
        )
    )


def monthly_panels(metrics: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Materialize ``month_start``, ``coin_id`` and ``unit`` per calendar month.

    Coins whose observed returns are constant within a month are excluded from that month.
    """
    month_length = F.dayofmonth(F.last_day("first_day"))
    vectors = _return_vectors(
        non_null_returns(metrics),
        F.trunc("price_date", "month"),
        month_length,
        min_returns,
    )
    standardized = _standardize_vectors(vectors.filter(_is_non_constant("known")))
    return materialize(
        standardized.select(F.col("first_day").alias("month_start"), "coin_id", "unit")
    )
