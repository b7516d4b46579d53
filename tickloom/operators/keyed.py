"""Helpers for deduplicating, ranking and joining rows by key, and for unioning DataFrames."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order_by``, breaking ties by the remaining columns in order.

    Nulls sort lowest, and null keys form one group. Partial aggregation reduces any number of
    duplicates to one row per key and input task before the shuffle.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    max_rows_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return max_rows_df.select(
        [name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def skew_join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a DataFrame with skewed keys to one that was just aggregated on those keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. The
    aggregate is already partitioned by the join keys and would skip its shuffle, so it is rebalanced first.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys))


def null_safe_anti_join(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target_df`` whose key is not in ``batch_df``, using null-safe equality."""
    batch_keys_df = batch_df.select([F.col(key).alias(f"_batch_{key}") for key in keys])
    return target_df.join(
        batch_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_batch_{key}")) for key in keys],
        "left_anti",
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), batches)


def union_with_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Like :func:`union_batches`, but fill missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the sorted distinct dates for pruning later scans. Dates have low cardinality, so the list is small."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())
