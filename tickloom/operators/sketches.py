"""Approximate queries that use mergeable sketches and locality-sensitive hashing to avoid a full shuffle."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import dot_product, relative_change
from tickloom.functions.time import (
    DAY_MS,
    epoch_ms_to_bucket,
    epoch_ms_to_date,
    utc_date,
)
from tickloom.operators.correlations import PAIR_KEY
from tickloom.operators.ordered import with_previous_point
from tickloom.operators.pairs import pair_coins
from tickloom.operators.panels import monthly_panels
from tickloom.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# HyperLogLog uses 2 ** HLL_PRECISION registers, giving a standard error of 0.8%.
HLL_PRECISION = 14
# With this many counters, a frequent-items sketch has an error below 0.1% of its row count.
MAX_TRACKED_ITEMS = 2_000

_MAX_DAYS_PER_MONTH = 31


def approx_move_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of the relative change between a coin's consecutive prices, across all coins."""
    moves = with_previous_point(prices).filter(F.col("previous_usd").isNotNull())
    move = relative_change("price_usd", "previous_usd")
    quantiles = [pct / 100 for pct in percentiles]
    monthly = moves.groupBy(
        F.trunc(utc_date("price_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_moves"),
        F.percentile_approx(move, quantiles, QUANTILE_ACCURACY).alias("move_estimate"),
    )
    estimates = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "move_estimate")
    )
    return monthly.select("month_start", "n_moves", estimates).select(
        "month_start", "pct", "n_moves", "move_estimate"
    )


def approx_active_coins(raw: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each date's row count and estimated distinct coins and points over the trailing ``window_days`` days.

    HyperLogLog sketches are built once per date, then merged within blocks of ``window_days`` days.
    Each block also receives a copy of the previous block so that the window can span the boundary.
    """
    daily_sketches = raw.groupBy(
        epoch_ms_to_bucket("ts_ms", DAY_MS).cast("int").alias("day")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("coin_id"), HLL_PRECISION).alias("coins"),
        F.hll_sketch_agg(F.xxhash64("coin_id", "ts_ms"), HLL_PRECISION).alias("points"),
    )
    block_id = F.floor(F.col("day") / window_days)
    window = Window.partitionBy("block").orderBy("day").rangeBetween(1 - window_days, 0)
    measures = {
        f"n_rows_{window_days}d": F.sum("n_rows").over(window),
        f"coins_{window_days}d": F.hll_sketch_estimate(
            F.hll_union_agg("coins").over(window)
        ),
        f"points_{window_days}d": F.hll_sketch_estimate(
            F.hll_union_agg("points").over(window)
        ),
    }
    return (
        daily_sketches.withColumn("block", F.explode(F.array(block_id, block_id + 1)))
        .withColumns(measures)
        .filter(F.col("block") == block_id)
        .select(F.date_from_unix_date("day").alias("price_date"), *measures)
    )


def approx_heavy_coins(
    raw: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find monthly heavy hitters: all coins with at least ``min_share`` of the rows.

    Coins with less than ``min_share - tolerance`` of the rows are never returned.
    """
    k = math.ceil(1 / (min_share - tolerance))
    top_k = F.call_function(
        "approx_top_k",
        F.col("coin_id"),
        F.lit(k),
        F.lit(max(MAX_TRACKED_ITEMS, math.ceil(10 / tolerance))),
    )
    return (
        raw.groupBy(F.trunc(epoch_ms_to_date("ts_ms"), "month").alias("month_start"))
        .agg(F.count("*").alias("month_rows"), top_k.alias("frequent"))
        .select(
            "month_start",
            "month_rows",
            F.inline("frequent").alias("coin_id", "rows_estimate"),
        )
        .filter(
            F.col("rows_estimate") >= (min_share - tolerance / 2) * F.col("month_rows")
        )
        .select("month_start", "coin_id", "month_rows", "rows_estimate")
    )


def approx_correlated_pairs(
    metrics: DataFrame, threshold: float = 0.9, miss_rate: float = 0.001, seed: int = 0
) -> DataFrame:
    """Find pairs whose return correlation within a month is at least ``threshold``, without comparing all pairs.

    Random-hyperplane LSH hashes similar vectors into the same bucket (Charikar, 2002). Exact correlations
    are computed only for coins that share a bucket, so there are no false positives, and a true pair is
    missed with probability at most ``miss_rate``. The number of hash bits grows with the largest monthly coin count.
    """
    vectors = monthly_panels(metrics)
    max_coins = (
        vectors.groupBy("month_start").count().agg(F.max("count")).first()[0] or 1
    )
    num_bits = max(8, max_coins.bit_length() + 2)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = math.ceil(-math.log(miss_rate) / collision_prob)
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (num_tables, _MAX_DAYS_PER_MONTH, num_bits)
    )

    # Identical series collide in every hash table, so a pair that collides in the first is skipped in the rest.
    collisions = pair_coins(
        materialize(_hash_vectors(vectors, hyperplanes)), ["month_start", "bucket"]
    )
    is_candidate = (F.col("bucket") == F.col("base_first")) | (
        F.col("base_first") != F.col("quote_first")
    )
    candidates = (
        collisions.filter(is_candidate).select("month_start", *PAIR_KEY).distinct()
    )

    for side in ("base", "quote"):
        join_keys = ["month_start", f"{side}_coin_id"]
        candidates = candidates.join(vectors.toDF(*join_keys, side), join_keys)
    corr = F.least(dot_product("base", "quote"), F.lit(1.0))
    return candidates.select("month_start", *PAIR_KEY, corr.alias("corr_month")).filter(
        F.col("corr_month") >= threshold
    )


def _hash_vectors(vectors: DataFrame, hyperplanes: np.ndarray) -> DataFrame:
    """Return one row per vector and hash table, with its LSH ``bucket`` and ``first``, its bucket in table 0."""
    num_bits = hyperplanes.shape[2]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = (
                batch["unit"].flatten().to_numpy().reshape(-1, _MAX_DAYS_PER_MONTH)
            )
            buckets = [
                pa.array(
                    (table_id << num_bits)
                    + (unit_vectors @ normals > 0) @ (1 << np.arange(num_bits))
                )
                for table_id, normals in enumerate(hyperplanes)
            ]
            coins = batch.select(["month_start", "coin_id"]).append_column(
                "first", buckets[0]
            )
            yield from (coins.append_column("bucket", bucket) for bucket in buckets)

    padded = F.concat(
        "unit", F.array_repeat(F.lit(0.0), _MAX_DAYS_PER_MONTH - F.array_size("unit"))
    )
    schema = "month_start date, coin_id string, first long, bucket long"
    return vectors.withColumn("unit", padded).mapInArrow(assign_buckets, schema)
