from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import (
    read_parquet_bytes,
    day,
    hourly_price_rows,
    make_log_returns_df,
    raw_prices,
    collect_sorted_rows,
    make_universe_df,
)
from tests.comparison import assert_same_rows
from tickloom.operators import comovement, correlations, serving
from tickloom.plans import refresh
from tickloom.plans.lake import Lake
from tickloom.queries import marts


def gaussian_noise(num_days, seed):
    return np.random.default_rng(seed).normal(size=num_days).tolist()


@pytest.fixture(scope="module")
def ragged():
    """Build per-coin return series with missing days, plus three edge cases.

    One series becomes constant, one has tiny variance around a large mean, and one has too few observations.
    """
    missing_mask = np.random.default_rng(0).random((9, 70)) < 0.25
    coin_ids = ["a", "B", "a ", "9", "ｚ", "\U0001f71b", "c", "d", "e"]
    series = {
        coin: [
            None if is_missing else value
            for is_missing, value in zip(missing_mask[n], gaussian_noise(70, n))
        ]
        for n, coin in enumerate(coin_ids)
    }
    series["fades"] = gaussian_noise(20, 20) + [0.3] * 50
    series["steady"] = [1 + value * 1e-6 for value in gaussian_noise(70, 21)]
    series["short"] = gaussian_noise(14, 22)
    return series


def reference_correlations(series):
    rows = []
    for base, quote in combinations(sorted(series), 2):
        paired_returns = [
            (n, x, y)
            for n, (x, y) in enumerate(zip(series[base], series[quote]))
            if None not in (x, y)
        ]
        for end in range(15, len(paired_returns) + 1):
            days, xs, ys = zip(*paired_returns[max(0, end - 30) : end])
            corr = (
                approx(np.corrcoef(xs, ys)[0, 1], abs=1e-10)
                if len(set(xs)) > 1 < len(set(ys))
                else None
            )
            rows.append((base, quote, day(days[-1]), corr, len(days)))
    return rows


@pytest.mark.parametrize("block_coins", [1, 4, 128])
def test_mart_matches_reference_for_any_tile_size(spark, ragged, block_coins):
    mart_df = correlations.coin_correlations(
        make_log_returns_df(spark, ragged), block_coins=block_coins
    )
    assert collect_sorted_rows(mart_df) == reference_correlations(ragged)


def test_tile_spanning_multiple_batches_preserves_all_rows(spark):
    mart_df = correlations.coin_correlations(
        make_log_returns_df(
            spark, {f"coin{n}": gaussian_noise(114, n) for n in range(31)}
        )
    )
    assert mart_df.count() == mart_df.distinct().count() == 100 * 31 * 30 // 2


def test_mart_key_columns_add_little_storage_overhead(spark, tmp_path):
    missing_mask = np.random.default_rng(0).random((50, 600)) < 0.1
    series = {
        f"coin{n}": np.where(missing_mask[n], None, gaussian_noise(600, n)).tolist()
        for n in range(50)
    }
    correlations.coin_correlations(make_log_returns_df(spark, series)).write.parquet(
        f"{tmp_path}/mart"
    )
    pair_days = sum(
        int((~base & ~quote).sum()) - 14
        for base, quote in combinations(missing_mask, 2)
    )
    written_df = spark.read.parquet(f"{tmp_path}/mart")
    assert written_df.count() == written_df.distinct().count() == pair_days
    assert sum(map(len, read_parquet_bytes(tmp_path).values())) < 8.5 * pair_days


def test_mart_shuffles_input_prices_once(spark, tmp_path, configure, shuffled_rows):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points = [
        row
        for coin in "abc"
        for n in range(40)
        for row in hourly_price_rows(coin, n, 1.0 + n % 7)
    ]
    mart_rows = []
    raw_prices(spark, points).write.parquet(f"{tmp_path}/raw_prices.parquet")
    num_shuffled = shuffled_rows(
        lambda: mart_rows.extend(
            collect_sorted_rows(
                marts.coin_correlations(spark, str(tmp_path)), "corr_30d"
            )
        )
    )
    assert len(points) <= num_shuffled < 1.1 * len(points)
    assert mart_rows == [(approx(1.0),)] * 3 * 25


def test_partition_size_stays_bounded_as_pair_days_grow(spark, monkeypatch):
    monkeypatch.setattr(correlations, "_PAIR_DAYS_PER_TASK", 4_000)
    mart_df = correlations.coin_correlations(
        make_log_returns_df(
            spark, {f"coin{n}": gaussian_noise(24, n) for n in range(60)}
        )
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            mart_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 10 * 60 * 59 // 2 and max(partition_sizes) <= 4_000


def test_pair_returns_include_only_shared_dates(spark, ragged):
    series = ragged | {"once": [0.1], "apart": [None] * 80 + [0.2, 0.3]}
    assert collect_sorted_rows(
        correlations.pair_returns(
            make_log_returns_df(spark, series | {None: [0.4]}), block_coins=4
        )
    ) == [
        (base, quote, day(n), x, y)
        for base, quote in combinations(sorted(series), 2)
        for n, (x, y) in enumerate(zip(series[base], series[quote]))
        if None not in (x, y)
    ]


def test_stepwise_operators_match_mart(spark, ragged):
    returns_df = make_log_returns_df(
        spark, {coin: values for coin, values in ragged.items() if coin != "steady"}
    )
    pairs_df = correlations.pair_returns(returns_df, block_coins=3)
    stepwise_df = correlations.min_observations(
        correlations.rolling_observations(correlations.rolling_correlation(pairs_df))
    )
    assert_same_rows(
        stepwise_df.drop("base_return", "quote_return"),
        correlations.coin_correlations(returns_df),
    )


@pytest.mark.parametrize("rows", [3, 30])
def test_rolling_stats_match_for_packed_and_unpacked_pairs(spark, ragged, rows):
    series = {coin: values for coin, values in ragged.items() if coin != "steady"} | {
        "once": [0.1]
    }
    packed_df = correlations.pair_returns(
        make_log_returns_df(spark, series), block_coins=4, packed=True
    )

    def add_rolling_stats(pairs_df):
        return correlations.rolling_correlation(
            correlations.rolling_observations(pairs_df, rows), rows
        )

    assert_same_rows(
        correlations.unpack_pairs(add_rolling_stats(packed_df)),
        add_rolling_stats(correlations.unpack_pairs(packed_df)),
    )


def test_current_correlations_match_latest_mart_rows(spark, ragged):
    returns_df = make_log_returns_df(spark, ragged)
    expected_df = serving.latest_correlations(
        correlations.coin_correlations(returns_df)
    )
    assert_same_rows(
        correlations.current_correlations(returns_df, block_coins=3), expected_df
    )


def test_per_tile_reduction_matches_results_from_full_mart(spark):
    rng = np.random.default_rng(3)
    market_returns = np.array(gaussian_noise(150, 9))
    series = {
        f"c{n:02}": (
            market_returns * (n % 3 - 1)
            + np.array(gaussian_noise(150, n)) * (n % 4) / 2
        ).tolist()
        for n in range(24)
    }
    series |= {
        f"sparse{n}": [
            *(value if rng.random() < 0.3 else None for value in market_returns[:-1]),
            1.0,
        ]
        for n in range(3)
    }
    returns_df = make_log_returns_df(spark, series)
    current_pairs = correlations.CurrentPairs.of(
        correlations.Tiles.of(returns_df, block_coins=10)
    )
    latest_df = spark.createDataFrame(
        serving.latest_correlations(
            correlations.coin_correlations(returns_df)
        ).toArrow()
    )
    for operator in (
        comovement.top_correlated_peers,
        comovement.correlation_clusters,
        comovement.correlation_spanning_tree,
    ):
        assert_same_rows(operator(current_pairs), operator(latest_df))
    assert_same_rows(
        current_pairs.matrix(),
        serving.correlation_matrix(serving.mirror_pairs(latest_df)),
    )


def test_latest_correlation_date_can_precede_latest_return_date(spark):
    # Coins c and d have the latest returns, but mostly on alternate days, so they share too few dates.
    series = {"a": gaussian_noise(15, 1), "b": gaussian_noise(15, 2)}
    for parity, coin in enumerate("cd"):
        series[coin] = [None] * 20 + [
            value if n % 2 == parity or n == 40 else None
            for n, value in enumerate(gaussian_noise(41, 3))
        ]
    assert collect_sorted_rows(
        correlations.current_correlations(make_log_returns_df(spark, series))
    ) == reference_correlations(series)
    assert [row[:3] for row in reference_correlations(series)] == [("a", "b", day(14))]


def test_pairs_below_min_observations_are_excluded(spark):
    returns_df = make_log_returns_df(
        spark, {"a": gaussian_noise(15, 1), "b": [None, *gaussian_noise(15, 2)]}
    )
    assert correlations.coin_correlations(returns_df).isEmpty()
    assert correlations.current_correlations(returns_df).isEmpty()


def test_perfect_correlations_stay_within_bounds(spark):
    values = gaussian_noise(60, 1)
    returns_df = make_log_returns_df(
        spark,
        {"a": values, "b": [3.1 * v for v in values], "c": [-0.7 * v for v in values]},
    )
    assert all(
        1 - 1e-12 < abs(corr) <= 1
        for (corr,) in collect_sorted_rows(
            correlations.coin_correlations(returns_df), "corr_30d"
        )
    )


def test_rejects_min_obs_larger_than_window(spark):
    with pytest.raises(ValueError, match="min_obs"):
        correlations.coin_correlations(
            make_log_returns_df(spark, {}), rows=10, min_obs=11
        )


def test_refresh_does_not_shuffle_pair_days(spark, tmp_path, configure, shuffled_rows):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    series = {f"coin{n}": gaussian_noise(40, n) for n in range(40)}
    table = Lake(spark, str(tmp_path)).coin_correlations
    table.rebuild(correlations.coin_correlations(make_log_returns_df(spark, series)))
    returns_df = make_log_returns_df(
        spark,
        series
        | {
            "coin0": gaussian_noise(41, 50),
            "new": gaussian_noise(41, 51),
            "short": gaussian_noise(3, 52),
        },
    )
    changed_coins_df = make_universe_df(spark, "coin0", "new", "short").withColumn(
        "first_touched", F.lit(day(0))
    )
    assert (
        0
        < shuffled_rows(
            lambda: refresh.refresh_coin_correlations(
                returns_df, changed_coins_df, table
            )
        )
        < 5_000
    )
    assert_same_rows(table.read(), correlations.coin_correlations(returns_df))
