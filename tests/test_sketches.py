"""Test that each approximation stays within its documented error bound of the exact result."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
from pytest import approx

from tests.builders import day, make_log_returns_df, collect_sorted_rows
from tests.comparison import run_sql
from tickloom.operators import sketches
from tickloom.queries import ticks


def load_raw_points(data_dir):
    rows = run_sql(
        "SELECT epoch_ms(ts_ms)::DATE AS day, coin_id, ts_ms FROM raw_prices", data_dir
    ).to_pylist()
    return [(row["day"], row["coin_id"], row["ts_ms"]) for row in rows]


def test_distinct_coin_and_point_estimates_are_within_five_percent(spark, data_dir):
    points_by_date = defaultdict(list)
    for price_date, coin, ts_ms in load_raw_points(data_dir):
        points_by_date[price_date].append((coin, ts_ms))

    estimates = collect_sorted_rows(ticks.approx_active_coins(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(points_by_date)
    for window_end, n_rows, approx_coins, approx_points in estimates:
        window_points = [
            point
            for days_back in range(30)
            for point in points_by_date.get(window_end - timedelta(days_back), [])
        ]
        assert n_rows == len(window_points)
        assert approx_coins == approx(
            len({coin for coin, _ in window_points}), rel=0.05, abs=2
        )
        assert approx_points == approx(len(set(window_points)), rel=0.05, abs=2)


def test_finds_all_heavy_hitters_and_excludes_infrequent_coins(spark, data_dir):
    counts = Counter(
        (price_date.replace(day=1), coin)
        for price_date, coin, _ in load_raw_points(data_dir)
    )
    monthly_totals = Counter(month for month, _ in counts.elements())

    heavy_hitters = {
        (month, coin): (total_rows, estimate)
        for month, coin, total_rows, estimate in collect_sorted_rows(
            ticks.approx_heavy_coins(spark, data_dir)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.02 * monthly_totals[key[0]]
    } <= set(heavy_hitters)
    for key, (total_rows, estimate) in heavy_hitters.items():
        assert total_rows == monthly_totals[key[0]]
        assert counts[key] >= 0.015 * total_rows
        assert estimate == approx(counts[key], abs=0.005 * total_rows)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    coin_id_expr = "IF(id % 3 = 0, 'hot', IF(id % 48 = 1, 'heavy', IF(id % 69 = 2, 'light', string(id))))"
    raw_df = spark.range(100_000).selectExpr(
        f"{coin_id_expr} AS coin_id", "id AS ts_ms"
    )
    heavy_hitters = collect_sorted_rows(
        sketches.approx_heavy_coins(raw_df), "coin_id", "rows_estimate"
    )
    assert heavy_hitters == [
        ("heavy", approx(2_084, abs=500)),
        ("hot", approx(33_334, abs=500)),
    ]


def exact_correlated_pairs(returns: list[tuple[str, date, float]]) -> dict:
    returns_by_month = defaultdict(lambda: defaultdict(dict))
    for coin, return_date, value in returns:
        returns_by_month[return_date.replace(day=1)][coin][return_date.day] = value
    pairs = {}
    for month, returns_by_coin in returns_by_month.items():
        days_in_month = ((month + timedelta(32)).replace(day=1) - month).days
        vectors = {
            coin: [daily_returns.get(n, 0.0) for n in range(1, days_in_month + 1)]
            for coin, daily_returns in returns_by_coin.items()
            if len(daily_returns) >= 15 and len(set(daily_returns.values())) > 1
        }
        correlations = {
            (month, a, b): np.corrcoef(vectors[a], vectors[b])[0, 1]
            for a, b in combinations(sorted(vectors), 2)
        }
        pairs |= {key: corr for key, corr in correlations.items() if corr >= 0.9}
    return pairs


def assert_high_recall(actual, expected):
    assert len({row[:3] for row in actual}) == len(actual) >= 0.97 * len(expected) > 0
    assert [row[3] for row in actual] == approx([expected[row[:3]] for row in actual])


def test_lsh_finds_correlated_pairs_with_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(8, 59))
    series = {
        f"coin{n}": (factors[n % 8] + rng.normal(size=59) / 3).tolist()
        for n in range(120)
    }
    series |= {f"copy{n}": factors[0].tolist() for n in range(40)}
    series |= {
        "holey": [None if n % 9 == 0 else value for n, value in enumerate(factors[1])],
        "short": factors[2][:14].tolist(),
    }
    series |= {f"flat{n}": [0.5] * 20 for n in range(2)}
    returns = [
        (coin, day(n), value)
        for coin, values in series.items()
        for n, value in enumerate(values)
        if value is not None
    ]
    assert_high_recall(
        collect_sorted_rows(
            sketches.approx_correlated_pairs(make_log_returns_df(spark, series))
        ),
        exact_correlated_pairs(returns),
    )
