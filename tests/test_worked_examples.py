"""Query tests on small inputs with hand-computed results, covering ties, boundaries and nulls."""

import math
from itertools import accumulate
from operator import mul

import pytest
from pytest import approx

from tests.builders import (
    NAN,
    at,
    day,
    hourly_price_rows,
    to_epoch_ms,
    price_row,
    collect_sorted_rows,
    snapshot_row,
)
from tests.comparison import TABLES
from tests.odd_market import write_tables
from tickloom.queries import markets, marts, quality, serving, streams, ticks


@pytest.fixture
def tables(tmp_path):
    return lambda **rows: write_tables(
        tmp_path, {name: rows.get(name, []) for name in TABLES}
    )


def price_rows_from_closes(**closes):
    return [
        row
        for coin, values in closes.items()
        for n, usd in enumerate(values)
        if usd
        for row in hourly_price_rows(coin, n, usd)
    ]


def test_load_audit_flags_late_rows_from_fourth_day_and_counts_reloads_once(
    spark, tables
):
    first_load = [price_row("a", at(0), 1.0, loaded=at(4))] * 2 + [
        price_row("b", at(1), NAN, loaded=at(4))
    ]
    second_load = [
        price_row("b", at(1), 2.0, loaded=at(5)),
        price_row("b", at(2), 0.0, loaded=at(5)),
    ]
    assert collect_sorted_rows(
        quality.load_audit(spark, tables(raw_prices=first_load + second_load))
    ) == [
        (at(4), 3, 2, 1, 2, 2, 0),
        (at(5), 2, 1, 1, 1, 1, 1),
    ]


def test_price_revisions_include_reverts_and_ignore_invalid_reloads(spark, tables):
    loads = [(1, 5.0), (1, 4.0), (2, 5.0), (3, 6.0), (4, -1.0), (5, 5.0)]
    data_dir = tables(
        raw_prices=[
            price_row("a", at(), usd, loaded=at(load_day)) for load_day, usd in loads
        ]
    )
    assert collect_sorted_rows(quality.price_revisions(spark, data_dir)) == [
        ("a", at(), at(3), at(2), 5.0, 6.0),
        ("a", at(), at(5), at(3), 6.0, 5.0),
    ]


def test_coin_freshness_reports_each_watermark_status(spark, tables):
    landed_s = to_epoch_ms(at()) // 1000
    data_dir = tables(
        raw_prices=[
            price_row(coin, at(milliseconds=999), None, loaded=at(seconds=60.5))
            for coin in "abcd"
        ],
        coin_watermarks=[
            ("a", landed_s),
            ("b", landed_s - 1),
            ("c", landed_s + 1),
            ("d", 0),
            ("e", 7),
        ],
        coin_universe=[("a",), ("a",), ("A",)],
        raw_coins=[snapshot_row("b", at()), snapshot_row(None, at())],
    )
    assert collect_sorted_rows(quality.coin_freshness(spark, data_dir)) == [
        ("A", True, False, None, None, None, "no_state"),
        ("a", True, False, landed_s, landed_s, 60, "in_step"),
        ("b", False, True, landed_s - 1, landed_s, 60, "behind"),
        ("c", False, False, landed_s + 1, landed_s, 60, "ahead"),
        ("d", False, False, 0, landed_s, 60, "no_state"),
        ("e", False, False, 7, None, None, "no_data"),
    ]


def test_candle_joins_latest_snapshot_as_of_end_of_day(spark, tables):
    end_of_day = at(2, milliseconds=-1)
    snapshots = [
        snapshot_row("a", end_of_day, total=10.0, ath=8.0),
        snapshot_row("a", at(2), None, rank=2, total=None, ath=0.0),
    ]
    data_dir = tables(
        raw_prices=[price_row("a", at(n), 2.0) for n in (0, 1, 90)], raw_coins=snapshots
    )
    assert collect_sorted_rows(marts.candles_with_snapshots(spark, data_dir)) == [
        ("a", day(0), 2.0, None, None, None, None, None, None),
        ("a", day(1), 2.0, end_of_day, "SYM", 1, 8.0, 20.0, -0.75),
        ("a", day(90), 2.0, at(2), None, 2, 0.0, None, None),
    ]


def test_weekly_changes_compare_snapshots_exactly_seven_days_apart(spark, tables):
    snapshot_values = [
        (0, 99, 1.0),
        (0.5, 9, 4.0),
        (1, 0, 0.0),
        (7, 5, 5.0),
        (8, 5, 5.0),
        (9, 5, 5.0),
    ]
    data_dir = tables(
        raw_coins=[
            snapshot_row("a", at(n), rank=rank, circulating=supply)
            for n, rank, supply in snapshot_values
        ]
    )
    changes = collect_sorted_rows(
        marts.snapshot_weekly_changes(spark, data_dir),
        "snapshot_date",
        "ranks_gained",
        "supply_growth",
    )
    assert changes == [
        (day(n), 4, 0.25) if n == 7 else (day(n), None, None) for n in (0, 1, 7, 8, 9)
    ]


def test_value_at_risk_uses_second_worst_return_from_21_observations(spark, tables):
    closes = list(accumulate([64.0, 0.25, 0.5, *[1.0] * 18, 0.5, 0.5, 0.25], mul))
    risk_rows = collect_sorted_rows(
        markets.rolling_value_at_risk(
            spark, tables(raw_prices=price_rows_from_closes(a=closes))
        )
    )
    assert [row[3] for row in risk_rows] == list(range(15, 23))
    assert [row[2:] for row in risk_rows[-3:]] == [
        (-0.5, 20, -0.75, -0.75, False),
        (-0.5, 21, -0.5, -0.625, False),
        (-0.75, 22, -0.5, -0.625, True),
    ]


def test_market_cap_ties_are_broken_by_coin_id_in_code_point_order(spark, tables):
    market_caps = {"a": 1.0, "B": 1.0, "c": 2.0, "unranked": 0.0, "unknown": None}
    data_dir = tables(
        raw_prices=[
            price_row(coin, at(), 1.0, cap) for coin, cap in market_caps.items()
        ]
    )
    assert collect_sorted_rows(
        markets.market_dominance(spark, data_dir),
        "cap_rank",
        "coin_id",
        "cap_share",
        "cumulative_share",
    ) == [
        (1, "c", 0.5, 0.5),
        (2, "B", 0.25, 0.75),
        (3, "a", 0.25, 1.0),
    ]


def test_momentum_quintiles_put_two_of_six_coins_in_lowest_quintile(spark, tables):
    later_closes = {
        "a": (1.0, 2.0),
        "b": (2.0, None),
        "c": (2.0, 1.0),
        "d": (3.0, 3.0),
        "e": (4.0, None),
        "f": (5.0, None),
    }
    data_dir = tables(
        raw_prices=price_rows_from_closes(
            **{
                coin: [1.0, *[None] * 6, *closes]
                for coin, closes in later_closes.items()
            }
        )
    )
    assert collect_sorted_rows(markets.momentum_quintiles(spark, data_dir)) == [
        (day(7), 1, 2, 0.5, 1, 1.0),
        (day(7), 2, 1, 1.0, 1, -0.5),
        (day(7), 3, 1, 2.0, 1, 0.0),
        (day(7), 4, 1, 3.0, 0, None),
        (day(7), 5, 1, 4.0, 0, None),
    ]


@pytest.fixture
def seesaw(tables):
    """Nine coins with 15 returns each: seven perfectly correlated, one inversely correlated and one constant."""
    correlated_closes = {
        coin: [1.0, 2.0 ** (n + 1)] * 8 for n, coin in enumerate("abcdefg")
    }
    return tables(
        raw_prices=price_rows_from_closes(
            **correlated_closes, opposite=[2.0, 1.0] * 8, pegged=[1.0] * 16
        )
    )


def test_correlation_trend_excludes_undefined_pairs_from_mean(spark, seesaw):
    (trend,) = collect_sorted_rows(markets.correlation_trend(spark, seesaw))
    assert trend == (day(15), 36, 8, approx((21 - 7) / 28), approx(-1), approx(1), 21)


def test_top_correlated_peers_break_ties_by_id(spark, seesaw):
    peers = collect_sorted_rows(
        markets.top_correlated_peers(spark, seesaw),
        "coin_id",
        "side",
        "place",
        "peer_id",
    )
    assert [peer for coin, *_, peer in peers if coin == "c"] == [
        *"abdef",
        "opposite",
        *"abde",
    ]
    assert len(peers) == 8 * 10


def test_spread_model_has_zero_spread_for_exact_fit(spark, seesaw):
    models = collect_sorted_rows(markets.pair_spread_models(spark, seesaw))
    assert len(models) == 21 and models[0] == (
        "a",
        "b",
        16,
        approx(0.5),
        0.0,
        None,
        None,
    )


def test_spread_model_fits_spread_that_flips_sign_every_two_days(spark, tables):
    quote_closes = [1.0, 2.0] * 8
    base_closes = [
        usd * math.exp(0.01 * sign)
        for usd, sign in zip(quote_closes, [1, 1, -1, -1] * 4, strict=True)
    ]
    (model,) = collect_sorted_rows(
        markets.pair_spread_models(
            spark,
            tables(raw_prices=price_rows_from_closes(a=base_closes, b=quote_closes)),
        )
    )
    assert model[2:] == approx(
        (16, 1.0, 0.01 * math.sqrt(16 / 15), 1 / 15, -math.sqrt(15 / 16))
    )


def test_realized_volatility_excludes_overnight_returns_and_requires_20_points(
    spark, tables
):
    single_jump_rows = [
        *hourly_price_rows("a", 0, 1.0, points=19),
        price_row("a", at(hours=23), 2.0),
    ]
    data_dir = tables(
        raw_prices=[
            *single_jump_rows,
            *hourly_price_rows("a", 1, 9.0, points=20),
            *hourly_price_rows("a", 2, 1.0, points=19),
        ]
    )
    assert collect_sorted_rows(ticks.realized_volatility(spark, data_dir)) == [
        (
            "a",
            day(0),
            20,
            approx(math.log(2) * math.sqrt(365)),
            approx(math.sqrt(365 * math.log(2)) / 2),
        ),
        ("a", day(1), 20, 0.0, 0.0),
    ]


def test_lead_lag_profile_detects_two_hour_lag_behind_benchmark(spark, tables):
    benchmark_prices = [float(1 + n * n % 17) for n in range(16)]
    series = {
        "velquorin": (0, benchmark_prices),
        "echo": (2, benchmark_prices),
        "pegged": (0, [1.0] * 16),
    }
    rows = [
        price_row(c, at(hours=start + n), usd)
        for c, (start, values) in series.items()
        for n, usd in enumerate(values)
    ]
    assert collect_sorted_rows(
        ticks.lead_lag_profile(
            spark, tables(raw_prices=[*rows, price_row("echo", at(hours=5.5), 99.0)])
        )
    ) == [
        ("echo", 2, 15, approx(1.0), True),
        ("pegged", 0, 15, None, False),
    ]


def test_latest_kpis_ignore_partial_days_and_preserve_nulls(spark, tables):
    partial_day_rows = [
        price_row("a", at(2), 9.0, volume=3.0),
        price_row("b", at(2), 1.0),
    ]
    data_dir = tables(
        raw_prices=[
            *hourly_price_rows("a", 0, 4.0, volume=7.0),
            *hourly_price_rows("a", 1, 2.0),
            *partial_day_rows,
        ]
    )
    assert collect_sorted_rows(serving.latest_kpis(spark, data_dir)) == [
        ("a", day(1), 2.0, -0.5, None, -0.5, None)
    ]


def test_dashboard_falls_back_to_smallest_id_when_preferred_coin_is_missing(
    spark, tables
):
    data_dir = tables(
        raw_prices=[
            *price_rows_from_closes(a=[1.0], B=[4.0, None, 2.0]),
            price_row("B", at(1), 9.0),
        ]
    )
    assert collect_sorted_rows(serving.dashboard_coin_view(spark, data_dir)) == [
        ("B", day(0), 1, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0, None, None, 0.0),
        ("B", day(2), 2, 2.0, 2.0, 2.0, 2.0, 3.0, 3.0, None, None, -0.5),
    ]


def test_sliding_window_includes_start_and_excludes_end(spark, tables):
    points = [
        price_row("a", at(1), 9.0, loaded=at(2)),
        price_row("a", at(1), 1.0, loaded=at(3)),
        price_row("a", at(1.25), 3.0),
    ]
    assert collect_sorted_rows(
        streams.stream_sliding_ranges(spark, tables(raw_prices=points))
    ) == [
        ("a", at(0.25), 1.0, 1.0, 1.0, 1),
        *[("a", at(start), 3.0, 1.0, 2.0, 2) for start in (0.5, 0.75, 1)],
        ("a", at(1.25), 3.0, 3.0, 3.0, 1),
    ]


def test_snapshot_join_matches_zero_to_ten_minute_delay_across_midnight(spark, tables):
    delays = [
        ("a", 0),
        ("a", 600),
        ("b", 600),
        ("b", 600),
        ("c", -0.001),
        ("c", 600.001),
        ("d", 1),
    ]
    data_dir = tables(
        raw_prices=[
            price_row(coin, at(), None, loaded=at(1, seconds=-60)) for coin in "aabc"
        ],
        raw_coins=[
            snapshot_row(coin, at(1, seconds=delay - 60)) for coin, delay in delays
        ],
    )
    assert collect_sorted_rows(
        streams.stream_match_loads(spark, data_dir),
        "coin_id",
        "n_price_rows",
        "n_snapshot_rows",
        "snapshot_at",
    ) == [
        ("a", 2, 2, at(1, seconds=-60)),
        ("b", 1, 2, at(1, seconds=540)),
        ("c", 1, 0, None),
    ]
