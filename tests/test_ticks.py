"""Boundary tests for the tick operators: whether each time limit is inclusive or exclusive."""

from pytest import approx

from tests.builders import (
    at,
    day,
    price_row,
    raw_coins,
    raw_prices,
    collect_sorted_rows,
    snapshot_row,
)
from tickloom.operators import audits, staging, ticks, trailing


def make_staged_prices_df(spark, *points):
    return staging.stage_prices(
        raw_prices(spark, [price_row(*point) for point in points])
    )


def test_rolling_window_excludes_points_at_24_hours_and_lookback_ends_after_48(spark):
    timestamps = [at(0), at(1, milliseconds=-1), at(1), at(3), at(5, milliseconds=1)]
    prices = make_staged_prices_df(
        spark,
        *[("a", ts, usd) for ts, usd in zip(timestamps, [8.0, 2.0, 4.0, 6.0, 3.0])],
    )
    assert collect_sorted_rows(
        trailing.rolling_24h_stats(prices).drop("coin_id", "price_usd")
    ) == [
        (timestamps[0], 8.0, 8.0, 1, None),
        (timestamps[1], 8.0, 2.0, 2, None),
        (timestamps[2], 4.0, 2.0, 2, -0.5),
        (timestamps[3], 6.0, 6.0, 1, 0.5),
        (timestamps[4], 3.0, 3.0, 1, None),
    ]


def test_hourly_grid_forward_fills_under_24_hours_and_stops_at_last_point(spark):
    prices = make_staged_prices_df(
        spark,
        ("a", at(0), 1.0),
        ("a", at(2, minutes=30), 2.0),
        ("a", at(2, minutes=90), 3.0),
    )
    first_day = [(at(hours=hour), 1.0, hour > 0) for hour in range(24)]
    grid = collect_sorted_rows(
        ticks.hourly_grid(prices), "hour_at", "price_usd", "is_carried"
    )
    assert grid == [*first_day, (at(2, hours=1), 2.0, False)]


def test_cross_rates_as_of_join_has_inclusive_one_hour_tolerance(spark):
    timestamps = [
        at(1, milliseconds=-1),
        at(1),
        at(1, hours=1),
        at(1, hours=1, milliseconds=1),
    ]
    prices = make_staged_prices_df(
        spark, ("quote", at(1), 4.0), *[("a", ts, 2.0) for ts in timestamps]
    )
    rates = collect_sorted_rows(
        ticks.cross_rates(prices, "quote"), "price_at", "price_in_quote"
    )
    assert rates == list(zip(timestamps, [None, 0.5, 0.5, None]))
    assert (
        collect_sorted_rows(ticks.cross_rates(prices, "absent"), "price_in_quote")
        == [(None,)] * 5
    )


def test_twap_weights_price_until_next_tick_or_midnight(spark):
    prices = make_staged_prices_df(
        spark,
        ("a", at(hours=4), 10.0),
        ("a", at(hours=19), 30.0),
        ("a", at(1, hours=23), 0.1),
    )
    assert collect_sorted_rows(ticks.time_weighted_prices(prices)) == [
        ("a", day(0), 15.0, 72_000_000),
        ("a", day(1), 0.1, 3_600_000),
    ]


def test_frozen_price_run_spans_gaps_until_price_changes(spark):
    values = [1.0] * 6 + [2.0] + [1.0] * 5 + [3.0] * 7
    prices = make_staged_prices_df(
        spark, *[("a", at(2 * n), usd) for n, usd in enumerate(values)]
    )
    assert collect_sorted_rows(ticks.frozen_prices(prices)) == [
        ("a", at(0), at(10), 1.0, 6, False),
        ("a", at(24), at(36), 3.0, 7, True),
    ]


def test_spike_requires_three_points_and_ratio_above_two(spark):
    series = {
        "pair": [1.0, 100.0],
        "doubled": [1.0, 2.0, 1.0],
        "spiked": [1.0, 2.1, 1.0],
    }
    prices = make_staged_prices_df(
        spark,
        *[
            (coin, at(n), usd)
            for coin, values in series.items()
            for n, usd in enumerate(values)
        ],
    )
    assert collect_sorted_rows(ticks.price_spikes(prices)) == [
        ("spiked", at(1), 2.1, 1.0, 2.1)
    ]


def test_invalid_price_does_not_close_gap_and_old_gaps_cannot_be_refetched(spark):
    points = [(-3, 1.0), (0, 1.0), (1, None), (3, 1.0), (5, 1.0)]
    raw_df = raw_prices(
        spark,
        [price_row("a", at(hours=hour), usd, loaded=at(90)) for hour, usd in points],
    )
    gaps = collect_sorted_rows(
        audits.price_gaps(raw_df), "gap_start", "gap_end", "can_refetch"
    )
    assert gaps == [(at(hours=-3), at(), False), (at(), at(hours=3), True)]


def test_market_cap_reconciliation_does_not_forward_fill_null_supply(spark):
    prices = make_staged_prices_df(spark, *[("a", at(n), 2.0, 30.0) for n in range(3)])
    snapshots = raw_coins(
        spark,
        [
            snapshot_row("a", at(1), circulating=10.0),
            snapshot_row("a", at(2), circulating=None),
        ],
    )
    assert collect_sorted_rows(
        audits.reconcile_market_caps(prices, staging.stage_coins(snapshots))
    ) == [approx(("a", 3, 1, 1, 1.5, 1.5))]
