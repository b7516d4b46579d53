from pytest import approx

from tests.builders import (
    at,
    make_closes_df,
    day,
    hourly_price_rows,
    price_row,
    raw_prices,
    collect_sorted_rows,
)
from tickloom.operators import candles, metrics, risk, staging


def test_candle_uses_last_non_null_market_cap_and_volume_without_summing(spark):
    points = [(10.0, 1.0, 5.0), (14.0, 2.0, 6.0), (8.0, None, 7.0), (12.0, None, None)]
    raw_df = raw_prices(
        spark,
        [price_row("a", at(hours=hour), *point) for hour, point in enumerate(points)],
    )
    assert collect_sorted_rows(candles.build_candle_fact(raw_df)) == [
        ("a", day(0), 10.0, 14.0, 8.0, 12.0, 7.0, 2.0, 4, False, approx(0.2), 0.6)
    ]


def test_days_end_at_utc_midnight_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    raw_df = raw_prices(
        spark, [price_row("a", at(1, milliseconds=-1), 1.0), price_row("a", at(1), 2.0)]
    )
    assert collect_sorted_rows(
        candles.build_candle_fact(raw_df), "price_date", "close_usd"
    ) == [(day(0), 1.0), (day(1), 2.0)]


def test_complete_day_requires_twenty_distinct_points(spark):
    dense_rows = [price_row("c", at(minutes=5 * n), 1.0) for n in range(20)]
    raw_df = raw_prices(
        spark,
        hourly_price_rows("a", 0, 1.0, points=19) * 2
        + hourly_price_rows("b", 0, 1.0, points=20)
        + dense_rows,
    )
    assert collect_sorted_rows(
        candles.build_candle_fact(raw_df), "coin_id", "is_complete_day"
    ) == [("a", False), ("b", True), ("c", True)]


def test_weeks_start_on_monday(spark):
    sunday, monday = at(5, milliseconds=-1), at(5)
    prices_df = staging.stage_prices(
        raw_prices(spark, [price_row("a", sunday, 1.0), price_row("a", monday, 2.0)])
    )
    non_hourly_df = candles.period_candles(prices_df).filter("grain != 'hour'")
    assert collect_sorted_rows(non_hourly_df, "grain", "period_start", "n_points") == [
        ("month", at(0), 2),
        ("week", at(-2), 1),
        ("week", monday, 1),
    ]


def test_point_in_time_candle_ignores_later_correction(spark):
    raw_df = raw_prices(
        spark,
        [
            price_row("a", at(), 1.0, loaded=at(1.9)),
            price_row("a", at(), 2.0, loaded=at(2)),
            price_row("b", at(), 3.0, loaded=at(9)),
        ],
    )
    point_in_time_df = candles.point_in_time_candles(staging.clean_prices(raw_df))
    assert collect_sorted_rows(
        point_in_time_df, "coin_id", "close_usd", "final_close_usd"
    ) == [("a", 1.0, 2.0)]


def test_lookback_returns_all_rows_when_fact_table_is_empty(spark):
    fact_df = make_closes_df(spark, {"a": [1.0] * 10})
    assert collect_sorted_rows(
        candles.lookback_slice(fact_df, fact_df), "price_date"
    ) == [(day(n),) for n in range(6, 10)]
    assert candles.lookback_slice(fact_df, fact_df.limit(0)).count() == 10


def test_metrics_skip_incomplete_days_and_compute_across_gaps(spark):
    rows_by_day = [
        hourly_price_rows("a", n, price_usd, points=5 if price_usd == 500 else 24)
        for n, price_usd in enumerate([100.0, 110.0, 500.0, 99.0, 121.0])
    ]
    metrics_df = metrics.coin_metrics(
        candles.build_candle_fact(raw_prices(spark, sum(rows_by_day, [])))
    )
    expected = [
        (day(0), None, None, 100, None, 0),
        (day(1), 0.1, 0.095310, 105, None, 0),
        (day(3), -0.1, -0.105361, 103, 2.710912, -0.1),
        (day(4), 0.222222, 0.200671, 107.5, 2.970241, 0),
    ]
    columns = (
        "price_date",
        "daily_return",
        "daily_log_return",
        "ma_7d",
        "volatility_7d_ann",
        "drawdown_from_peak",
    )
    assert collect_sorted_rows(metrics_df, *columns) == [
        approx(row, abs=1e-6) for row in expected
    ]


def test_drawdown_ends_when_price_equals_previous_peak(spark):
    metrics_df = metrics.coin_metrics(
        make_closes_df(spark, {"a": [10.0, 8.0, None, 8.0, 10.0, 5.0]})
    )
    assert collect_sorted_rows(risk.drawdown_episodes(metrics_df)) == [
        ("a", day(0), day(1), day(4), approx(-0.2), 2),
        ("a", day(4), day(5), None, -0.5, 1),
    ]


def test_constant_price_yields_no_trades_and_null_sharpe_ratio_and_rsi(spark):
    metrics_df = metrics.coin_metrics(make_closes_df(spark, {"flat": [0.1] * 40}))
    assert risk.moving_average_trades(metrics_df).isEmpty()
    assert collect_sorted_rows(
        risk.coin_risk_summary(metrics_df), "volatility_ann", "sharpe_ann"
    ) == [(0.0, None)]
    assert set(
        collect_sorted_rows(risk.smoothed_indicators(metrics_df), "ema_12", "rsi_14")
    ) == {(0.1, None)}


def test_sharpe_ratio_is_exactly_zero_when_total_return_is_zero(spark):
    metrics_df = metrics.coin_metrics(
        make_closes_df(spark, {"a": [3.0, 7.0, 1.1, 3.0], "single": [1.0]})
    )
    assert collect_sorted_rows(
        risk.coin_risk_summary(metrics_df), "coin_id", "sharpe_ann"
    ) == [("a", 0.0), ("single", None)]
