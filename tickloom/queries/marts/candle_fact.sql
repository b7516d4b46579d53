-- uses: daily_candles
SELECT *, n_hourly_points >= 20 AS is_complete_day, close_usd / open_usd - 1 AS intraday_return,
    (high_usd - low_usd) / open_usd AS intraday_range_pct
FROM daily_candles
