-- uses: daily_candles
SELECT coin_id, price_date, n_hourly_points FROM daily_candles
