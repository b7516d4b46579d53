-- uses: candle_fact
SELECT coin_id, price_date, intraday_range_pct, n_hourly_points FROM candle_fact
WHERE intraday_range_pct NOT BETWEEN 0 AND 0.5
