-- uses: daily_candles, stored_candles = daily_candles with refreshed_prices as raw_prices
SELECT coin_id, price_date, CASE WHEN s.close_usd IS NULL THEN 'missing' ELSE 'stale' END AS problem,
    s.close_usd AS stored_close_usd, s.n_hourly_points AS stored_points, f.close_usd AS full_close_usd,
    f.n_hourly_points AS full_points
FROM (SELECT * FROM daily_candles EXCEPT SELECT * FROM stored_candles) f
LEFT JOIN stored_candles s USING (coin_id, price_date)
