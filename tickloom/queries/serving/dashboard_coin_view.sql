-- uses: candle_series, metric_series, tracked_coins
SELECT coin_id, price_date, row_number() OVER (ORDER BY price_date) AS row_no, * EXCLUDE (coin_id, price_date)
FROM candle_series JOIN metric_series USING (coin_id, price_date)
WHERE coin_id = (SELECT coin_id FROM tracked_coins WHERE is_default)
