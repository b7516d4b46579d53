-- uses: candle_fact, earlier_fact, touched_days
SELECT f.*, CASE WHEN t.coin_id IS NULL THEN 'kept' WHEN e.coin_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM candle_fact f LEFT JOIN touched_days t USING (coin_id, price_date)
LEFT JOIN earlier_fact e USING (coin_id, price_date)
