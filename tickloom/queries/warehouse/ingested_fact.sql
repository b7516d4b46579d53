-- uses: candle_fact, recomputed = candle_fact with ingested_prices as raw_prices
-- The stored fact after the pending runs and one refresh.
SELECT DISTINCT ON (coin_id, price_date) * EXCLUDE (age)
FROM (
    SELECT *, 0 AS age FROM recomputed WHERE coalesce(price_date >= (SELECT max(price_date) - 3 FROM candle_fact), true)
    UNION ALL
    SELECT *, 1 FROM candle_fact
)
ORDER BY age
