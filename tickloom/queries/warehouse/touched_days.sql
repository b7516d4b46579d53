-- uses: valid_prices
-- The coins and dates for which the last week's loads brought a valid price.
SELECT DISTINCT coin_id, price_at::DATE AS price_date
FROM valid_prices
WHERE loaded_at > (SELECT max(_loaded_at::TIMESTAMP) - INTERVAL 7 DAY FROM raw_prices)
