-- The raw rows that had landed a week before the newest load.
SELECT * FROM raw_prices
WHERE _loaded_at::TIMESTAMP <= (SELECT max(_loaded_at::TIMESTAMP) - INTERVAL 7 DAY FROM raw_prices)
