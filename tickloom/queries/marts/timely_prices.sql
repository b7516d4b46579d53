-- The raw rows that landed no later than the day after their own.
SELECT * FROM raw_prices WHERE _loaded_at::TIMESTAMP::DATE <= epoch_ms(ts_ms)::DATE + 1
