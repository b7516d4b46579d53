-- uses: valid_prices
-- The raw rows that had landed when their date was inside a refresh's lookback for the last time.
WITH loads AS (
    SELECT loaded_at, max(price_at)::DATE AS newest FROM valid_prices GROUP BY loaded_at
), refreshes AS (
    SELECT loaded_at, (SELECT max(newest) - 3 FROM loads e WHERE e.loaded_at < l.loaded_at) AS cutoff FROM loads l
), last_refreshes AS (
    SELECT price_date, max(loaded_at) AS refreshed_at
    FROM (SELECT DISTINCT price_at::DATE AS price_date FROM valid_prices)
    JOIN refreshes ON coalesce(price_date >= cutoff, true)
    GROUP BY price_date
)
SELECT r.* FROM raw_prices r
JOIN last_refreshes ON price_date = epoch_ms(ts_ms)::DATE AND _loaded_at::TIMESTAMP <= refreshed_at
