-- One row per raw row and value column.
SELECT coin_id, ts_ms, _loaded_at, unnest(['price_usd', 'market_cap_usd', 'volume_24h_usd']) AS column_name,
    unnest([price_usd, market_cap_usd, volume_24h_usd]) AS value
FROM raw_prices
