SELECT coin_id, epoch_ms(ts_ms) AS price_at, price_usd,
    CASE WHEN isfinite(market_cap_usd) THEN market_cap_usd END AS market_cap_usd,
    CASE WHEN isfinite(volume_24h_usd) THEN volume_24h_usd END AS volume_24h_usd,
    try_cast(_loaded_at AS TIMESTAMP) AS loaded_at
FROM raw_prices
