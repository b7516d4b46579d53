-- uses: ingest_prices
SELECT coin_id, epoch_ms(ts_ms) AS price_at, price_usd,
    CASE WHEN isfinite(i.market_cap_usd) THEN i.market_cap_usd END AS market_cap_usd,
    CASE WHEN isfinite(i.volume_24h_usd) THEN i.volume_24h_usd END AS volume_24h_usd,
    _loaded_at::TIMESTAMP AS loaded_at, final_watermark_s
FROM ingest_prices i
WHERE isfinite(price_usd) AND price_usd > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY coin_id, ts_ms ORDER BY loaded_at DESC, price_usd DESC, market_cap_usd DESC, volume_24h_usd DESC
)
