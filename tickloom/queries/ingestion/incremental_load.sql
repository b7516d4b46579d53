-- uses: lookup_watermarks
WITH run AS (
    SELECT max(_loaded_at) AS stamp, epoch_us(max(_loaded_at)::TIMESTAMP) // 1000000 AS now_s FROM raw_prices
), windows AS (
    SELECT *, greatest(nullif(watermark_s, 0) + 1, now_s - 90 * 86400) AS from_s FROM lookup_watermarks, run
)
SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, stamp AS _loaded_at,
    max(ts_ms // 1000) OVER (PARTITION BY coin_id) AS final_watermark_s
FROM raw_prices JOIN windows USING (coin_id)
WHERE from_s < now_s - 3600 AND ts_ms // 1000 BETWEEN from_s AND now_s
