-- uses: batch_watermarks
WITH coins AS (
    SELECT coin_id FROM coin_universe UNION SELECT coin_id FROM coin_watermarks
    UNION SELECT coin_id FROM raw_prices UNION SELECT coin_id FROM raw_coins WHERE coin_id IS NOT NULL
)
SELECT coin_id, coin_id IN (SELECT coin_id FROM coin_universe) AS is_tracked,
    coalesce(coin_id IN (SELECT coin_id FROM raw_coins), false) AS has_snapshot, watermark_s, landed_s,
    (SELECT epoch_us(max(_loaded_at::TIMESTAMP)) // 1000000 FROM raw_prices) - landed_s AS age_s,
    CASE WHEN coalesce(watermark_s, 0) = 0 THEN 'no_state' WHEN landed_s IS NULL THEN 'no_data'
        WHEN watermark_s < landed_s THEN 'behind' WHEN watermark_s > landed_s THEN 'ahead' ELSE 'in_step'
    END AS state_status
FROM coins LEFT JOIN coin_watermarks USING (coin_id)
LEFT JOIN batch_watermarks AS landed(coin_id, landed_s) USING (coin_id)
