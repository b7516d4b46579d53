-- uses: flatten_market_chart
SELECT f.*, greatest(coalesce(watermark_s, 0), max(ts_ms) OVER (PARTITION BY coin_id) // 1000) AS final_watermark_s
FROM flatten_market_chart f LEFT JOIN coin_watermarks USING (coin_id)
