-- uses: flatten_market_chart, lookup_watermarks
WITH RECURSIVE runs AS (
    SELECT _loaded_at, epoch_us(_loaded_at::TIMESTAMP) // 1000000 AS now_s,
        row_number() OVER (ORDER BY _loaded_at::TIMESTAMP) AS run
    FROM (SELECT DISTINCT _loaded_at FROM chart_payloads)
), offered AS MATERIALIZED (
    SELECT *, ts_ms // 1000 AS ts_s FROM flatten_market_chart JOIN runs USING (_loaded_at)
    WHERE ts_ms // 1000 BETWEEN now_s - 90 * 86400 AND now_s
), state_before AS (
    SELECT coin_id, 1 AS run, coalesce(watermark_s, 0) AS mark FROM lookup_watermarks
    UNION ALL
    SELECT s.coin_id, s.run + 1, greatest(s.mark, max(o.ts_s))
    FROM state_before s LEFT JOIN offered o ON o.coin_id = s.coin_id AND o.run = s.run AND s.mark + 1 < o.now_s - 3600
    WHERE s.run <= (SELECT count(*) FROM runs)
    GROUP BY s.coin_id, s.run, s.mark
)
SELECT coin_id, ts_ms, price_usd, market_cap_usd, volume_24h_usd, _loaded_at, final_watermark_s
FROM offered
JOIN (SELECT *, max(mark) OVER (PARTITION BY coin_id) AS final_watermark_s FROM state_before) USING (coin_id, run)
WHERE ts_s > mark AND mark + 1 < now_s - 3600
