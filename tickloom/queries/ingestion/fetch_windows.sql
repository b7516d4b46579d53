-- uses: lookup_watermarks
SELECT coin_id, watermark_s,
    greatest(nullif(watermark_s, 0) + 1, now_s - 90 * 86400) AS from_ts, now_s AS to_ts,
    CASE WHEN coalesce(watermark_s, 0) = 0 THEN 'backfill' ELSE 'incremental' END AS mode
FROM lookup_watermarks, (SELECT epoch_us(min(_loaded_at::TIMESTAMP)) // 1000000 AS now_s FROM chart_payloads)
WHERE from_ts < now_s - 3600
