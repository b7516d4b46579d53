-- uses: batch_watermarks
SELECT *, watermark_s IS DISTINCT FROM old_watermark_s AS advanced
FROM (
    SELECT coin_id, saved.watermark_s AS old_watermark_s,
        greatest(coalesce(saved.watermark_s, 0), landed.watermark_s) AS watermark_s
    FROM coin_watermarks saved FULL JOIN batch_watermarks landed USING (coin_id)
)
