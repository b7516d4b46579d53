SELECT coin_id, watermark_s FROM (SELECT DISTINCT coin_id FROM coin_universe) LEFT JOIN coin_watermarks USING (coin_id)
