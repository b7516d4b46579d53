SELECT coin_id, max(ts_ms) // 1000 AS watermark_s FROM raw_prices GROUP BY coin_id
