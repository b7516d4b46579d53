-- uses: scan_raw_prices, ingest_prices
-- The landed prices after the pending runs.
SELECT * FROM scan_raw_prices UNION ALL SELECT * EXCLUDE (final_watermark_s) FROM ingest_prices
