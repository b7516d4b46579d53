-- uses: scan_raw_prices, flatten_market_chart
SELECT * FROM scan_raw_prices UNION ALL SELECT * FROM flatten_market_chart
