-- uses: flatten_market_chart
SELECT * FROM flatten_market_chart
