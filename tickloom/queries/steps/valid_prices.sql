-- uses: type_prices
SELECT * FROM type_prices WHERE isfinite(price_usd) AND price_usd > 0
