-- uses: stage_prices
SELECT coin_id, price_at, price_usd, median(price_usd) OVER nearby AS median_usd, price_usd / median_usd AS ratio
FROM stage_prices
WINDOW nearby AS (PARTITION BY coin_id ORDER BY price_at ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby >= 3 AND ratio NOT BETWEEN 0.5 AND 2
