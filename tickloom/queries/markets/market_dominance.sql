-- uses: candle_fact
SELECT price_date, coin_id, market_cap_usd, row_number() OVER ranked AS cap_rank,
    market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY price_date) AS cap_share,
    sum(market_cap_usd) OVER ranked / sum(market_cap_usd) OVER (PARTITION BY price_date) AS cumulative_share
FROM candle_fact
WHERE market_cap_usd > 0
WINDOW ranked AS (PARTITION BY price_date ORDER BY market_cap_usd DESC, coin_id)
