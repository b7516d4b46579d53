-- uses: coin_metrics
SELECT t.price_date, count(*) AS n_members,
    sum(y.market_cap_usd * t.daily_return) / sum(y.market_cap_usd) AS market_return,
    max(y.market_cap_usd) / sum(y.market_cap_usd) AS top_weight,
    100 * product(1 + market_return) OVER (ORDER BY t.price_date) AS index_level
FROM coin_metrics t JOIN coin_metrics y ON y.coin_id = t.coin_id AND y.price_date = t.price_date - 1
WHERE y.market_cap_usd > 0
GROUP BY t.price_date
